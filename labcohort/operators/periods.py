"""Flatten overlapping validity periods into a timeline and run point-in-time lookups against it.

A period is a row with ``period_start`` (inclusive) and ``period_end`` (exclusive; null if
open-ended). It must end after it starts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from labcohort.operators.joins import find_hot_keys, null_safe_join, split_by_hot_keys
from labcohort.operators.sequences import (
    add_running_aggregates,
    max_before,
    min_after,
    row_index,
    join_as_of_bidirectional,
)
from labcohort.storage.scratch import stage

START = "period_start"
END = "period_end"

# Keys with at most this many periods are handled by pairwise comparison.
MAX_PAIRWISE_PERIODS = 64


def period_contains(start: Column, end: Column, instant: Column) -> Column:
    """Return whether ``instant`` falls within the half-open period ``[start, end)``."""
    return (start <= instant) & (end.isNull() | (end > instant))


def flatten_periods(periods: DataFrame, key: str, value_col: str) -> DataFrame:
    """Flatten each key's periods into maximal non-overlapping periods of constant value.

    Overlaps are resolved by latest start, then greatest value. An older period resumes if a newer
    one ends before it does. Values must not be null.
    """
    periods = periods.select(key, START, END, value_col)
    hot_keys = find_hot_keys(periods, [key], above=MAX_PAIRWISE_PERIODS)
    if hot_keys is None:
        return _build_periods(
            _resolve_overlaps_pairwise(periods, key, value_col),
            key,
            value_col,
            small_keys=True,
        )
    regular_df, hot_df = split_by_hot_keys(periods, hot_keys)
    return _build_periods(
        _resolve_overlaps_pairwise(regular_df, key, value_col),
        key,
        value_col,
        small_keys=True,
    ).unionByName(
        _build_periods(
            _resolve_overlaps_by_blocks(hot_df, key, value_col),
            key,
            value_col,
            small_keys=False,
        )
    )


def lookup_value_as_of(
    df: DataFrame, timeline: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from a flattened timeline for each row's key, as of ``time_col``."""
    timeline = timeline.select(key, START, END, value_col)
    hot_keys = find_hot_keys(timeline, [key], above=MAX_PAIRWISE_PERIODS)
    if hot_keys is None:
        return _lookup_value_by_join(df, timeline, key, time_col)
    regular_timeline, hot_timeline = split_by_hot_keys(timeline, hot_keys)
    regular_df, hot_df = split_by_hot_keys(df, hot_keys)
    joined = join_as_of_bidirectional(
        hot_df, hot_timeline.withColumnRenamed(START, time_col), [key], time_col
    )
    latest_period = col("earlier")
    is_active = period_contains(
        latest_period[time_col], latest_period[END], col(time_col)
    )
    return _lookup_value_by_join(
        regular_df, regular_timeline, key, time_col
    ).unionByName(
        joined.select(
            *df.columns, when(is_active, latest_period[value_col]).alias(value_col)
        )
    )


def _lookup_value_by_join(
    df: DataFrame, timeline: DataFrame, key: str, time_col: str
) -> DataFrame:
    condition = (col(key) == col("_owner")) & period_contains(
        col(START), col(END), col(time_col)
    )
    joined = df.join(timeline.withColumnRenamed(key, "_owner"), condition, "left")
    return joined.drop("_owner", START, END)


def _resolve_overlaps_pairwise(
    periods: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return the effective value at each of a key's period boundaries, or null if there is none."""
    grouped = periods.groupBy(key).agg(
        collect_list(struct(START, value_col, END)).alias("_held")
    )
    boundaries = array_compact(array_union(f"_held.{START}", f"_held.{END}"))
    active_periods = F.filter(
        "_held", lambda period: period_contains(period[START], period[END], col("_at"))
    )
    return grouped.withColumn("_at", explode(boundaries)).select(
        key,
        col("_at").alias(START),
        array_max(active_periods)[value_col].alias(value_col),
    )


def _resolve_overlaps_by_blocks(
    periods: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Resolve overlaps in O(n log n) rows, for keys with too many periods to compare pairwise.

    A key's boundaries are indexed and grouped into aligned blocks of size 1, 2, 4, ..., as in a
    segment tree. Each period is covered exactly by the first and last block of each size that it
    fully contains. Each block keeps its highest-priority period, and each boundary takes the
    highest-priority period among the blocks that contain it.
    """
    boundaries = periods.select(
        key, explode(array_compact(array(START, END))).alias("_at")
    )
    boundaries = stage(row_index(boundaries.distinct(), [key], ["_at"], "_number"))
    end_index = boundaries.agg(F.max("_number")).first()[0] + 1
    block_sizes = explode(lit([1 << level for level in range(end_index.bit_length())]))

    def rename_boundaries(bound_col: str, index_col: str) -> DataFrame:
        return boundaries.withColumnsRenamed({"_at": bound_col, "_number": index_col})

    index_ranges = null_safe_join(
        periods, rename_boundaries(START, "_from"), [key, START]
    )
    index_ranges = null_safe_join(
        index_ranges, rename_boundaries(END, "_until"), [key, END], "left"
    )
    first_block = ceil(col("_from") / col("_size"))
    last_block = floor(coalesce("_until", lit(end_index)) / col("_size")) - 1
    best_per_block = (
        index_ranges.withColumn("_size", block_sizes)
        .filter(first_block <= last_block)
        .withColumn("_block", explode(array_distinct(array(first_block, last_block))))
        .groupBy(key, "_size", "_block")
        .agg(F.max(struct(START, value_col)).alias("_best"))
    )
    boundary_blocks = boundaries.withColumn("_size", block_sizes).withColumn(
        "_block", floor(col("_number") / col("_size"))
    )
    return (
        null_safe_join(
            boundary_blocks, best_per_block, [key, "_size", "_block"], "left"
        )
        .groupBy(key, col("_at").alias(START))
        .agg(F.max("_best")[value_col].alias(value_col))
    )


def _build_periods(
    boundary_values: DataFrame, key: str, value_col: str, small_keys: bool
) -> DataFrame:
    """Build periods that start where the effective value changes and end at the next change."""
    previous_agg = {"_before": max_before(struct(START, value_col))}
    changes = add_running_aggregates(
        boundary_values, [key], [START], previous_agg, small_keys=small_keys
    )
    changes = changes.filter(
        ~col(value_col).eqNullSafe(col("_before")[value_col])
    ).drop("_before")
    periods = add_running_aggregates(
        changes, [key], [START], {END: min_after(START)}, small_keys=small_keys
    )
    return periods.filter(isnotnull(value_col)).select(key, START, END, value_col)

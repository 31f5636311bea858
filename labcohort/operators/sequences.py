"""Skew-tolerant running aggregates, row numbering and adjacent-row lookups.

A window function processes each key in a single task. Here, keys too large for one task are
range-partitioned into slices. Each slice is aggregated to one summary row, and a running aggregate
over the summaries provides each slice's initial value. The result is the same as that of a plain
window function.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from labcohort.functions import ColumnOrName, as_column
from labcohort.operators.joins import find_hot_keys, split_by_hot_keys
from labcohort.operators.sizing import (
    TASK_ROWS,
    fits_one_task,
    limit,
    stage_if_large,
    choose_task_count,
)
from labcohort.storage.scratch import stage


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows strictly before, or strictly after, each row.

    ``combine`` must give the same result on partial aggregates as on raw values, as sum, min and
    max do.
    """

    value: Column
    combine: Callable[[str], Column]
    looks_back: bool


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum over the preceding rows; null for the first row."""
    return RunningAggregate(as_column(value), F.sum, looks_back=True)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Sum over the following rows; null for the last row."""
    return RunningAggregate(as_column(value), F.sum, looks_back=False)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Max over the preceding rows. Acts as ``lag`` on a struct starting with the sort columns."""
    return RunningAggregate(as_column(value), F.max, looks_back=True)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Min over the following rows. Acts as ``lead`` on a struct starting with the sort columns."""
    return RunningAggregate(as_column(value), F.min, looks_back=False)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    small_keys: bool = False,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order_by`` ascending with nulls first.

    If ``keys`` is empty, the aggregates run over the whole DataFrame. Set ``small_keys`` to skip
    skew handling when the number of rows per key is already bounded.
    """
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if not keys:
        single_key_df = stage_if_large(df).withColumn("_whole", lit(0))
        return _aggregate_with_slices(
            single_key_df, ["_whole"], order_by, aggregates
        ).drop("_whole")
    if not small_keys:
        df = stage_if_large(df)
    if small_keys or fits_one_task(df):
        return _aggregate_with_windows(df, keys, order_by, aggregates)
    hot_keys = find_hot_keys(df, keys, above=limit(df.sparkSession, TASK_ROWS))
    if hot_keys is None:
        return _aggregate_with_windows(df, keys, order_by, aggregates)
    regular_df, hot_df = split_by_hot_keys(df, hot_keys)
    return _aggregate_with_windows(regular_df, keys, order_by, aggregates).unionByName(
        _aggregate_with_slices(hot_df, keys, order_by, aggregates)
    )


def row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "row_index",
    weight: str | None = None,
) -> DataFrame:
    """Add a zero-based row index per key. With ``weight``, each row advances it by that amount."""
    step = lit(1) if weight is None else col(weight)
    indexed = add_running_aggregates(
        df, keys, order_by, {output_col: sum_before(step.cast("bigint"))}
    )
    return indexed.withColumn(output_col, coalesce(output_col, lit(0)))


def add_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``order_by`` and ``extra_cols``, or null."""
    return add_running_aggregates(
        df, keys, order_by, {"previous": max_before(struct(*order_by, *extra_cols))}
    )


def join_as_of_bidirectional(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Perform a backward and forward as-of join without materializing all row pairs.

    Adds ``earlier``, the last ``other_df`` row at or before the row's ``time_col``, and ``later``,
    the first one after it. Each is a struct of the non-key columns of ``other_df``, or null.
    ``other_df`` should have one row per key and timestamp.
    """
    value_cols = [name for name in other_df.columns if name not in (*keys, time_col)]
    other_structs = other_df.select(
        *keys, time_col, struct(time_col, *value_cols).alias("_other")
    )
    combined = df.unionByName(other_structs, allowMissingColumns=True)
    matched = add_running_aggregates(
        combined.withColumn("_is_row", isnull("_other")),
        keys,
        [time_col, "_is_row"],
        {"earlier": max_before("_other"), "later": min_after("_other")},
    )
    return matched.filter("_is_row").drop("_other", "_is_row")


def _aggregate_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Aggregate over following rows by reversing the sort order, because Spark evaluates an
    # unbounded-following frame in quadratic time.
    def build_window(direction: Callable[[str], Column]):
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    return df.withColumns(
        {
            name: agg.combine(name).over(build_window(asc if agg.looks_back else desc))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # The hash tiebreaker lets a long run of tied rows span slices. Range bounds are sampled, so
    # stage the result: all downstream reads must see the same partitioning, even after a retry.
    sliced = stage(
        df.withColumn("_tie", xxhash64(*df.columns))
        .repartitionByRange(choose_task_count(df), *keys, *order_by, "_tie")
        .withColumn("_slice", spark_partition_id())
    )
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *[agg.combine(name).alias(name) for name, agg in aggregates.items()]
    )
    slice_seeds = _aggregate_with_windows(summaries, keys, ["_slice"], aggregates)

    # Seed each slice with a leading row for the preceding slices' aggregates and a trailing row
    # for the following slices' aggregates.
    seeded = sliced.withColumn("_place", lit(0))
    for position, looks_back in ((-1, True), (1, False)):
        agg_cols = [
            name for name, agg in aggregates.items() if agg.looks_back == looks_back
        ]
        if agg_cols:
            seed_rows = slice_seeds.select(
                *keys, "_slice", *agg_cols, lit(position).alias("_place")
            )
            seeded = seeded.unionByName(seed_rows, allowMissingColumns=True)
    aggregated = _aggregate_with_windows(
        seeded, [*keys, "_slice"], ["_place", *order_by, "_tie"], aggregates
    )
    return aggregated.filter(col("_place") == 0).select(*df.columns)

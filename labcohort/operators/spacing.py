"""Greedy per-key throttling: keep the first row, then enforce a minimum interval between rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from labcohort.functions.times import interval
from labcohort.operators.joins import find_hot_keys, null_safe_join, split_by_hot_keys
from labcohort.operators.sequences import add_running_aggregates, sum_before
from labcohort.storage.scratch import stage

# Keys with at most this many rows are collected into an array and scanned sequentially.
MAX_SEQUENTIAL_ROWS = 10_000


def filter_min_interval(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    min_interval: timedelta,
    hot_key_threshold: int = MAX_SEQUENTIAL_ROWS,
) -> DataFrame:
    """Keep each key's first row and every row at least ``min_interval`` after the last kept row.

    Skipped rows do not reset the interval. ``order_by`` must start with the timestamp column and
    uniquely identify rows within a key. The result contains the key, the ``order_by`` columns,
    ``kept_no`` (one-based) and ``skipped_after``.
    """
    if min_interval <= timedelta(0):
        raise ValueError(f"the wait must be positive, got {min_interval}")
    df = stage(df.select(key, *order_by))
    hot_keys = find_hot_keys(df, [key], above=hot_key_threshold)
    if hot_keys is None:
        return _filter_by_sequential_scan(df, key, order_by, min_interval)
    regular_df, hot_df = split_by_hot_keys(df, hot_keys)
    return _filter_by_sequential_scan(
        regular_df, key, order_by, min_interval
    ).unionByName(_filter_by_pointer_jumping(hot_df, key, order_by, min_interval))


def _filter_by_sequential_scan(
    df: DataFrame, key: str, order_by: Sequence[str], min_interval: timedelta
) -> DataFrame:
    history = col("_history")

    def append_if_eligible(acc: Column, index: Column) -> Column:
        eligible_at = history[element_at(acc, -1)][order_by[0]] + interval(min_interval)
        return when(
            history[index][order_by[0]] >= eligible_at, array_append(acc, index)
        ).otherwise(acc)

    kept_indices = aggregate(
        sequence(lit(0), size(history) - 1), lit([0]), append_if_eligible
    )
    kept_rows = zip_with(
        "_places",
        array_append(F.slice("_places", 2, size("_places")), size(history)),
        lambda index, next_index: history[index].withField(
            "_skipped", next_index - index - 1
        ),
    )
    return (
        df.groupBy(key)
        .agg(sort_array(collect_list(struct(*order_by))).alias("_history"))
        .withColumn("_places", kept_indices)
        .select(key, posexplode(kept_rows).alias("_turn", "_row"))
        .select(
            key,
            *[col("_row")[name].alias(name) for name in order_by],
            (col("_turn") + 1).alias("kept_no"),
            col("_row._skipped").cast("bigint").alias("skipped_after"),
        )
    )


def _filter_by_pointer_jumping(
    df: DataFrame, key: str, order_by: Sequence[str], min_interval: timedelta
) -> DataFrame:
    """Follow successor pointers from each key's first row, doubling the jump on each iteration."""
    linked = stage(_add_successors(df, key, order_by, min_interval))
    pointers = linked.select(key, "_place", "_next")
    visited = pointers.filter(col("_place") == 0).select(key, "_place")
    while True:
        frontier = stage(
            visited.join(pointers, [key, "_place"]).select(
                key, col("_next").alias("_place")
            )
        )
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        next_hops = pointers.select(
            key, col("_place").alias("_next"), col("_next").alias("_beyond")
        )
        two_hops = null_safe_join(pointers, next_hops, [key, "_next"])
        pointers = stage(two_hops.select(key, "_place", col("_beyond").alias("_next")))
    # A key keeps at most one row per interval, so this window stays small even for hot keys.
    window = Window.partitionBy(key).orderBy("_place")
    return linked.join(visited, [key, "_place"], "left_semi").select(
        key,
        *order_by,
        row_number().over(window).alias("kept_no"),
        (col("_next") - col("_place") - 1).alias("skipped_after"),
    )


def _add_successors(
    df: DataFrame, key: str, order_by: Sequence[str], min_interval: timedelta
) -> DataFrame:
    """Add each row's index within its key (``_place``) and its successor's index (``_next``).

    The successor is the first row at least ``min_interval`` later. Each row is emitted twice: at
    its own timestamp, and as a probe ``min_interval`` later. Counting the real rows that sort
    before each copy gives the two indices.
    """
    event_time = col(order_by[0])
    is_real = col("_real")
    events = df.withColumn("_real", explode(lit([False, True]))).withColumn(
        "_at", when(is_real, event_time).otherwise(event_time + interval(min_interval))
    )
    events = add_running_aggregates(
        events,
        [key],
        ["_at", "_real", *order_by],
        {"_ahead": sum_before(is_real.cast("bigint"))},
    )
    num_preceding = coalesce("_ahead", lit(0))
    return events.groupBy(key, *order_by).agg(
        F.max(when(is_real, num_preceding)).alias("_place"),
        F.max(when(~is_real, num_preceding)).alias("_next"),
    )

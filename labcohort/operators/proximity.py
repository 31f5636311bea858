"""Time-range joins and proximity checks between rows that share a key.

A time bucket is added to the join key, so each row is compared only with nearby rows and a hot key
is partitioned across its whole time range.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from labcohort.functions.times import interval, time_bucket
from labcohort.operators.joins import natural_join, null_safe_join


def join_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Join rows whose right timestamp is within ``[left - before, left + after]``.

    ``time_cols`` names the left and right timestamp columns. Key matching is null-safe.
    """
    left_time, right_time = map(col, time_cols)
    earliest = left_time - interval(before)
    latest = left_time + interval(after)
    bucket_width = timedelta(seconds=max(1, (before + after).total_seconds() // 2))
    buckets = sequence(
        time_bucket(earliest, bucket_width), time_bucket(latest, bucket_width)
    )
    pairs = natural_join(
        left.withColumn("_bucket", explode(buckets)),
        right.withColumn("_bucket", time_bucket(right_time, bucket_width)),
        [*keys, "_bucket"],
    )
    return pairs.filter(right_time.between(earliest, latest)).drop("_bucket")


def flag_within_gap(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Flag rows that have a row in ``other_df`` with the same key within ``gap`` before or after.

    This avoids a many-to-many join. Buckets are as wide as the gap, so it is enough to check the
    latest ``other_df`` row in the current or previous bucket and the earliest in the next bucket.
    """
    bucket = time_bucket(time_col, gap)
    offset = col("_offset")
    event_time = col(time_col)
    bucket_bounds = (
        other_df.withColumn("_offset", explode(lit([-1, 0, 1])))
        .groupBy(*keys, (bucket + offset).alias("_bucket"))
        .agg(
            (F.max(when(offset >= 0, event_time)) + interval(gap)).alias("_near_until"),
            (F.min(when(offset < 0, event_time)) - interval(gap)).alias("_near_from"),
        )
    )
    joined = null_safe_join(
        df.withColumn("_bucket", bucket), bucket_bounds, [*keys, "_bucket"], "left"
    )
    is_within_gap = (event_time <= col("_near_until")) | (
        event_time >= col("_near_from")
    )
    return joined.select(
        *df.columns, coalesce(is_within_gap, lit(False)).alias(output_col)
    )

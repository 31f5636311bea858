"""Joins that handle nullable and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from labcohort.operators.sizing import (
    TASK_ROWS,
    broadcast_if_small,
    fits_broadcast,
    limit,
    get_shuffle_partitions,
    stage_if_large,
    choose_task_count,
)

_CELLS_PER_TASK = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns.

    Also use this next to an aggregation on the same keys, even if they are never null. A plain
    join would reuse the aggregation's shuffle, which prevents adaptive query execution (AQE) from
    splitting a skewed partition. This join always gets its own shuffle.
    """
    renamed = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def deduplicate_before_shuffle(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicate ``df`` if joining it to ``lookup`` will require a shuffle.

    Only for callers that ignore duplicate rows. Duplicates compress so well that AQE, which
    measures partitions in bytes, may not detect the skew they cause.
    """
    return df if fits_broadcast(lookup) else df.distinct()


def find_hot_keys(df: DataFrame, keys: Sequence[str], above: int) -> DataFrame | None:
    """Return the keys with more than ``above`` rows, broadcast if small, or None if none exist."""
    counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = stage_if_large(counts.filter(col("_rows") > above).drop("_rows"))
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
    return (
        null_safe_join(df, hot_keys, hot_keys.columns, "left_anti"),
        null_safe_join(df, hot_keys, hot_keys.columns, "left_semi"),
    )


def natural_join(
    left: DataFrame, right: DataFrame, on: Sequence[str] | None = None
) -> DataFrame:
    """Perform a null-safe many-to-many inner join, by default on all shared column names.

    The result has the left columns followed by the right side's non-key columns. A key with m left
    and n right rows produces m * n rows, a fan-out that AQE cannot predict from the input size. If
    the right side is small, it is broadcast and the left side is repartitioned evenly. Otherwise
    rows are counted per key, and keys with excessive fan-out are salted into a grid of cells that
    join independently. This reads both sides twice, so stage them if they are expensive to compute.
    """
    keys = (
        list(on)
        if on is not None
        else [name for name in left.columns if name in right.columns]
    )
    if not keys:
        raise ValueError("the two sides share no column to join on")
    if fits_broadcast(right):
        return null_safe_join(
            left.repartition(choose_task_count(left)), broadcast(right), keys
        )
    grids = _compute_salt_grids(left, right, keys)
    if grids is None:
        return null_safe_join(left, right, keys)
    left_salted = _salt_and_replicate(left, grids, keys, own="left", other="right")
    right_salted = _salt_and_replicate(right, grids, keys, own="right", other="left")
    return left_salted.join(right_salted.drop(*keys), "_cell").drop("_cell")


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Compute each hot key's salt bucket count per side, keeping grid cells roughly square."""
    spark = left.sparkSession
    tagged_keys = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    counts = tagged_keys.groupBy(*keys).agg(
        count_if("_left").cast("double").alias("_m"),
        count_if(~col("_left")).alias("_n"),
    )
    num_tasks = col("_m") * col("_n") / limit(spark, TASK_ROWS)
    num_cells = ceil(
        least(num_tasks, lit(_CELLS_PER_TASK * get_shuffle_partitions(spark)))
    )
    left_buckets = least(ceil(sqrt(num_cells * col("_m") / col("_n"))), num_cells)
    shape = struct(
        left_buckets.alias("left"), ceil(num_cells / left_buckets).alias("right")
    )
    grids = stage_if_large(
        counts.filter(num_tasks > 1).select(*keys, shape.alias("_parts"))
    )
    return None if grids.isEmpty() else broadcast_if_small(grids)


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row to a salt bucket on its own side and replicate it across the other side's."""
    own_buckets, other_buckets = (
        coalesce(f"_parts.{side}", lit(1)) for side in (own, other)
    )
    salted = (
        null_safe_join(df, grids, keys, "left")
        .withColumn(f"_{own}", pmod(xxhash64(*df.columns), own_buckets))
        .withColumn(f"_{other}", explode(sequence(lit(0), other_buckets - 1)))
        .select(*df.columns, struct(*keys, "_left", "_right").alias("_cell"))
    )
    # Cells are small in bytes, so AQE would coalesce them in any shuffle Spark inserts itself.
    # Fix the partition count, and give both sides the same key type so the join needs no cast.
    cell = col("_cell").cast(salted.schema["_cell"].dataType.toNullable())
    return salted.withColumn("_cell", cell).repartition(
        get_shuffle_partitions(df.sparkSession), "_cell"
    )


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to a lookup table with unique ids, where most foreign keys are unset (null or 0).

    Rows with an unset key are salted by ``spread_by`` to avoid skew. If the lookup table has a row
    with id 0, it is replicated to every salt bucket.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    is_unset = coalesce(key, lit(0)) == 0
    salt = when(is_unset, pmod(F.hash(spread_by), lit(num_buckets))).otherwise(0)
    salts = explode(sequence(lit(0), when(is_unset, num_buckets - 1).otherwise(0)))
    salted = df.withColumn("_salt", salt)
    return salted.join(lookup.withColumn("_salt", salts), [key, "_salt"], "left").drop(
        "_salt"
    )

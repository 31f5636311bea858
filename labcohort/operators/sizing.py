"""Size estimates and thresholds for broadcast and skew-handling decisions.

Each threshold can be overridden in the Spark session using the config keys defined here.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from labcohort.storage.scratch import stage

BROADCAST_BYTES = "spark.labcohort.broadcastBytes"
TASK_BYTES = "spark.labcohort.taskBytes"
TASK_ROWS = "spark.labcohort.taskRows"

_DEFAULTS = {BROADCAST_BYTES: 8 << 20, TASK_BYTES: 32 << 20, TASK_ROWS: 500_000}


def limit(spark: SparkSession, config_key: str) -> int:
    """Return a threshold from the session config, falling back to its default."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions across which a hot key can be spread."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of all inputs to ``df``. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input to ``df`` is small enough that no key can overload a task."""
    return estimate_input_bytes(df) <= limit(df.sparkSession, TASK_BYTES)


def choose_task_count(df: DataFrame) -> int:
    """Return the partition count to use for ``df``: one per core if its input is small."""
    spark = df.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if fits_one_task(df)
        else get_shuffle_partitions(spark)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. It must not fan out its input rows."""
    return estimate_input_bytes(df) <= limit(df.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input size allows; otherwise leave ``df`` to be shuffled."""
    return broadcast(df) if fits_broadcast(df) else df


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a DataFrame that will be reused, unless it is small enough to recompute cheaply."""
    return df if fits_one_task(df) else stage(df)

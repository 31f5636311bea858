"""Time-based train/test split, so that models are evaluated on unseen data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from labcohort.functions.times import timestamp

TRAIN = "train"
TEST = "test"


def split_by_time(column: str, test_start: datetime) -> Column:
    """Return ``train`` for timestamps before ``test_start`` and ``test`` otherwise."""
    return when(col(column) < timestamp(test_start), TRAIN).otherwise(TEST)


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)

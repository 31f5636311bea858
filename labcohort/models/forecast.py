"""Forecast hourly specimen volumes per study unit for collection planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    hour,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from labcohort.plans.charges import receipts
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.study import DEFAULT_STUDY, Study

_SERIES_KEYS = ("kind", "unit_cd")
_SLOT_KEYS = (*_SERIES_KEYS, "local_date", "local_hour")

# (grouping keys, pseudo-count) from coarsest to finest. A factor gets half weight at that many
# receipts, so low-volume units shrink toward the pooled pattern and high-volume ones keep theirs.
_SEASONAL_FACTORS = (
    (("local_hour",), 5),
    (("weekday",), 30),
    (("kind", "local_hour"), 50),
    (("kind", "weekday"), 200),
    ((*_SERIES_KEYS, "local_hour"), 100),
    ((*_SERIES_KEYS, "weekday"), 300),
    ((*_SERIES_KEYS, "weekday", "local_hour"), 300),
)


def receipt_volume_forecast(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    first_day: date,
    training_days: int = 14,
    forecast_days: int = 7,
) -> DataFrame:
    """Forecast hourly receipts per kind and unit from ``first_day``, alongside the actual counts.

    Training uses only the preceding ``training_days``. The forecast starts at the series mean and
    is multiplied by each seasonal factor in turn, a smoothed ratio of observed to expected counts.
    """
    start = first_day - timedelta(days=training_days)
    slots = _count_hourly_receipts(
        Lab(spark, source, study), start, training_days + forecast_days
    )
    is_training = col("local_date") < first_day

    def training_value(column: str) -> Column:
        return when(is_training, col(column))

    # The data is now one row per listed unit and hour, so these window partitions are small.
    series_mean = avg(training_value("actual")).over(Window.partitionBy(*_SERIES_KEYS))
    slots = slots.withColumns(
        {"forecast": series_mean, "weekday": weekday("local_date")}
    )
    slots = slots.filter(col("forecast") > 0)
    for keys, pseudo_count in _SEASONAL_FACTORS:
        observed, expected = (
            zeroifnull(F.sum(training_value(column)).over(Window.partitionBy(*keys)))
            + pseudo_count
            for column in ("actual", "forecast")
        )
        slots = slots.withColumn("forecast", col("forecast") * observed / expected)
    return slots.filter(~is_training).select(*_SLOT_KEYS, "actual", "forecast")


def _count_hourly_receipts(lab: Lab, start: date, days: int) -> DataFrame:
    """Count hourly receipts for each series that has any in the period, filling gaps with 0."""
    day_offset = datediff(RECEIPT_DATE, lit(start))
    hour_no = (24 * day_offset + hour(lab.local("received_utc"))).alias("hour_no")
    return (
        receipts(lab)
        .filter(col(RECEIPT_DATE).between(start, start + timedelta(days=days - 1)))
        .groupBy(*_SERIES_KEYS, hour_no)
        .count()
        .groupBy(*_SERIES_KEYS)
        .agg(map_from_entries(collect_list(struct("hour_no", "count"))).alias("counts"))
        .withColumn("hour_no", explode(sequence(lit(0), lit(24 * days - 1))))
        .select(
            *_SERIES_KEYS,
            date_add(lit(start), (col("hour_no") / 24).cast("int")).alias("local_date"),
            (col("hour_no") % 24).alias("local_hour"),
            zeroifnull(try_element_at("counts", "hour_no")).alias("actual"),
        )
    )

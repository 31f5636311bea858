"""Turnaround time from receipt to acceptance, which limits the results a report can include."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    hour,
    least,
    lit,
    sequence,
    when,
)

from labcohort.functions.times import (
    interval,
    seconds_between,
    start_of_hour,
    timestamp,
)
from labcohort.operators.sequences import add_running_aggregates, sum_after, sum_before
from labcohort.plans.results import get_first_acceptances
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import DEFAULT_STUDY, Study

_HOUR = timedelta(hours=1)


def turnaround_percentiles(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute mean and exact nearest-rank percentile turnaround by procedure and local hour.

    Percentiles come from a cumulative histogram with one-second bins, so no task has to hold all
    of a group's values in memory.
    """
    lab = Lab(spark, source, study)
    keys = ["catalog_cd", "local_hour"]
    counts = (
        _get_turnaround_cases(lab)
        .filter(col("accepted_utc") >= col("opened_utc"))
        .groupBy(
            "catalog_cd",
            hour(lab.local("opened_utc")).alias("local_hour"),
            seconds_between("opened_utc", "accepted_utc").alias("seconds"),
        )
        .count()
    )
    running = {"faster": sum_before("count"), "slower": sum_after("count")}
    ranked = add_running_aggregates(counts, keys, ["seconds"], running).fillna(
        0, list(running)
    )
    cum_count = col("faster") + col("count")
    total = cum_count + col("slower")
    seconds = col("seconds")
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("cases"),
        *[
            F.min(when(100 * cum_count >= percent * total, seconds)).alias(
                f"p{percent}_seconds"
            )
            for percent in percentiles
        ],
        (F.sum(seconds.cast("double") * col("count")) / F.sum("count")).alias(
            "mean_seconds"
        ),
    )


def pending_result_backlog(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    first_hour_utc: datetime,
    last_hour_utc: datetime,
) -> DataFrame:
    """Return the pending result count and oldest pending receipt time per procedure and hour.

    A result is pending if it has been received but not yet accepted. Each pending interval is
    represented only by its first and last whole hour, regardless of length, and the backlog is
    computed with a reverse sweep over the hours.
    """
    start = timestamp(first_hour_utc)
    end = timestamp(last_hour_utc)
    one_hour = interval(_HOUR)
    intervals = (
        _get_turnaround_cases(Lab(spark, source, study))
        .filter(col("result_id") != 0)
        .groupBy(
            "catalog_cd",
            greatest(_previous_whole_hour("opened_utc") + one_hour, start).alias(
                "first_hour"
            ),
            least(_previous_whole_hour("accepted_utc"), end).alias("last_hour"),
        )
        .agg(count("*").alias("cases"), F.min("opened_utc").alias("opened_utc"))
    )
    return _compute_hourly_backlog(stage(intervals), start, end)


def _compute_hourly_backlog(
    intervals: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Compute the hourly backlog as a running sum in reverse chronological order.

    An interval's cases are added at ``last_hour`` and subtracted one hour before ``first_hour``.
    """
    one_hour = interval(_HOUR)
    non_empty = intervals.filter(col("first_hour") <= col("last_hour"))
    increments = non_empty.select(
        "catalog_cd", col("last_hour").alias("hour_utc"), "cases", "opened_utc"
    )
    decrements = non_empty.select(
        "catalog_cd",
        (col("first_hour") - one_hour).alias("hour_utc"),
        (-col("cases")).alias("cases"),
    )
    hours = explode(sequence(start, end, one_hour)).alias("hour_utc")
    hour_spine = (
        intervals.select("catalog_cd")
        .distinct()
        .select("catalog_cd", hours, lit(0).alias("cases"))
    )
    per_hour = (
        increments.unionByName(
            decrements.unionByName(hour_spine), allowMissingColumns=True
        )
        .groupBy("catalog_cd", "hour_utc")
        .agg(F.sum("cases").alias("change"), F.min("opened_utc").alias("opened_utc"))
    )
    reverse_window = Window.partitionBy("catalog_cd").orderBy(desc("hour_utc"))
    pending = F.sum("change").over(reverse_window)
    # The running minimum covers all results not yet accepted at this hour. If any of them is
    # pending, the one received earliest must be too.
    oldest = when(pending > 0, F.min("opened_utc").over(reverse_window))
    return per_hour.select(
        "catalog_cd",
        "hour_utc",
        pending.alias("pending"),
        oldest.alias("oldest_opened_utc"),
    ).filter(col("hour_utc") >= start)


def _get_turnaround_cases(lab: Lab) -> DataFrame:
    """Return the first receipt time and first acceptance time, if any, per result and procedure."""
    charges = (
        lab.table("charge_event")
        .select("result_id", "catalog_cd", "in_lab_dt_tm")
        .dropna()
    )
    first_receipts = charges.groupBy("result_id", "catalog_cd").agg(
        F.min("in_lab_dt_tm").alias("opened_utc")
    )
    return first_receipts.join(get_first_acceptances(lab), "result_id", "left")


def _previous_whole_hour(moment: str) -> Column:
    """Return the last hour boundary strictly before the timestamp in column ``moment``."""
    return start_of_hour(col(moment) - interval(timedelta.resolution))

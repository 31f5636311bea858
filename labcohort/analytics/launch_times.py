"""Report yield by launch time of day, used to choose the report schedule."""

import math
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from labcohort.functions.times import at_time_of_day
from labcohort.operators.filters import filter_null_or_allowlist
from labcohort.plans.charges import RECEIPT_KEY, is_cbc, is_micro, get_receipt_charges
from labcohort.plans.results import RANGE_ID, join_result_chain
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import DEFAULT_STUDY, KINDS, Study

_MINUTE = timedelta(minutes=1)
_MINUTES_PER_DAY = 24 * 60
_PATIENT_WINDOW_KEYS = (RECEIPT_DATE, "late", "person_id")
_YIELD_METRICS = ("pairs_possible", "pairs_shown", "cbc_receipts", "patient_days")


def launch_time_yield(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the yield of launching the report at each minute of the day, summed over all days.

    A pair is a CBC and a micro specimen from the same person and unit within the report window. It
    counts toward ``pairs_shown`` if both were ready at launch: posted and, for CBC, with a
    reportable result. Specimens that never became ready are excluded. ``cbc_receipts`` and
    ``patient_days`` only cover shown pairs.

    A patient's counts change only when a specimen is received or becomes ready, so the metrics are
    cumulative sums of those deltas. This avoids simulating each launch or materializing the pairs.
    """
    deltas = _compute_yield_deltas(_get_first_launch_times(Lab(spark, source, study)))
    by_minute = deltas.groupBy("minute").agg(
        *[F.sum(name).alias(name) for name in _YIELD_METRICS]
    )
    minute = col("minute")
    running_window = Window.partitionBy(minute >= _get_cutoff_minute(study)).orderBy(
        minute
    )
    minutes = spark.range(_MINUTES_PER_DAY, numPartitions=1).toDF("minute")
    return minutes.join(by_minute, "minute", "left").select(
        format_string("%02d:%02d", floor(minute / 60), minute % 60).alias(
            "launch_time"
        ),
        *[
            zeroifnull(F.sum(name).over(running_window)).alias(name)
            for name in _YIELD_METRICS
        ],
    )


def _get_reportable_receipts(lab: Lab) -> DataFrame:
    """Return reportable receipts with the time each first became ready (``ready_utc``)."""
    keys = ["kind", *RECEIPT_KEY, RECEIPT_DATE]
    charges = get_receipt_charges(lab, also=["result_id", "posted_dt_tm"])
    charges = stage(
        charges.select(*keys, "result_id", col("posted_dt_tm").alias("ready_utc"))
    )
    ranges = lab.table("reference_range_factor").select(RANGE_ID)
    versions = join_result_chain(lab, charges.filter(is_cbc()), ranges)
    cbc_versions = filter_null_or_allowlist(
        versions, "task_assay_cd", lab.codes("assay")
    )
    return (
        cbc_versions.select(
            *keys, greatest("ready_utc", "perform_dt_tm").alias("ready_utc")
        )
        .unionByName(charges.filter(is_micro()).drop("result_id"))
        .groupBy(*keys)
        .agg(F.min("ready_utc").alias("ready_utc"))
    )


def _get_first_launch_times(lab: Lab) -> DataFrame:
    """Return the first launch minutes at which each receipt is covered and ready, per window."""
    study, is_late = lab.study, col("late")
    cutoff_minute = _get_cutoff_minute(study)
    window_start = when(
        is_late, at_time_of_day(RECEIPT_DATE, study.late_start)
    ).otherwise(at_time_of_day(RECEIPT_DATE, study.early_start))
    event_time = greatest("received_utc", when(col("ready"), col("ready_utc")))
    since_midnight = lab.local(event_time) - at_time_of_day(RECEIPT_DATE, time())
    minute = ceil(since_midnight.cast("decimal(20,6)") / 60).cast("bigint")
    flag_values = explode(lit([False, True]))
    return (
        _get_reportable_receipts(lab)
        .withColumn("late", flag_values)
        .filter(lab.local("received_utc") >= window_start)
        .withColumn("ready", flag_values)
        .withColumn("minute", greatest(minute, when(is_late, cutoff_minute)))
        .filter(
            col("minute") < when(is_late, _MINUTES_PER_DAY).otherwise(cutoff_minute)
        )
    )


def _compute_yield_deltas(events: DataFrame) -> DataFrame:
    """Compute the per-minute increase in each yield metric by patient and unit."""
    count_exprs = {
        f"{kind}_{state}": count_if((col("kind") == kind) & (col("ready") == is_ready))
        for kind in KINDS
        for state, is_ready in (("received", False), ("ready", True))
    }
    per_minute = events.groupBy(*_PATIENT_WINDOW_KEYS, "unit_cd", "minute").agg(
        *[count.alias(name) for name, count in count_exprs.items()]
    )
    unit_window = Window.partitionBy(*_PATIENT_WINDOW_KEYS, "unit_cd").orderBy("minute")
    current = {name: F.sum(name).over(unit_window) for name in count_exprs}
    previous = {name: current[name] - col(name) for name in count_exprs}

    def compute_yields(counts: dict[str, Column]) -> list[Column]:
        return [
            counts["cbc_received"] * counts["micro_received"],
            counts["cbc_ready"] * counts["micro_ready"],
            counts["cbc_ready"] * least(counts["micro_ready"], lit(1)),
        ]

    deltas = {
        name: new - old
        for name, new, old in zip(
            _YIELD_METRICS, compute_yields(current), compute_yields(previous)
        )
    }
    patient_window = Window.partitionBy(*_PATIENT_WINDOW_KEYS).orderBy(
        "minute", "unit_cd"
    )
    pairs_shown = col("pairs_shown")
    is_first_pair = (pairs_shown > 0) & (
        F.sum(pairs_shown).over(patient_window) == pairs_shown
    )
    return (
        per_minute.repartition(*_PATIENT_WINDOW_KEYS)
        .withColumns(deltas)
        .withColumn("patient_days", is_first_pair.cast("bigint"))
    )


def _get_cutoff_minute(study: Study) -> int:
    return math.ceil(
        (datetime.combine(datetime.min, study.cutoff) - datetime.min) / _MINUTE
    )

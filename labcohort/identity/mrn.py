"""Medical record number (MRN) history: timelines, point-in-time lookups and conflicts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    equal_null,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    sign,
    struct,
    when,
)

from labcohort.functions.times import now, timestamp
from labcohort.operators.joins import null_safe_join
from labcohort.operators.periods import END, START, flatten_periods, lookup_value_as_of
from labcohort.operators.sequences import add_running_aggregates, sum_before
from labcohort.plans.aliases import get_aliases_as_of, get_aliases_by_type
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.scratch import resolve_output_folder, stage, write_table
from labcohort.study import DEFAULT_STUDY, Study


def get_mrn_periods(lab: Lab) -> DataFrame:
    """Return MRN validity periods, excluding those that are empty or have no start."""
    renames = {"alias_value": "mrn", "valid_from": START, "valid_to": END}
    periods = get_aliases_by_type(lab).withColumnsRenamed(renames)
    return periods.filter(isnotnull(START) & (isnull(END) | (col(END) > col(START))))


def mrn_timeline(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    output: str | None = None,
) -> DataFrame:
    """Write a timeline table with at most one MRN per person at any point in time.

    Adjacent periods with the same MRN are merged, gaps have no row, and open-ended periods have
    a null end. ``output`` must not already exist.
    """
    timeline = flatten_periods(
        get_mrn_periods(Lab(spark, source, study)), "person_id", "mrn"
    )
    return write_table(timeline, resolve_output_folder(spark, output, "mrn_timeline"))


def mrn_at_receipt(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    report_utc: datetime | None = None,
) -> DataFrame:
    """Compare each charge's MRN at specimen receipt with the MRN shown on a later report.

    ``report_utc`` is the report's launch time and defaults to now. Both MRNs are combined into
    one timeline first, so the charges need only a single join to the patient data.
    """
    lab = Lab(spark, source, study)
    periods = get_mrn_periods(lab)
    min_ts = timestamp(datetime.min)
    # An empty-MRN sentinel period starting at the minimum timestamp fills gaps in the timeline.
    sentinels = periods.select(
        "person_id", lit("").alias("mrn"), min_ts.alias(START)
    ).distinct()
    timeline = flatten_periods(periods.unionByName(sentinels, True), "person_id", "mrn")
    report_ts = timestamp(report_utc or now("UTC"))
    report_mrns = get_aliases_as_of(get_aliases_by_type(lab), report_ts, "report_mrn")
    timeline = timeline.join(report_mrns, "person_id", "left")
    timeline = stage(timeline.withColumn("mrns", struct("mrn", "report_mrn")))

    charges = lab.table("charge_event").select(
        "charge_event_id", col("patient_id").alias("person_id"), "in_lab_dt_tm"
    )
    lookups = charges.distinct().withColumn("at", greatest("in_lab_dt_tm", min_ts))
    receipt_mrn = when(isnotnull("in_lab_dt_tm"), nullif("mrns.mrn", lit("")))
    return lookup_value_as_of(lookups, timeline, "person_id", "at", "mrns").select(
        "charge_event_id",
        receipt_mrn.alias("receipt_mrn"),
        "mrns.report_mrn",
        (~equal_null(receipt_mrn, "mrns.report_mrn")).alias("differs"),
    )


def mrn_conflicts(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find MRNs held by multiple persons at once, with the peak count and first conflict time.

    Holders are counted with a sweep line over start and end events, which avoids a quadratic
    self-join on placeholder MRNs shared by millions of persons.
    """
    periods = get_mrn_periods(Lab(spark, source, study))
    shared_mrns = (
        periods.groupBy("mrn")
        .agg(count_distinct("person_id").alias("holders_ever"))
        .filter(col("holders_ever") > 1)
    )
    boundary_events = [
        struct(col(bound).alias("at"), lit(change).alias("change"))
        for bound, change in ((START, 1), (END, -1))
    ]
    keys = ["mrn", "holders_ever"]
    events = null_safe_join(periods, shared_mrns, ["mrn"]).select(
        *keys, "person_id", inline(array(*boundary_events))
    )
    open_counts = _compute_running_total(
        events.dropna(subset="at"), [*keys, "person_id"]
    )
    # Count each person once: the holder count changes only when their number of open periods
    # moves to or from zero.
    delta = sign("level") - sign(col("level") - col("change"))
    holders = _compute_running_total(
        open_counts.withColumn("change", delta.cast("bigint")), keys
    )
    return (
        holders.filter(col("level") > 1)
        .groupBy(*keys)
        .agg(
            F.max("level").alias("peak_holders"),
            F.min("at").alias("first_conflict_utc"),
        )
        .select("mrn", "peak_holders", "first_conflict_utc", "holders_ever")
    )


def _compute_running_total(events: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ``change`` per key and timestamp, and add its running total as ``level``."""
    net_changes = events.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    prior_totals = add_running_aggregates(
        net_changes, keys, ["at"], {"level": sum_before("change")}
    )
    return prior_totals.withColumn("level", coalesce("level", lit(0)) + col("change"))

"""Audits of how well the report windows cover the specimens received by the laboratory."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    hour,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from labcohort.functions.times import at_time_of_day
from labcohort.operators.joins import null_safe_join
from labcohort.plans.charges import RECEIPT_KEY, is_cbc, is_micro, receipts
from labcohort.plans.windows import join_windows, compute_report_window, get_valid_runs
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import DEFAULT_STUDY, Study

# The cutoffs used by the documentation, the scheduled report and the notebooks, respectively.
CUTOFFS_IN_USE = (time(10, 5), time(10, 36), time(13, 36))


def window_coverage(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count receipts covered by zero, one or multiple runs, per kind and local hour."""
    lab = Lab(spark, source, study)
    keys = ["kind", RECEIPT_DATE, "received_utc"]
    receipt_counts = receipts(lab).groupBy(*keys).agg(count("*").alias("receipts"))
    coverage = (
        join_windows(
            receipt_counts, _get_run_windows(lab), "received_utc", study.zone, "left"
        )
        .groupBy(*keys, "receipts")
        .agg(count("run_id").alias("runs"))
    )
    runs = col("runs")
    buckets = {
        "uncovered": runs == 0,
        "covered_once": runs == 1,
        "covered_again": runs > 1,
    }
    return coverage.groupBy(
        "kind",
        col(RECEIPT_DATE).alias("local_date"),
        hour(lab.local("received_utc")).alias("local_hour"),
    ).agg(
        F.sum("receipts").alias("receipts"),
        *[
            F.sum(when(condition, col("receipts")).otherwise(0)).alias(name)
            for name, condition in buckets.items()
        ],
    )


def missed_specimens(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return CBC specimens that have a same-day micro specimen but are not paired in any window.

    ``reason`` is ``other_unit`` if no micro specimen came from the same unit, ``no_window`` if no
    run covers the CBC specimen, and ``split_window`` otherwise.
    """
    lab = Lab(spark, source, study)
    all_receipts = stage(receipts(lab))
    with_runs = join_windows(
        all_receipts, _get_run_windows(lab), "received_utc", study.zone, "left"
    )
    pair_keys = ["run_id", "person_id", "unit_cd"]
    micro_runs = (
        with_runs.filter(is_micro() & isnotnull("run_id")).select(*pair_keys).distinct()
    )
    unpaired_cbc = (
        null_safe_join(
            with_runs.filter(is_cbc()),
            micro_runs.withColumn("paired", lit(True)),
            pair_keys,
            "left",
        )
        .groupBy(*RECEIPT_KEY, RECEIPT_DATE)
        .agg(count("run_id").alias("runs"), count("paired").alias("catches"))
        .filter(col("catches") == 0)
    )
    patient_day_keys = ["person_id", RECEIPT_DATE]
    # The size of the collected set is bounded by the study's unit allowlist.
    micro_days = (
        all_receipts.filter(is_micro())
        .groupBy(*patient_day_keys)
        .agg(
            count("*").alias("micro_receipts"),
            collect_set("unit_cd").alias("micro_units"),
        )
    )
    reason = (
        when(~array_contains("micro_units", col("unit_cd")), "other_unit")
        .when(col("runs") == 0, "no_window")
        .otherwise("split_window")
    )
    return null_safe_join(unpaired_cbc, micro_days, patient_day_keys).select(
        *RECEIPT_KEY, "micro_receipts", reason.alias("reason")
    )


def cutoff_comparison(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    cutoffs: Sequence[time] = CUTOFFS_IN_USE,
) -> DataFrame:
    """Count the persons, CBC specimens and pairs that each run would yield under each cutoff."""
    lab = Lab(spark, source, study)
    cutoff_structs = [
        struct(
            lit(f"{cutoff:%H:%M}").alias("cutoff"),
            at_time_of_day("window_end", cutoff).alias("cutoff_at"),
        )
        for cutoff in cutoffs
    ]
    windows = (
        get_valid_runs(lab)
        .select("run_id", "window_end", inline(array(*cutoff_structs)))
        .withColumns(compute_report_window(col("window_end"), col("cutoff_at"), study))
    )
    keys = ["run_id", "cutoff"]
    yields = (
        join_windows(receipts(lab), windows, "received_utc", study.zone)
        .groupBy(*keys, "person_id", "unit_cd")
        .agg(count_if(is_cbc()).alias("cbc"), count_if(is_micro()).alias("micro"))
        .filter((col("cbc") > 0) & (col("micro") > 0))
        .groupBy(*keys)
        .agg(
            count_distinct("person_id").alias("persons"),
            F.sum("cbc").alias("cbc_receipts"),
            F.sum(col("cbc") * col("micro")).alias("pairs"),
        )
    )
    return windows.select(*keys, "window_start").join(yields, keys, "left").fillna(0)


def _get_run_windows(lab: Lab) -> DataFrame:
    return get_valid_runs(lab).select("run_id", "start_utc", "end_utc")

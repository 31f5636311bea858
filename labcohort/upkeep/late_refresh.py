"""Restate past reports to include late-arriving charges and results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from labcohort.functions.text import format_accession
from labcohort.operators.joins import null_safe_join
from labcohort.plans.backfill import ReportStore
from labcohort.plans.charges import is_cbc, is_micro
from labcohort.plans.extracts import stage_run_entries
from labcohort.plans.pairing import get_join_key
from labcohort.plans.windows import get_valid_runs
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.scratch import resolve_output_folder, stage
from labcohort.study import DEFAULT_STUDY, Study


def cohort_late_refresh(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    output: str | None = None
) -> DataFrame:
    """Refresh a report store and return per-run counts of the changes caused by late data.

    Runs missing from the store are first backfilled as of their launch time. Reports whose stored
    row count differs from the current count are then overwritten; the others are left untouched.
    Late data only adds rows to a report, so equal row counts imply equal reports.
    """
    lab = Lab(spark, source, study)
    runs = get_valid_runs(lab)
    entries = stage_run_entries(lab, runs)
    changes = stage(_compute_changes_since_launch(runs, entries, study))
    report_store = ReportStore(
        spark, resolve_output_folder(spark, output, "cohort_late_refresh")
    )

    def save_reports(target_runs: DataFrame, report_entries: DataFrame) -> None:
        target_runs = stage(target_runs.select("run_id"))
        if not target_runs.isEmpty():
            report_store.save(
                target_runs,
                report_entries.join(target_runs, "run_id", "left_semi"),
                study,
            )

    save_reports(
        report_store.unfinished(changes), entries.filter(_is_known_at_launch())
    )
    stored_runs = changes.join(report_store.finished(), "run_id")
    save_reports(stored_runs.filter(col("report_rows") != col("rows_now")), entries)
    return changes


def _is_known_at_launch() -> Column:
    return col("known_utc") <= col("end_utc")


def _compute_changes_since_launch(
    runs: DataFrame, entries: DataFrame, study: Study
) -> DataFrame:
    join_key = get_join_key(study)
    micro_counts = (
        entries.filter(is_micro())
        .groupBy(*join_key)
        .agg(count_if(_is_known_at_launch()).alias("then"), count("*").alias("now"))
    )
    run_counts = (
        null_safe_join(entries.filter(is_cbc()), micro_counts, join_key)
        .groupBy("run_id", format_accession("accession_nbr").alias("tube"))
        .agg(
            F.sum(when(_is_known_at_launch(), col("then")).otherwise(0)).alias("then"),
            F.sum("now").alias("now"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("then").alias("rows_at_launch"),
            F.sum("now").alias("rows_now"),
            count_if(isnotnull("tube") & (col("then") == 0)).alias("specimens_added"),
        )
    )
    counts = runs.select("run_id").join(run_counts, "run_id", "left").fillna(0)
    return counts.withColumn("restated", col("rows_now") != col("rows_at_launch"))

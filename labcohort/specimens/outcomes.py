"""Build the study's analysis table of enrolled specimens and their microbiology outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    max_by,
    nullifzero,
    struct,
    when,
)

from labcohort.functions.times import local_date
from labcohort.operators.joins import null_safe_join
from labcohort.operators.sizing import broadcast_if_small
from labcohort.plans.charges import get_receipt_charges
from labcohort.plans.dictionary import get_accepted_statuses
from labcohort.plans.results import render_versions, lookup_assay
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.specimens.enrollment import WASHOUT, enrollment_washout
from labcohort.specimens.panel import build_cbc_panels
from labcohort.storage.scratch import resolve_output_folder, stage, write_table
from labcohort.study import DEFAULT_STUDY, MICRO, Study

_SAME_DAY_KEY = ["person_id", "unit_cd", RECEIPT_DATE]
_ENROLLMENT_KEY = ["person_id", "enrollment_no", "cbc_accession_nbr"]
_ORDER_KEY = ["micro_accession_nbr", "catalog_cd"]


def enrollment_micro_outcomes(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    washout: timedelta = WASHOUT,
    output: str | None = None,
) -> DataFrame:
    """Write each enrolled specimen's cell counts joined to its qualifying micro results.

    The output has one row per result of each micro order for the same person, unit and day.
    ``state`` is ``accepted`` if the result's latest version is accepted, with ``finding`` formatted
    as in reports; ``withdrawn`` if only an earlier version was accepted; otherwise ``pending``. An
    order without results has a single ``no_result`` row. ``output`` must not already exist.
    """
    lab = Lab(spark, source, study)
    enrollments = enrollment_washout(spark, source, study, washout=washout)
    results = _get_qualifying_results(lab, enrollments)
    panels = build_cbc_panels(lab).toDF("person_id", "cbc_accession_nbr", "wbc", "anc")
    joined_df = null_safe_join(
        results, panels, ["person_id", "cbc_accession_nbr"], "left"
    )
    joined_df = null_safe_join(
        joined_df, _get_latest_outcomes(lab, results), ["result_id"], "left"
    )

    is_accepted = isnotnull("status")
    state = (
        when(isnull("result_id"), "no_result")
        .when(is_accepted, "accepted")
        .when(col("ever_accepted"), "withdrawn")
        .otherwise("pending")
    )
    outcomes = joined_df.select(
        *_ENROLLMENT_KEY,
        "wbc",
        "anc",
        *_ORDER_KEY,
        "result_id",
        state.alias("state"),
        when(is_accepted, col("result_text")).alias("finding"),
        when(is_accepted, col("perform_dt_tm")).alias("reported_utc"),
    )
    return write_table(
        outcomes, resolve_output_folder(spark, output, "enrollment_micro_outcomes")
    )


def _get_qualifying_results(lab: Lab, enrollments: DataFrame) -> DataFrame:
    """Return each enrollment's micro orders and result ids (null only if an order has none)."""
    specimens = enrollments.withColumn(
        RECEIPT_DATE, local_date("received_utc", lab.study.zone)
    )
    charges = get_receipt_charges(
        lab, [MICRO], also=["catalog_cd", "result_id"]
    ).select(
        *_SAME_DAY_KEY,
        col("accession_nbr").alias("micro_accession_nbr"),
        "catalog_cd",
        nullifzero("result_id").alias("result_id"),
    )
    specimens = specimens.withColumnRenamed("accession_nbr", "cbc_accession_nbr")
    matches = null_safe_join(charges.distinct(), specimens, _SAME_DAY_KEY)
    matches = stage(matches.select(*_ENROLLMENT_KEY, *_ORDER_KEY, "result_id"))
    orders = matches.groupBy(*_ENROLLMENT_KEY, *_ORDER_KEY).agg(
        F.max("result_id").alias("result_id")
    )
    return matches.filter(isnotnull("result_id")).union(
        orders.filter(isnull("result_id"))
    )


def _get_latest_outcomes(lab: Lab, results: DataFrame) -> DataFrame:
    result_ids = broadcast_if_small(results.select("result_id").dropna())
    versions = (
        lab.table("perform_result")
        .join(result_ids, "result_id", "left_semi")
        .join(get_accepted_statuses(lab), "result_status_cd", "left")
    )
    latest_df = versions.groupBy("result_id").agg(
        max_by(struct("*"), struct("perform_dt_tm", "perform_result_id")).alias(
            "latest"
        ),
        bool_or(isnotnull("status")).alias("ever_accepted"),
    )
    return render_versions(
        lab, lookup_assay(lab, latest_df.select("latest.*", "ever_accepted"))
    )

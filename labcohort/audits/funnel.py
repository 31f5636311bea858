"""Cohort attrition funnel: how many charges pass each filter of the CBC and micro extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
)

from labcohort.operators.filters import is_null_or_in_allowlist, is_in_allowlist
from labcohort.operators.joins import deduplicate_before_shuffle, join_sparse_lookup
from labcohort.operators.sizing import broadcast_if_small
from labcohort.plans.charges import is_cbc, tag_charge_kinds
from labcohort.plans.results import RANGE_ID, get_accepted_versions
from labcohort.plans.windows import join_windows, get_valid_runs
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.study import CBC, DEFAULT_STUDY, MICRO, Study

_LAST_STAGE = {CBC: 10, MICRO: 6}

# Exclusion reasons in stage order, starting at stage 2.
_EXCLUSION_REASONS = (
    "unknown_person",
    "unknown_encounter",
    "unlisted_unit",
    "unlisted_facility",
    "outside_windows",
    "unknown_result",
    "unlisted_assay",
    "not_accepted",
    "unknown_range",
)


def cohort_funnel(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the charges and patients remaining after each funnel stage, per kind.

    Stages: 1 allowlisted procedure, 2 known person, 3 known encounter, 4 allowlisted unit,
    5 allowlisted or null facility, 6 within a run's window. CBC only: 7 known result,
    8 allowlisted or null assay, 9 accepted version, 10 accepted version with a known reference
    range.
    """
    per_patient = (
        _progress(Lab(spark, source, study))
        .groupBy("kind", "patient_id", "reached")
        .agg(count("*").alias("charges"))
    )
    # Add a zero-count placeholder per kind so that stages with no charges still appear.
    placeholders = [
        struct(
            lit(kind).alias("kind"), lit(last).alias("reached"), lit(0).alias("charges")
        )
        for kind, last in _LAST_STAGE.items()
    ]
    return (
        per_patient.unionByName(
            spark.tvf.inline(array(*placeholders)), allowMissingColumns=True
        )
        .withColumn("stage", explode(sequence(lit(1), "reached")))
        .groupBy("kind", "stage")
        .agg(
            F.sum("charges").alias("charges"),
            count_distinct("patient_id").alias("patients"),
        )
    )


def charge_trace(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each CBC or micro charge with the first filter that excludes it from all extracts.

    ``outcome`` is ``extracted`` if the charge passes every filter. Use this to find out why a
    specimen is missing from the report.
    """
    last_stage = when(is_cbc(), _LAST_STAGE[CBC]).otherwise(_LAST_STAGE[MICRO])
    exclusion_reason = try_element_at(lit(list(_EXCLUSION_REASONS)), "reached")
    outcome = when(col("reached") == last_stage, "extracted").otherwise(
        exclusion_reason
    )
    progress = _progress(Lab(spark, source, study))
    return progress.select(
        "kind", "charge_event_id", "patient_id", outcome.alias("outcome")
    )


def _progress(lab: Lab) -> DataFrame:
    """Return one row per charge and kind, with the last stage it passed in ``reached``."""
    charges = _join_charge_details(lab).groupBy("kind", "patient_id", "charge_event_id")
    return charges.agg(F.max(_stage_reached(lab)).alias("reached"))


def _join_charge_details(lab: Lab) -> DataFrame:
    """Left-join charges for allowlisted procedures to related tables and each covering run."""
    persons = lab.table("person").select("person_id")
    windows = get_valid_runs(lab).select("run_id", "start_utc", "end_utc")
    ranges = lab.table("reference_range_factor").select(
        RANGE_ID, lit(True).alias("has_range")
    )
    accepted = (
        get_accepted_versions(lab)
        .join(broadcast_if_small(ranges), RANGE_ID, "left")
        .groupBy("result_id")
        .agg(count("has_range").alias("ranged_versions"))
    )
    results = lab.table("lab_result").withColumn("has_result", lit(True))
    tagged = tag_charge_kinds(
        lab, lab.charges().drop("accession_nbr", "activity_type_cd", "posted_dt_tm")
    )
    charges = (
        deduplicate_before_shuffle(tagged, lab.units())
        .join(persons, col("patient_id") == col("person_id"), "left")
        .join(lab.units().withColumn("has_encounter", lit(True)), "encntr_id", "left")
    )
    charges = join_sparse_lookup(
        charges,
        results.join(accepted, "result_id", "left"),
        "result_id",
        "charge_event_id",
    )
    return join_windows(charges, windows, "in_lab_dt_tm", lab.study.zone, "left")


def _stage_reached(lab: Lab) -> Column:
    conditions = {
        2: isnotnull("person_id"),
        3: col("has_encounter"),
        4: is_in_allowlist("unit_cd", lab.codes("unit")),
        5: is_null_or_in_allowlist("patient_fac_cd", lab.codes("facility")),
        6: isnotnull("run_id"),
        7: is_cbc() & col("has_result"),
        8: is_null_or_in_allowlist("task_assay_cd", lab.codes("assay")),
        9: isnotnull("ranged_versions"),
        10: col("ranged_versions") > 0,
    }
    exit_stages = [
        when(~cond.eqNullSafe(True), stage - 1) for stage, cond in conditions.items()
    ]
    return coalesce(*exit_stages, lit(max(conditions)))

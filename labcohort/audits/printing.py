"""Audits for blank, imprecise or ambiguous values in the rendered report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    lit,
)

from labcohort.functions.text import format_accession, trim_to_null
from labcohort.operators.sizing import broadcast_if_small
from labcohort.plans.aliases import get_aliases_by_type
from labcohort.plans.results import (
    FORMAT_KEY,
    get_accepted_versions,
    measurements,
    render_versions,
    get_valid_formats,
    lookup_assay,
)
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.study import DEFAULT_STUDY, Study


def blank_result_audit(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count accepted result versions, and those that render blank, per assay and result type."""
    lab = Lab(spark, source, study)
    rendered = render_versions(lab, lookup_assay(lab, get_accepted_versions(lab)))
    return rendered.groupBy("task_assay_cd", "type_meaning").agg(
        count("*").alias("versions"),
        count_if(trim_to_null("result_text").isNull()).alias("blank"),
    )


def unformatted_assays(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find instrument/assay pairs whose numeric results fall back to the default precision."""
    lab = Lab(spark, source, study)
    used_keys = lookup_assay(lab, measurements(lab)).select(*FORMAT_KEY).distinct()
    return used_keys.join(
        broadcast_if_small(get_valid_formats(lab)), FORMAT_KEY, "left_anti"
    )


def accession_collisions(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find formatted accessions that map to multiple raw numbers or patients.

    These collisions can lead to the wrong specimen tube being pulled.
    """
    return (
        Lab(spark, source, study)
        .table("charge_event")
        .filter(isnotnull("accession_nbr"))
        .select("accession_nbr", "patient_id")
        .distinct()
        .groupBy(format_accession("accession_nbr").alias("accession"))
        .agg(
            count_distinct("accession_nbr").alias("raw_numbers"),
            count_distinct("patient_id").alias("patients"),
        )
        .filter(greatest("raw_numbers", "patients") > 1)
    )


def padded_match_keys(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find names and MRNs with leading or trailing spaces.

    The padding is invisible in the HTML table but breaks exact matching.
    """
    lab = Lab(spark, source, study)
    names = lab.table("person").select("person_id", lit("name"), "name_full_formatted")
    mrns = get_aliases_by_type(lab).select("person_id", lit("mrn"), "alias_value")
    key_values = names.union(mrns).toDF("person_id", "field", "stored_text")
    trimmed = key_values.withColumn("trimmed_text", trim_to_null("stored_text"))
    return trimmed.filter(~equal_null("stored_text", "trimmed_text")).distinct()

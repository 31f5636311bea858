"""Audits of matching on name, MRN and location. None of these materializes the report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    grouping,
    isnotnull,
    try_divide,
    when,
)

from labcohort.operators.joins import natural_join, null_safe_join
from labcohort.plans.aliases import is_placeholder_mrn
from labcohort.plans.extracts import stage_run_entries
from labcohort.plans.pairing import DISPLAY_JOIN_KEY, count_entries_by_kind
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.study import CBC, DEFAULT_STUDY, MICRO, Study


def false_match_audit(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find pairs of different persons joined in a run's report, with the cause and row count.

    The cause is ``shared_mrn``, ``namesake`` (no MRN) or ``unidentified`` (no MRN or name).
    """
    entries = stage_run_entries(Lab(spark, source, study))

    def count_rows_per_person(kind: str) -> DataFrame:
        person = col("person_id").alias(f"{kind}_person_id")
        filtered = entries.filter(col("kind") == kind)
        return filtered.groupBy(*DISPLAY_JOIN_KEY, person).agg(
            count("*").alias(f"{kind}_rows")
        )

    cause = (
        when(isnotnull("mrn"), "shared_mrn")
        .when(isnotnull("patient_name"), "namesake")
        .otherwise("unidentified")
    )
    return (
        natural_join(count_rows_per_person(CBC), count_rows_per_person(MICRO))
        .filter(col("cbc_person_id") != col("micro_person_id"))
        .groupBy("run_id", "cbc_person_id", "micro_person_id", cause.alias("cause"))
        .agg(F.sum(col("cbc_rows") * col("micro_rows")).alias("report_rows"))
    )


def near_miss_audit(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find unreported MRNs with both tests in a run, and flag whether name or location matched."""
    entries = stage_run_entries(Lab(spark, source, study), for_pairing=False)
    entries = entries.filter(~is_placeholder_mrn("mrn"))
    keys = ["run_id", "mrn"]
    name = "patient_name"
    location = "pt_location"
    grouped_counts = entries.groupingSets(
        [[*keys, name, location], [*keys, name], [*keys, location]],
        *keys,
        name,
        location,
    ).agg(
        *count_entries_by_kind(),
        (grouping(name) == 0).alias("by_name"),
        (grouping(location) == 0).alias("by_location"),
    )
    by_name = col("by_name")
    by_location = col("by_location")
    has_both_tests = (col("cbc_rows") > 0) & (col("micro_rows") > 0)
    per_mrn = grouped_counts.groupBy(*keys).agg(
        F.sum(when(by_name & by_location, col("cbc_rows"))).alias("cbc_rows"),
        F.sum(when(by_name & by_location, col("micro_rows"))).alias("micro_rows"),
        bool_or(has_both_tests & by_name).alias("name_agrees"),
        bool_or(has_both_tests & by_location).alias("location_agrees"),
        bool_or(has_both_tests & by_name & by_location).alias("reported"),
    )
    return per_mrn.filter(has_both_tests & ~col("reported")).drop("reported")


def match_key_fanout(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the join fan-out of each (name, MRN, location) key and its share of a run's rows."""
    per_key = (
        stage_run_entries(Lab(spark, source, study), for_pairing=False)
        .groupBy(*DISPLAY_JOIN_KEY)
        .agg(*count_entries_by_kind(), count_distinct("person_id").alias("persons"))
        .withColumn("report_rows", col("cbc_rows") * col("micro_rows"))
    )
    totals = per_key.groupBy("run_id").agg(F.sum("report_rows").alias("run_rows"))
    return null_safe_join(per_key, totals, ["run_id"]).select(
        *DISPLAY_JOIN_KEY,
        "cbc_rows",
        "micro_rows",
        "report_rows",
        "persons",
        try_divide("report_rows", "run_rows").alias("run_share"),
    )

"""Individual report steps, run over the full history independently of any single report run.

Use them to inspect a step's output when debugging a report, or as a basis for other studies.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from labcohort.functions.results import ALPHA_WITH_COMMENT, combine_value_comment
from labcohort.functions.text import format_accession
from labcohort.functions.times import local_date, timestamp
from labcohort.operators.filters import filter_allowlist, filter_null_or_allowlist
from labcohort.operators.joins import natural_join
from labcohort.operators.sequences import row_index
from labcohort.plans.aliases import get_aliases_by_type, lookup_alias_as_of
from labcohort.plans.charges import (
    RECEIPT_KEY,
    join_event_context,
    receipts,
    filter_study_charges,
)
from labcohort.plans.dictionary import (
    get_accepted_statuses,
    lookup_code_display,
    lookup_code_meaning,
)
from labcohort.plans.extracts import CODE_DISPLAY_COLUMNS
from labcohort.plans.results import get_first_acceptances, lookup_plain_text
from labcohort.plans.windows import join_charges_to_runs, get_valid_runs
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import CBC, DEFAULT_STUDY, MICRO, Study


def typed_charges(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return all charges with declared types, empty strings as null and a receipt date."""
    return Lab(spark, source, study).charges()


def charges_in_period(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the charges received between local times ``start`` and ``end``, inclusive."""
    return Lab(spark, source, study).charges_between(timestamp(start), timestamp(end))


def study_unit_visits(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the encounters in the study's care units."""
    lab = Lab(spark, source, study)
    return filter_allowlist(lab.units(), "unit_cd", lab.codes("unit"))


def study_assay_results(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the results whose assay is null or in the study's allowlist."""
    lab = Lab(spark, source, study)
    return filter_null_or_allowlist(
        lab.table("lab_result"), "task_assay_cd", lab.codes("assay")
    )


def charges_in_context(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the charges that match a person and an encounter, with patient name and unit."""
    lab = Lab(spark, source, study)
    charges = lab.table("charge_event").select(
        "charge_event_id", "patient_id", "encntr_id"
    )
    enriched = join_event_context(lab, charges.distinct())
    return enriched.select(
        "charge_event_id", "person_id", "patient_name", "encntr_id", "unit_cd"
    )


def distinct_orders(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the study's orders as in the extracts: one row per lab section, received or not.

    Multiple results, bills or duplicate charges add no rows. Deduplication uses the underlying
    person, raw accession and codes rather than display text, so two rows may look identical.
    """
    lab = Lab(spark, source, study)
    orders = lookup_code_display(
        lab, _get_distinct_orders(lab, also=["activity_type_cd"]), CODE_DISPLAY_COLUMNS
    )
    accession = format_accession("accession_nbr").alias("accession")
    return orders.select(
        "kind",
        "patient_name",
        accession,
        "received_local",
        *CODE_DISPLAY_COLUMNS.values(),
    )


def order_history(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return all study orders, received or not, with the display values used in reports."""
    return _get_decoded_orders(Lab(spark, source, study))


def same_day_orders(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join CBC orders to microbiology orders on person, location and local date.

    This is the cohort that the reporting windows approximate. The join on location is null-safe.
    """
    orders = stage(
        _get_decoded_orders(Lab(spark, source, study)).dropna(subset="local_date")
    )

    def get_orders_by_kind(kind: str) -> DataFrame:
        renames = {
            name: f"{kind}_{name}"
            for name in ("accession", "received_local", "order_procedure")
        }
        return (
            orders.filter(col("kind") == kind).drop("kind").withColumnsRenamed(renames)
        )

    return natural_join(get_orders_by_kind(CBC), get_orders_by_kind(MICRO))


def mrn_at_launch(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the MRN as of launch time for each person with a study order in each run's window."""
    lab = Lab(spark, source, study)
    orders = filter_study_charges(
        lab, join_charges_to_runs(lab, get_valid_runs(lab)), ["run_id", "end_utc"]
    )
    persons = stage(orders.select("run_id", "end_utc", "person_id").distinct())
    return lookup_alias_as_of(persons, get_aliases_by_type(lab), "end_utc").drop(
        "end_utc"
    )


def daily_acceptances(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count result versions by local date and accepted status, including automatic acceptance."""
    lab = Lab(spark, source, study)
    accepted = lab.table("perform_result").join(
        get_accepted_statuses(lab), "result_status_cd"
    )
    perform_date = local_date("perform_dt_tm", study.zone).alias("local_date")
    return accepted.groupBy(perform_date, "status").agg(count("*").alias("versions"))


def acceptance_times(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each result's first acceptance time, the earliest it could appear in a report."""
    return get_first_acceptances(Lab(spark, source, study))


def named_results(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each result with the display text of its assay."""
    lab = Lab(spark, source, study)
    return lookup_code_display(lab, lab.table("lab_result"), {"task_assay_cd": "assay"})


def version_meanings(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each result version with the code meanings of its status and type."""
    lab = Lab(spark, source, study)
    meaning_columns = {"result_status_cd": "status", "result_type_cd": "type_meaning"}
    versions = lookup_code_meaning(lab, lab.table("perform_result"), meaning_columns)
    return versions.select("perform_result_id", "result_id", *meaning_columns.values())


def version_comments(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each result version with its plain-text comment, regardless of result type."""
    lab = Lab(spark, source, study)
    versions = lookup_plain_text(lab, lab.table("perform_result"))
    return versions.select("perform_result_id", "result_id", "note")


def commented_results(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the value, comment and combined display text of each alpha-with-comment version."""
    lab = Lab(spark, source, study)
    with_type = lookup_code_meaning(
        lab, lab.table("perform_result"), {"result_type_cd": "meaning"}
    )
    versions = lookup_plain_text(
        lab, with_type.filter(col("meaning") == ALPHA_WITH_COMMENT)
    )
    display = combine_value_comment("result_value_alpha", "long_text_id", "note")
    return versions.select(
        "perform_result_id", "result_value_alpha", "note", display.alias("shown")
    )


def daily_worklist(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Index specimens from 0 in arrival order within each kind and receipt date."""
    order_by = ["received_utc", "accession_nbr", "person_id", "unit_cd"]
    indexed = row_index(
        receipts(Lab(spark, source, study)), ["kind", RECEIPT_DATE], order_by
    )
    return indexed.select("kind", RECEIPT_DATE, "row_index", *RECEIPT_KEY)


def patient_directory(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each person's ``position`` in report order: null names first, then by code point."""
    persons = (
        Lab(spark, source, study).table("person").toDF("person_id", "patient_name")
    )
    return row_index(persons, [], ["patient_name", "person_id"], "position")


def _get_distinct_orders(lab: Lab, also: Sequence[str] = ()) -> DataFrame:
    order_columns = ["accession_nbr", "catalog_cd", *also]
    charges = filter_study_charges(
        lab, lab.table("charge_event"), [*order_columns, "in_lab_dt_tm"]
    )
    received = lab.local("in_lab_dt_tm").alias("received_local")
    return charges.select(
        "kind", "person_id", "patient_name", "unit_cd", received, *order_columns
    ).distinct()


def _get_decoded_orders(lab: Lab) -> DataFrame:
    display_columns = {"unit_cd": "pt_location", "catalog_cd": "order_procedure"}
    return lookup_code_display(lab, _get_distinct_orders(lab), display_columns).select(
        "kind",
        "person_id",
        "patient_name",
        "pt_location",
        col("received_local").cast("date").alias("local_date"),
        format_accession("accession_nbr").alias("accession"),
        "received_local",
        "order_procedure",
    )

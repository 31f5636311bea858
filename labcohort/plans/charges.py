"""Filter, enrich and deduplicate raw charges to derive the study's specimens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from labcohort.functions.text import format_accession
from labcohort.operators.filters import (
    filter_allowlist,
    filter_null_or_allowlist,
    is_in_allowlist,
)
from labcohort.operators.joins import deduplicate_before_shuffle, null_safe_join
from labcohort.plans.dictionary import lookup_code_display
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.study import CBC, DEFAULT_STUDY, KINDS, MICRO, Study

# Within a kind, these columns identify a receipt: one specimen received by the laboratory.
RECEIPT_KEY = ("person_id", "unit_cd", "accession_nbr", "received_utc")

# Charges that match on these columns are duplicates: they bill for the same service.
_CHARGE_DEDUP_KEY = (
    "patient_id",
    "encntr_id",
    "result_id",
    "accession_nbr",
    "in_lab_dt_tm",
    "catalog_cd",
    "activity_type_cd",
)


def is_cbc() -> Column:
    """Return a predicate for rows whose ``kind`` is a complete blood count (CBC)."""
    return col("kind") == CBC


def is_micro() -> Column:
    """Return a predicate for rows whose ``kind`` is a microbiology order."""
    return col("kind") == MICRO


def tag_charge_kinds(
    lab: Lab, charges: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return one row per charge and ``kind`` whose allowlist contains the charge's procedure."""
    kind_conditions = {
        kind: is_in_allowlist("catalog_cd", lab.codes(kind)) for kind in kinds
    }
    matches_any = lit(False)
    for condition in kind_conditions.values():
        matches_any = matches_any | condition
    tags = array(
        *[when(condition, kind) for kind, condition in kind_conditions.items()]
    )
    tagged = (
        charges.filter(matches_any)
        .withColumn("kind", tags)
        .withColumn("kind", explode("kind"))
    )
    return tagged.filter(isnotnull("kind"))


def join_event_context(lab: Lab, charges: DataFrame) -> DataFrame:
    """Inner join charges to their encounter and person, adding ``unit_cd`` and ``patient_name``.

    ``patient_id`` is renamed to ``person_id``.
    """
    persons = lab.table("person").withColumnRenamed(
        "name_full_formatted", "patient_name"
    )
    valid_charges = charges.withColumnRenamed("patient_id", "person_id").filter(
        "person_id IS NOT NULL"
    )
    return null_safe_join(
        valid_charges.join(lab.units(), "encntr_id"), persons, ["person_id"]
    )


def filter_study_charges(
    lab: Lab, charges: DataFrame, columns: Sequence[str], kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Filter charges to the study's procedures, facilities and units. May drop duplicate rows.

    The result has ``kind``, ``person_id``, ``patient_name``, ``unit_cd`` and the given ``columns``.
    """
    return filter_study_units(
        lab, filter_allowlisted_charges(lab, charges, columns, kinds)
    )


def filter_allowlisted_charges(
    lab: Lab, charges: DataFrame, columns: Sequence[str], kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Filter charges to the study's procedures and facilities.

    The result has ``kind``, ``patient_id``, ``encntr_id`` and the given ``columns``.
    """
    facility_charges = filter_null_or_allowlist(
        charges, "patient_fac_cd", lab.codes("facility")
    )
    return tag_charge_kinds(lab, facility_charges, kinds).select(
        "kind", "patient_id", "encntr_id", *columns
    )


def filter_study_units(lab: Lab, charges: DataFrame) -> DataFrame:
    """Apply ``join_event_context`` and filter to the study's units. May drop duplicate rows."""
    enriched = join_event_context(lab, deduplicate_before_shuffle(charges, lab.units()))
    return filter_allowlist(enriched, "unit_cd", lab.codes("unit"))


def get_receipt_charges(
    lab: Lab, kinds: Sequence[str] = KINDS, also: Sequence[str] = ()
) -> DataFrame:
    """Return the study's charges that have an accession number and a received timestamp.

    The result has the receipt columns plus any extra columns listed in ``also``.
    """
    valid_charges = lab.charges().filter(
        isnotnull("in_lab_dt_tm") & isnotnull("accession_nbr")
    )
    valid_charges = valid_charges.withColumnRenamed("in_lab_dt_tm", "received_utc")
    columns = ["accession_nbr", "received_utc", RECEIPT_DATE, *also]
    return filter_study_charges(lab, valid_charges, columns, kinds)


def receipts(lab: Lab, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return one row per receipt: ``kind``, the ``RECEIPT_KEY`` columns and ``receipt_date``."""
    return (
        get_receipt_charges(lab, kinds)
        .select("kind", *RECEIPT_KEY, RECEIPT_DATE)
        .distinct()
    )


def study_receipts(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each CBC and micro specimen received from the study's units, with its charge count."""
    lab = Lab(spark, source, study)
    charge_counts = (
        get_receipt_charges(lab, also=["charge_event_id"])
        .groupBy("kind", *RECEIPT_KEY)
        .agg(count_distinct("charge_event_id").alias("charges"))
    )
    received_local = lab.local("received_utc").alias("received_local")
    return charge_counts.select("kind", *RECEIPT_KEY, received_local, "charges")


def decoded_charges(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return distinct charges with formatted accession number, local time and code display text."""
    lab = Lab(spark, source, study)
    display_columns = {
        "catalog_cd": "order_procedure",
        "activity_type_cd": "activity_type",
        "patient_fac_cd": "facility",
        "unit_cd": "pt_location",
    }
    charges = (
        lab.table("charge_event")
        .drop("patient_id", "result_id", "posted_dt_tm")
        .distinct()
    )
    charges_with_unit = charges.join(lab.units(), "encntr_id", "left")
    return lookup_code_display(lab, charges_with_unit, display_columns).select(
        "charge_event_id",
        format_accession("accession_nbr").alias("accession"),
        lab.local("in_lab_dt_tm").alias("received_local"),
        *display_columns.values(),
    )


def deduplicated_charges(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the earliest charge for each billed service, with rebill and redelivery counts.

    A rebilled charge has a new ID; a redelivered charge is an exact duplicate.
    """
    earliest_charge = F.min(struct("posted_dt_tm", "charge_event_id"))
    duplicate_counts = (
        Lab(spark, source, study)
        .table("charge_event")
        .groupBy(*_CHARGE_DEDUP_KEY, "charge_event_id", "posted_dt_tm")
        .agg((count("*") - 1).alias("copies"))
    )
    deduplicated = duplicate_counts.groupBy(*_CHARGE_DEDUP_KEY).agg(
        earliest_charge.alias("first"),
        (count("*") - 1).alias("rebilled"),
        F.sum("copies").alias("redelivered"),
    )
    return deduplicated.select(
        "first.charge_event_id",
        "patient_id",
        "first.posted_dt_tm",
        "rebilled",
        "redelivered",
    )

"""Build the report's two extracts: accepted CBC results and microbiology orders.

Both come from a single pass over the charges, as one table of *entries* distinguished by ``kind``.
An entry is one extract row. It retains the IDs and codes behind its display values, because rows
with the same display values but different codes are distinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from labcohort.functions.text import format_accession
from labcohort.operators.filters import filter_null_or_allowlist
from labcohort.operators.joins import null_safe_join
from labcohort.operators.prefilter import KeyPrefilter
from labcohort.operators.sequences import row_index
from labcohort.operators.sizing import fits_broadcast, stage_if_large
from labcohort.plans.aliases import get_aliases_by_type, lookup_alias_as_of
from labcohort.plans.charges import (
    filter_study_units,
    is_cbc,
    is_micro,
    filter_allowlisted_charges,
)
from labcohort.plans.dictionary import lookup_code_display
from labcohort.plans.results import (
    join_result_chain,
    format_reference_ranges,
    render_versions,
)
from labcohort.plans.windows import join_charges_to_runs, get_valid_runs
from labcohort.sources.lab import Lab
from labcohort.sources.narrowing import PATIENT_TABLES, RESULT_TABLES
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import CBC, DEFAULT_STUDY, KINDS, MICRO, Study

RESULT_TEXT_COLUMNS = ("assay", "cbc_result", "reference_low", "reference_high")
_INTERNAL_ID_COLUMNS = ("person_id", "catalog_cd", "unit_cd", "activity_type_cd")
_ORDER_KEY = (
    "run_id",
    "end_utc",
    "kind",
    "accession_nbr",
    "received_local",
    *_INTERNAL_ID_COLUMNS,
)
ENTRY_KEY = (*_ORDER_KEY, *RESULT_TEXT_COLUMNS)
# Within a run, all charges for a visit share the same unit, patient name and MRN.
_VISIT_KEY = ("run_id", "end_utc", "kind", "person_id", "encntr_id")
_CHARGE_COLUMNS = (
    "run_id",
    "end_utc",
    "accession_nbr",
    "in_lab_dt_tm",
    "catalog_cd",
    "activity_type_cd",
    "result_id",
    "posted_dt_tm",
)
CODE_DISPLAY_COLUMNS = {
    "catalog_cd": "order_procedure",
    "unit_cd": "pt_location",
    "activity_type_cd": "activity_type",
}
ENTRY_COLUMNS = {
    **dict.fromkeys(("run_id", *_INTERNAL_ID_COLUMNS), "bigint"),
    **dict.fromkeys(("end_utc", "received_local", "known_utc"), "timestamp_ntz"),
    **dict.fromkeys(("kind", "accession_nbr", "patient_name", "mrn"), "string"),
    **dict.fromkeys((*CODE_DISPLAY_COLUMNS.values(), *RESULT_TEXT_COLUMNS), "string"),
}

# Sort by the display columns, but use the raw accession number. Internal IDs only break ties.
ENTRY_ORDER = (
    "patient_name",
    "accession_nbr",
    "mrn",
    "received_local",
    "order_procedure",
    "pt_location",
    "activity_type",
    *RESULT_TEXT_COLUMNS,
    *_INTERNAL_ID_COLUMNS,
)


def build_extract_entries(
    lab: Lab,
    charges: DataFrame,
    kinds: Sequence[str] = KINDS,
    *,
    for_pairing: bool = False,
) -> DataFrame:
    """Build extract entries from charges tagged with a run's ``run_id`` and ``end_utc``.

    The MRN is resolved as of the run's ``end_utc``. ``known_utc`` is the earliest time at which
    all of the entry's data was available in the laboratory system. ``for_pairing`` skips the result
    lookup for CBCs that cannot be paired because no micro order in the run has their patient name.

    Charges far outnumber visits, so patient details are looked up per visit and joined last, after
    the charges have been joined to their results.
    """
    orders = stage(filter_allowlisted_charges(lab, charges, _CHARGE_COLUMNS, kinds))
    visits = stage(filter_study_units(lab, _get_distinct_visits(orders)))
    if for_pairing:
        micro_patients = visits.filter(is_micro()).select("run_id", "patient_name")
        visits = stage_if_large(
            null_safe_join(visits, micro_patients, micro_patients.columns, "left_semi")
        )
    orders = orders.withColumnsRenamed(
        {"patient_id": "person_id", "posted_dt_tm": "known_utc"}
    )
    extract_rows = orders.filter(is_micro()).withColumns(
        {col_name: lit(None).cast("string") for col_name in RESULT_TEXT_COLUMNS}
    )
    if CBC in kinds:
        visit_filter = KeyPrefilter(visits.filter(is_cbc()).select(*_VISIT_KEY))
        extract_rows = extract_rows.unionByName(
            _join_results(lab, visit_filter.passed(orders.filter(is_cbc())))
        )
    visits = lookup_alias_as_of(visits, get_aliases_by_type(lab), "end_utc")
    entries = (
        null_safe_join(extract_rows, visits, _VISIT_KEY)
        .withColumn("received_local", lab.local("in_lab_dt_tm"))
        .groupBy(*ENTRY_KEY, "patient_name", "mrn")
        .agg(F.min("known_utc").alias("known_utc"))
    )
    return lookup_code_display(lab, entries, CODE_DISPLAY_COLUMNS)


def build_prefiltered_entries(lab: Lab, charges: DataFrame) -> DataFrame:
    """Build entries to pair for a small subset of charges, prefiltering large tables to match."""
    charges = stage_if_large(charges)
    return build_extract_entries(
        lab.narrowed_to(charges, PATIENT_TABLES), charges, for_pairing=True
    )


def stage_run_entries(
    lab: Lab, runs: DataFrame | None = None, *, for_pairing: bool = True
) -> DataFrame:
    """Build and stage the entries for ``runs``, which defaults to all valid recorded runs."""
    charges = join_charges_to_runs(lab, get_valid_runs(lab) if runs is None else runs)
    return stage(build_extract_entries(lab, charges, for_pairing=for_pairing))


def get_display_columns(kind: str) -> dict[str, Column]:
    """Map the extract's output column names to their expressions, in display order."""
    display_columns = {
        "patient_name": col("patient_name"),
        f"{kind}_accession_nbr": format_accession("accession_nbr"),
        "mrn": col("mrn"),
        f"{kind}_date_time_in_lab": col("received_local"),
        f"{kind}_order_procedure": col("order_procedure"),
        "pt_location": col("pt_location"),
        f"{kind}_activity_type": col("activity_type"),
    }
    if kind == CBC:
        display_columns |= {col_name: col(col_name) for col_name in RESULT_TEXT_COLUMNS}
    return display_columns


def format_extract(
    entries: DataFrame, kind: str, extra_cols: Sequence[str]
) -> DataFrame:
    """Select the display columns for ``kind``, preceded by any ``extra_cols`` not among them."""
    display_columns = get_display_columns(kind)
    return entries.withColumns(display_columns).select(
        *[name for name in extra_cols if name not in display_columns], *display_columns
    )


def cbc_extract(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the accepted CBC results in each run's window, formatted and numbered.

    Accepted versions with different formatted values appear as separate rows.
    """
    return _build_numbered_extract(Lab(spark, source, study), CBC)


def micro_extract(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the numbered microbiology orders in each run's window, with or without results."""
    return _build_numbered_extract(Lab(spark, source, study), MICRO)


def _build_numbered_extract(lab: Lab, kind: str) -> DataFrame:
    entries = build_extract_entries(
        lab, join_charges_to_runs(lab, get_valid_runs(lab)), [kind]
    )
    return format_extract(
        row_index(entries, ["run_id"], ENTRY_ORDER), kind, ["run_id", "row_index"]
    )


def _get_distinct_visits(orders: DataFrame) -> DataFrame:
    """Return distinct visits, avoiding a shuffle when the orders are small enough to broadcast."""
    if fits_broadcast(orders):
        orders = orders.coalesce(1)
    return orders.select(
        "run_id", "end_utc", "kind", "patient_id", "encntr_id"
    ).distinct()


def _join_results(lab: Lab, orders: DataFrame) -> DataFrame:
    """Join orders to accepted versions of allowlisted assays, adding ``RESULT_TEXT_COLUMNS``."""
    assays = lab.codes("assay")
    lab = lab.narrowed_to(orders, RESULT_TABLES)
    if not fits_broadcast(orders):
        result_filter = KeyPrefilter(orders.select("result_id"))
        table_names = ("lab_result", "perform_result")
        lab = lab.with_tables(
            **{name: result_filter.passed(lab.table(name)) for name in table_names}
        )
    order_results = join_result_chain(lab, orders, format_reference_ranges(lab))
    order_results = filter_null_or_allowlist(order_results, "task_assay_cd", assays)
    rendered = lookup_code_display(
        lab, render_versions(lab, order_results), {"task_assay_cd": "assay"}
    )
    return rendered.withColumns(
        {
            "cbc_result": col("result_text"),
            "known_utc": greatest("known_utc", "perform_dt_tm"),
        }
    ).select(*orders.columns, *RESULT_TEXT_COLUMNS)

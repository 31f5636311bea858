"""Join CBC entries to microbiology entries to produce report rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from labcohort.operators.joins import natural_join, null_safe_join
from labcohort.operators.sequences import row_index
from labcohort.plans.charges import is_cbc, is_micro
from labcohort.plans.extracts import ENTRY_ORDER, format_extract
from labcohort.study import CBC, MICRO, Study

REPORT_COLUMNS = {
    "patient_name": "string",
    "cbc_accession_nbr": "string",
    "mrn": "string",
    "cbc_date_time_in_lab": "timestamp_ntz",
    "cbc_order_procedure": "string",
    "pt_location": "string",
    "cbc_activity_type": "string",
    "assay": "string",
    "cbc_result": "string",
    "reference_low": "string",
    "reference_high": "string",
    "micro_accession_nbr": "string",
    "micro_date_time_in_lab": "timestamp_ntz",
    "micro_order_procedure": "string",
    "micro_activity_type": "string",
}

# Within a run, the report matches patients on display values rather than internal IDs.
DISPLAY_JOIN_KEY = ("run_id", "patient_name", "mrn", "pt_location")


def get_join_key(study: Study) -> list[str]:
    """Return the join key columns used to pair entries. The comparison is null-safe."""
    return (
        [*DISPLAY_JOIN_KEY, "person_id"]
        if study.match_on_person
        else list(DISPLAY_JOIN_KEY)
    )


def pair_entries(cbc: DataFrame, micro: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join CBC and micro entries on ``key``, returning the key and report columns."""
    return natural_join(
        format_extract(cbc, CBC, key), format_extract(micro, MICRO, key), key
    )


def build_numbered_report(entries: DataFrame, study: Study) -> DataFrame:
    """Build report rows from staged entries, with ``run_id`` and a 0-based ``row_index`` per run.

    Rows are ordered by the CBC extract, then by the micro extract. Only the entries are sorted, not
    the joined rows: each CBC entry reserves one index per matching micro entry.
    """
    key = get_join_key(study)
    cbc = entries.filter(is_cbc())
    micro = entries.filter(is_micro())
    micro_counts = micro.groupBy(*key).agg(count("*").alias("partners"))
    cbc = null_safe_join(cbc, micro_counts, key)
    cbc = row_index(cbc, ["run_id"], ENTRY_ORDER, "first_index", weight="partners")
    micro = row_index(micro, key, ENTRY_ORDER, "partner_no")
    pairs = natural_join(
        format_extract(cbc, CBC, [*key, "first_index"]),
        format_extract(micro, MICRO, [*key, "partner_no"]),
        key,
    )
    index = col("first_index") + col("partner_no")
    return pairs.select("run_id", index.alias("row_index"), *REPORT_COLUMNS)


def count_entries_by_kind() -> list[Column]:
    """Return aggregate expressions counting entries by kind: ``cbc_rows`` and ``micro_rows``."""
    return [
        count_if(is_cbc()).alias("cbc_rows"),
        count_if(is_micro()).alias("micro_rows"),
    ]


def count_report_rows(entries: DataFrame, study: Study) -> DataFrame:
    """Compute ``report_rows`` for each run that has entries, without performing the join."""
    counts_by_key = entries.groupBy(*get_join_key(study)).agg(*count_entries_by_kind())
    pair_count = col("cbc_rows") * col("micro_rows")
    return counts_by_key.groupBy("run_id").agg(F.sum(pair_count).alias("report_rows"))

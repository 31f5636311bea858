"""Pivot blood counts to one column per assay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from labcohort.operators.filters import filter_allowlist
from labcohort.operators.joins import deduplicate_before_shuffle, null_safe_join
from labcohort.plans.dictionary import lookup_code_meaning
from labcohort.plans.results import get_latest_measurements
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.study import CBC, DEFAULT_STUDY, Study

# Maps assay code meaning to output column: white blood cell count and absolute neutrophil count.
PANEL_ASSAYS = {"WBC": "wbc", "ANC": "anc"}


def build_cbc_panels(lab: Lab) -> DataFrame:
    """Return ``patient_id``, ``accession_nbr``, ``wbc`` and ``anc`` per specimen with a ``wbc``."""
    specimen_key = ["patient_id", "accession_nbr"]
    charges = filter_allowlist(lab.table("charge_event"), "catalog_cd", lab.codes(CBC))
    measurements = lookup_code_meaning(
        lab, get_latest_measurements(lab), {"task_assay_cd": "assay"}
    )
    measurements = measurements.filter(col("assay").isin(*PANEL_ASSAYS))
    assay_columns = [
        F.max(when(col("assay") == meaning, col("latest")))["value"].alias(name)
        for meaning, name in PANEL_ASSAYS.items()
    ]
    result_links = deduplicate_before_shuffle(
        charges.select(*specimen_key, "result_id").dropna(), measurements
    )
    joined_df = null_safe_join(result_links, measurements, ["result_id"])
    return joined_df.groupBy(*specimen_key).agg(*assay_columns).filter(isnotnull("wbc"))


def cbc_panel_wide(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each blood specimen's latest accepted white cell count and neutrophil count, if any."""
    return build_cbc_panels(Lab(spark, source, study))

"""Build the list of blood specimens to request from hematology after each report run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    isnotnull,
    row_number,
    sort_array,
    struct,
)

from labcohort.functions.text import format_accession
from labcohort.operators.joins import natural_join, null_safe_join
from labcohort.operators.sizing import broadcast_if_small
from labcohort.plans.charges import is_cbc, is_micro
from labcohort.plans.extracts import stage_run_entries
from labcohort.plans.pairing import get_join_key
from labcohort.plans.windows import get_valid_runs
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import DEFAULT_STUDY, Study

_SPECIMEN_KEY = ["run_id", "cbc_accession_nbr"]


def specimen_pull_list(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each run's blood specimens with a summary of their matching micro specimens.

    ``is_new`` is true for the first run that lists a specimen.
    """
    lab = Lab(spark, source, study)
    runs = get_valid_runs(lab)
    specimens = _summarize_listed_specimens(
        stage_run_entries(lab, runs), get_join_key(study)
    )
    # A specimen has one row per run, so window partition size is bounded by the number of runs.
    specimen_window = Window.partitionBy("cbc_accession_nbr").orderBy(
        "window_end", "run_id"
    )
    return specimens.join(
        broadcast_if_small(runs.select("run_id", "window_end")), "run_id"
    ).select(
        *_SPECIMEN_KEY,
        "received_local",
        "micro_specimens",
        "micro_procedures",
        (row_number().over(specimen_window) == 1).alias("is_new"),
    )


def _summarize_listed_specimens(entries: DataFrame, key: list[str]) -> DataFrame:
    """Aggregate micro specimens once per patient and join the summary to their blood specimens.

    Only blood specimens listed under multiple patients are joined to individual micro rows, since
    those patients' micro specimens may overlap and must not be double-counted.
    """
    entries = entries.withColumns(
        {"patient": struct(*key), "accession": format_accession("accession_nbr")}
    )
    micro_entries = entries.filter(is_micro())
    # The collected set is bounded by the study's list of micro procedures.
    micro_summary = micro_entries.groupBy("patient").agg(
        count_distinct("accession").alias("micro_specimens"),
        collect_set("order_procedure").alias("procedures"),
    )
    listings = (
        entries.filter(is_cbc() & isnotnull("accession"))
        .groupBy("run_id", col("accession").alias("cbc_accession_nbr"), "patient")
        .agg(F.min("received_local").alias("received_local"))
    )
    listings = stage(null_safe_join(listings, micro_summary, ["patient"]))
    specimens = (
        listings.withColumn("procedure", explode_outer("procedures"))
        .groupBy(*_SPECIMEN_KEY)
        .agg(
            F.min("received_local").alias("received_local"),
            F.max("micro_specimens").alias("micro_specimens"),
            sort_array(collect_set("procedure")).alias("micro_procedures"),
        )
    )
    multi_patient_df = listings.groupBy(*_SPECIMEN_KEY).count().filter(col("count") > 1)
    distinct_counts = (
        natural_join(
            null_safe_join(listings, multi_patient_df, _SPECIMEN_KEY).select(
                *_SPECIMEN_KEY, "patient"
            ),
            micro_entries.select("patient", "accession"),
        )
        .groupBy(*_SPECIMEN_KEY)
        .agg(count_distinct("accession").alias("recounted"))
    )
    joined_df = specimens.join(distinct_counts, _SPECIMEN_KEY, "left")
    return joined_df.withColumn(
        "micro_specimens", coalesce("recounted", "micro_specimens")
    )

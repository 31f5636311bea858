"""Exact test volumes by unit, lab section and procedure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    grouping_id,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    zeroifnull,
)

from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import DEFAULT_STUDY, Study


def get_charges_with_unit(lab: Lab) -> DataFrame:
    """Return charges with a patient, ``receipt_date`` and ``unit_cd``, ignoring the allowlists."""
    charges = lab.charges().filter(isnotnull("patient_id") & isnotnull("in_lab_dt_tm"))
    return charges.join(lab.units().filter(isnotnull("unit_cd")), "encntr_id")


def receipt_volume_rollup(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count distinct charges, specimens and patients by day, unit and lab section, with subtotals.

    ``depth`` is the number of grouping columns not rolled up, which distinguishes subtotal rows
    from rows with a null key.
    """
    lab = Lab(spark, source, study)
    levels = [RECEIPT_DATE, "unit_cd", "activity_type_cd"]
    # Pre-aggregate charges per specimen, since the rollup replicates each row per grouping set.
    specimens = (
        lab.charges()
        .groupBy(
            RECEIPT_DATE, "encntr_id", "activity_type_cd", "accession_nbr", "patient_id"
        )
        .agg(count_distinct("charge_event_id").alias("charges"))
        .join(lab.units(), "encntr_id", "left")
    )
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    counts = specimens.rollup(*levels).agg(
        depth,
        F.sum("charges").alias("charges"),
        count_distinct("accession_nbr").alias("specimens"),
        count_distinct("patient_id").alias("patients"),
    )
    # A rollup returns no rows for empty input, so add a placeholder to guarantee a grand total.
    total = spark.range(1, numPartitions=1).select(lit(0).alias("depth"))
    aggs = [
        zeroifnull(F.max(name)).alias(name)
        for name in ("charges", "specimens", "patients")
    ]
    return (
        counts.unionByName(total, allowMissingColumns=True)
        .groupBy("depth", *levels)
        .agg(*aggs)
    )


def procedure_pair_feasibility(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the patient-days and patients in which each pair of procedures co-occurs, per unit.

    Each patient-day is first aggregated to its set of distinct procedures. The size of that set is
    bounded by the test catalog, regardless of how many charges the patient has.
    """
    baskets = (
        get_charges_with_unit(Lab(spark, source, study))
        .filter(isnotnull("catalog_cd"))
        .groupBy("unit_cd", "patient_id", RECEIPT_DATE)
        .agg(sort_array(collect_set("catalog_cd")).alias("procedures"))
    )
    exploded = stage(baskets).select(
        "*", posexplode("procedures").alias("place", "catalog_cd_a")
    )
    remaining = F.slice("procedures", col("place") + 2, size("procedures"))
    pairs = (
        exploded.select(
            "unit_cd",
            "patient_id",
            "catalog_cd_a",
            explode(remaining).alias("catalog_cd_b"),
        )
        .groupBy("unit_cd", "catalog_cd_a", "catalog_cd_b")
        .agg(
            count("*").alias("patient_days"),
            count_distinct("patient_id").alias("patients"),
        )
    )
    procedure_counts = exploded.groupBy("unit_cd", "catalog_cd_a").count()
    joined = pairs
    for side in "ab":
        join_keys = ["unit_cd", f"catalog_cd_{side}"]
        joined = joined.join(
            procedure_counts.toDF(*join_keys, f"days_{side}"), join_keys
        )
    union_size = col("days_a") + col("days_b") - col("patient_days")
    return joined.select(
        *pairs.columns, (col("patient_days") / union_size).alias("jaccard")
    )

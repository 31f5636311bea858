"""Select blood specimens for study enrollment and for manual review of the report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, count, least, lit, row_number, sha2

from labcohort.operators.joins import null_safe_join
from labcohort.operators.spacing import filter_min_interval
from labcohort.plans.charges import get_receipt_charges, receipts
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.study import CBC, DEFAULT_STUDY, MICRO, Study

WASHOUT = timedelta(hours=72)


def enrollment_washout(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    washout: timedelta = WASHOUT,
) -> DataFrame:
    """Return the specimens to enroll, applying a ``washout`` period between a patient's enrollments.

    A blood specimen is eligible if a micro specimen came from the same person and unit that day.
    The washout period starts at the last enrolled specimen and applies across units.
    """
    lab = Lab(spark, source, study)
    join_key = ["person_id", "unit_cd", RECEIPT_DATE]
    micro_days = get_receipt_charges(lab, [MICRO]).select(*join_key).distinct()
    eligible_df = null_safe_join(receipts(lab, [CBC]), micro_days, join_key)
    sort_columns = ["received_utc", "accession_nbr", "unit_cd"]
    return filter_min_interval(eligible_df, "person_id", sort_columns, washout).select(
        "person_id",
        col("kept_no").alias("enrollment_no"),
        "unit_cd",
        "accession_nbr",
        "received_utc",
        "skipped_after",
    )


def review_sample(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    per_stratum: int = 5,
    seed: str = "review",
) -> DataFrame:
    """Return a deterministic sample of blood specimens, stratified by unit and day, with weights.

    Specimens are ranked by the SHA-256 hash of the seed, person and accession. The lowest hashes
    are selected, so neither row order nor duplicate charges affect the sample.
    """
    stratum_key = ["unit_cd", "local_date"]
    specimens = (
        get_receipt_charges(Lab(spark, source, study), [CBC])
        .withColumnRenamed(RECEIPT_DATE, "local_date")
        .select(*stratum_key, "person_id", "accession_nbr")
        .distinct()
    )
    stratum_sizes = specimens.groupBy(*stratum_key).agg(
        count("*").alias("stratum_size")
    )
    sample_hash = sha2(concat_ws("|", lit(seed), "person_id", "accession_nbr"), 256)
    # Spark also applies this limit before the shuffle, so no task receives an entire large stratum.
    sample_rank = row_number().over(
        Window.partitionBy(*stratum_key).orderBy(sample_hash)
    )
    sample = specimens.withColumn("draw_no", sample_rank).filter(
        col("draw_no") <= per_stratum
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(stratum_sizes, stratum_key).select(
        *stratum_key,
        "draw_no",
        "person_id",
        "accession_nbr",
        "stratum_size",
        weight.alias("weight"),
    )

"""Pair blood and micro specimens by time proximity, independent of fixed reporting windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from labcohort.functions.times import seconds_between
from labcohort.operators.proximity import join_within
from labcohort.operators.sequences import join_as_of_bidirectional
from labcohort.plans.charges import RECEIPT_KEY, receipts
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import CBC, DEFAULT_STUDY, MAX_WINDOW_DURATION, MICRO, Study


def nearest_micro_receipt(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Match each blood specimen to its patient's nearest micro specimen from any study unit.

    Ties are broken by earliest receipt time, then lowest accession. ``gap_seconds`` is negative
    when the micro specimen was received first.
    """
    lab = Lab(spark, source, study)
    micro_groups = receipts(lab, [MICRO]).groupBy("person_id", "received_utc")
    candidates = join_as_of_bidirectional(
        receipts(lab, [CBC]).select(*RECEIPT_KEY),
        micro_groups.agg(F.min("accession_nbr").alias("accession_nbr")),
        ["person_id"],
        "received_utc",
    )
    received = col("received_utc")
    earlier = col("earlier")
    later = col("later")
    later_is_nearer = later.received_utc - received < received - earlier.received_utc
    nearest = when(earlier.isNull() | later_is_nearer, later).otherwise(earlier)
    return candidates.select(
        *RECEIPT_KEY,
        nearest.accession_nbr.alias("micro_accession_nbr"),
        seconds_between(received, nearest.received_utc).alias("gap_seconds"),
    )


def rolling_window_pairs(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    within: timedelta = MAX_WINDOW_DURATION,
) -> DataFrame:
    """Pair blood and micro specimens of the same person and unit received at most ``within`` apart."""
    all_receipts = stage(receipts(Lab(spark, source, study)))

    def select_kind(kind: str) -> DataFrame:
        renames = {name: f"{kind}_{name}" for name in ("accession_nbr", "received_utc")}
        return (
            all_receipts.filter(col("kind") == kind)
            .select(*RECEIPT_KEY)
            .withColumnsRenamed(renames)
        )

    time_columns = ("cbc_received_utc", "micro_received_utc")
    pairs = join_within(
        select_kind(CBC),
        select_kind(MICRO),
        ["person_id", "unit_cd"],
        time_columns,
        within,
        within,
    )
    return pairs.withColumn("gap_seconds", seconds_between(*time_columns))

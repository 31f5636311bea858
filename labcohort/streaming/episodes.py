"""Sessionize each patient's charges into testing episodes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from labcohort.functions.times import interval, time_bucket
from labcohort.operators.filters import is_in_allowlist
from labcohort.sources.lab import Lab
from labcohort.storage.scratch import stage
from labcohort.storage.store import Step, Table
from labcohort.streaming.job import SEEN_CHARGES, UTC_DATE, StreamJob
from labcohort.study import KINDS

# A fragment is the part of an episode within one UTC day. A charge updates only its own date
# partition, regardless of episode length; adjacent fragments are merged into episodes on read.
FRAGMENTS = Table(
    "episode_fragments",
    {
        "patient_id": "bigint",
        "first_utc": "timestamp_ntz",
        "last_utc": "timestamp_ntz",
        "charges": "bigint",
        "cbc_charges": "bigint",
        "micro_charges": "bigint",
        UTC_DATE: "date",
    },
    key=("patient_id", "first_utc", UTC_DATE),
    partition_by=(UTC_DATE,),
    updatable=True,
)
_COUNT_COLUMNS = ("charges", "cbc_charges", "micro_charges")
_PATIENT_DAY_KEY = ("patient_id", UTC_DATE)


class EpisodeStream(StreamJob):
    """Group each patient's charges into episodes separated by more than ``gap`` of inactivity.

    A late-arriving charge can extend an episode or merge two adjacent episodes.
    """

    tables = (SEEN_CHARGES, FRAGMENTS)
    gap: timedelta = timedelta(hours=6)

    def update(self, batch: Lab, step: Step) -> None:
        charges = (
            batch.table("charge_event")
            .select("charge_event_id", "patient_id", "in_lab_dt_tm", "catalog_cd")
            .dropna(subset=["patient_id", "in_lab_dt_tm"])
            .withColumn(UTC_DATE, col("in_lab_dt_tm").cast("date"))
        )
        days = SEEN_CHARGES.partitions_of(charges)
        new_charges = self._new_rows(SEEN_CHARGES, charges, days)

        affected_keys = new_charges.select(*_PATIENT_DAY_KEY).distinct()
        stored_fragments = self.store.read_matching(FRAGMENTS, affected_keys, days)
        spans = stored_fragments.withColumn("stored", lit(True)).unionByName(
            self._spans(batch, new_charges), allowMissingColumns=True
        )
        spans = stage(self._with_start(spans, _PATIENT_DAY_KEY))
        tombstones = spans.filter(col("stored") & (col("first_utc") != col("start")))
        changes = _merge_spans(spans, _PATIENT_DAY_KEY).unionByName(
            tombstones, allowMissingColumns=True
        )
        step.write_all(
            [(SEEN_CHARGES, new_charges), (FRAGMENTS, changes, col("stored"))]
        )

    def result(self) -> DataFrame:
        patient_key = ["patient_id"]
        episodes = _merge_spans(
            self._with_start(self.store.read(FRAGMENTS), patient_key), patient_key
        )
        has_both = (least("cbc_charges", "micro_charges") > 0).alias("has_both")
        return episodes.select(
            "patient_id", "first_utc", "last_utc", "charges", has_both
        )

    def _spans(self, batch: Lab, charges: DataFrame) -> DataFrame:
        """Pre-aggregate charges into ``gap``-wide time buckets, a few rows per patient and day.

        Charges in the same bucket always belong to the same episode.
        """
        return (
            charges.groupBy(
                *_PATIENT_DAY_KEY, time_bucket("in_lab_dt_tm", self.gap).alias("bucket")
            )
            .agg(
                F.min("in_lab_dt_tm").alias("first_utc"),
                F.max("in_lab_dt_tm").alias("last_utc"),
                count("*").alias("charges"),
                *[
                    count_if(is_in_allowlist("catalog_cd", batch.codes(kind))).alias(
                        f"{kind}_charges"
                    )
                    for kind in KINDS
                ],
            )
            .drop("bucket")
        )

    def _with_start(self, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sessionize spans by ``keys``, adding a ``start`` column with each session's start time."""
        key_window = Window.partitionBy(*keys).orderBy("first_utc")
        max_prior_end = F.max("last_utc").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = col("first_utc") <= max_prior_end + interval(self.gap)
        flagged_df = spans.withColumn(
            "start", when(~within_gap.eqNullSafe(True), col("first_utc"))
        )
        return flagged_df.withColumn("start", F.max("start").over(key_window))


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    return spans.groupBy(*keys, col("start").alias("first_utc")).agg(
        F.max("last_utc").alias("last_utc"),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )

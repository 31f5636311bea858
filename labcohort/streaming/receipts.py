"""Streaming jobs over specimen receipts: eligibility alerts and unmatched specimens."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from labcohort.functions.times import interval
from labcohort.operators.proximity import flag_within_gap
from labcohort.operators.sizing import stage_if_large
from labcohort.plans.charges import RECEIPT_KEY, is_cbc, is_micro, receipts
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.storage.store import Step, Table
from labcohort.streaming.job import StreamJob, expand_date_partitions
from labcohort.study import KINDS, MAX_WINDOW_DURATION

# A DST transition can make a local day this much shorter than 24 hours.
_DST_SHIFT = timedelta(hours=1)

_PERSON_UNIT_KEY = ("person_id", "unit_cd")
_RECEIPT_COLUMNS = {
    "person_id": "bigint",
    "unit_cd": "bigint",
    "accession_nbr": "string",
    "received_utc": "timestamp_ntz",
    RECEIPT_DATE: "date",
}
RECEIPTS = Table(
    "receipts",
    {"kind": "string", **_RECEIPT_COLUMNS},
    key=("kind", *RECEIPT_KEY),
    partition_by=(RECEIPT_DATE,),
)
ALERTS = Table(
    "alerts",
    {
        "person_id": "bigint",
        "unit_cd": "bigint",
        "local_date": "date",
        "first_cbc_utc": "timestamp_ntz",
        "first_micro_utc": "timestamp_ntz",
        "eligible_utc": "timestamp_ntz",
        "cbc_receipts": "bigint",
        "micro_receipts": "bigint",
    },
    key=(*_PERSON_UNIT_KEY, "local_date"),
    partition_by=("local_date",),
    updatable=True,
)
UNMATCHED = Table(
    "unmatched",
    {**_RECEIPT_COLUMNS, "release_utc": "timestamp_ntz"},
    key=RECEIPT_KEY,
    partition_by=(RECEIPT_DATE,),
    updatable=True,
)


class EligibilityAlertStream(StreamJob):
    """Upsert one alert per person, unit and day once both CBC and micro specimens are received.

    Later specimens update the alert. No notifications are sent.
    """

    tables = (RECEIPTS, ALERTS)

    def update(self, batch: Lab, step: Step) -> None:
        partitions = RECEIPTS.partitions_of(batch.charges())
        new_receipts = self._new_rows(
            RECEIPTS, stage_if_large(receipts(batch)), partitions
        )
        affected_keys = new_receipts.select(*_PERSON_UNIT_KEY, RECEIPT_DATE).distinct()
        receipt_times = {
            kind: when(col("kind") == kind, col("received_utc")) for kind in KINDS
        }
        alerts = (
            self.store.read_matching(RECEIPTS, affected_keys, partitions)
            .unionByName(new_receipts)
            .groupBy(*_PERSON_UNIT_KEY, col(RECEIPT_DATE).alias("local_date"))
            .agg(
                *[
                    F.min(time).alias(f"first_{kind}_utc")
                    for kind, time in receipt_times.items()
                ],
                *[
                    count(time).alias(f"{kind}_receipts")
                    for kind, time in receipt_times.items()
                ],
            )
            .filter(least("cbc_receipts", "micro_receipts") > 0)
            .withColumn("eligible_utc", greatest("first_cbc_utc", "first_micro_utc"))
        )
        step.write_all([(RECEIPTS, new_receipts), (ALERTS, alerts)])

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)


class UnmatchedSpecimenStream(StreamJob):
    """Track CBC specimens with no micro specimen for the same person and unit within ``hold``.

    A specimen is inserted on arrival with ``release_utc``, the earliest time it may be discarded.
    A micro specimen received within ``hold`` of it deletes the row, however late that record arrives.
    """

    tables = (RECEIPTS, UNMATCHED)
    hold: timedelta = MAX_WINDOW_DURATION

    def update(self, batch: Lab, step: Step) -> None:
        partitions = RECEIPTS.partitions_of(batch.charges())
        new_receipts = self._new_rows(
            RECEIPTS, stage_if_large(receipts(batch)), partitions
        )
        lookup_partitions = expand_date_partitions(partitions, self.hold + _DST_SHIFT)
        affected_keys = new_receipts.select(*_PERSON_UNIT_KEY).distinct()
        all_receipts = self.store.read_matching(
            RECEIPTS, affected_keys, lookup_partitions
        ).unionByName(new_receipts)
        new_cbc = self._flag(
            new_receipts.filter(is_cbc()), all_receipts.filter(is_micro())
        )
        new_cbc = new_cbc.withColumn(
            "release_utc", col("received_utc") + interval(self.hold)
        )
        stored_unmatched = self.store.read_matching(
            UNMATCHED, affected_keys, lookup_partitions
        )
        newly_matched = self._flag(
            stored_unmatched, new_receipts.filter(is_micro())
        ).filter("matched")
        changes = new_cbc.filter("NOT matched").drop("kind").unionByName(newly_matched)
        step.write_all([(RECEIPTS, new_receipts), (UNMATCHED, changes, col("matched"))])

    def result(self) -> DataFrame:
        return self.store.read(UNMATCHED).drop(RECEIPT_DATE)

    def _flag(self, cbc: DataFrame, micro: DataFrame) -> DataFrame:
        return flag_within_gap(
            cbc, micro, _PERSON_UNIT_KEY, "received_utc", self.hold, "matched"
        )

"""Streaming hourly counts of received charges."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from labcohort.functions.times import interval, start_of_hour
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import SCHEMAS
from labcohort.storage.store import Step, Table
from labcohort.streaming.job import SEEN_CHARGES, UTC_DATE, StreamJob
from labcohort.study import MAX_WINDOW_DURATION

HOURLY_COUNTS = Table(
    "hourly_counts",
    {
        "hour_utc": "timestamp_ntz",
        "catalog_cd": "bigint",
        "timely": "bigint",
        "untimely": "bigint",
        UTC_DATE: "date",
    },
    key=(UTC_DATE, "hour_utc", "catalog_cd"),
    partition_by=(UTC_DATE,),
    updatable=True,
)
UNTIMELY_CHARGES = Table("untimely_charges", SCHEMAS["charge_event"])


class HourlyReceiptsStream(StreamJob):
    """Count charges by receipt hour and procedure, and quarantine untimely charges.

    A charge is timely if it was posted no earlier than its receipt and at most ``allowed_delay``
    after it. Processing time does not affect this classification.
    """

    tables = (SEEN_CHARGES, HOURLY_COUNTS, UNTIMELY_CHARGES)
    allowed_delay: timedelta = MAX_WINDOW_DURATION

    def update(self, batch: Lab, step: Step) -> None:
        received = col("in_lab_dt_tm")
        charges = batch.table("charge_event").withColumn(
            UTC_DATE, received.cast("date")
        )
        days = SEEN_CHARGES.partitions_of(charges)
        new_charges = self._new_rows(
            SEEN_CHARGES, charges.filter(received.isNotNull()), days
        )
        is_timely = col("posted_dt_tm").between(
            received, received + interval(self.allowed_delay)
        )
        key = HOURLY_COUNTS.key
        batch_counts = (
            new_charges.withColumn("hour_utc", start_of_hour(received))
            .groupBy(*key)
            .agg(
                count_if(is_timely).alias("timely"),
                count_if(~is_timely).alias("untimely"),
            )
        )
        total_counts = (
            self.store.read_matching(HOURLY_COUNTS, batch_counts.select(*key), days)
            .unionByName(batch_counts)
            .groupBy(*key)
            .agg(F.sum("timely").alias("timely"), F.sum("untimely").alias("untimely"))
        )
        step.write_all(
            [
                (SEEN_CHARGES, new_charges),
                (HOURLY_COUNTS, total_counts),
                (UNTIMELY_CHARGES, new_charges.filter(~is_timely)),
            ]
        )

    def result(self) -> DataFrame:
        return self.store.read(HOURLY_COUNTS).drop(UTC_DATE)

    def untimely(self) -> DataFrame:
        """Return the quarantined untimely charges, without duplicates."""
        return self.store.read(UNTIMELY_CHARGES)

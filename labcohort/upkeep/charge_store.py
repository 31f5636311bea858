"""Charges partitioned by receipt date, so that a report scans only its own day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labcohort.functions.times import local_date
from labcohort.sources.schemas import (
    RECEIPT_DATE,
    SCHEMAS,
    conform_to_schema,
    tag_receipt_date_zone,
)
from labcohort.sources.tables import OverlaySource, Source
from labcohort.storage.store import Store, Table
from labcohort.study import DEFAULT_STUDY, Study

CHARGES = Table(
    "charges",
    {**SCHEMAS["charge_event"], "delivery": "int", RECEIPT_DATE: "date"},
    key=("charge_event_id",),
    partition_by=(RECEIPT_DATE,),
)


class ChargeStore:
    """Deduplicated charges, partitioned by local receipt date and tagged with their delivery id.

    The dates depend on the time zone. Opening or reading the store in another raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, location: str, study: Study = DEFAULT_STUDY
    ):
        self._store = Store(spark, location, study.zone)
        self._zone = study.zone

    def merge(self, charges: DataFrame, delivery_id: int) -> None:
        """Append new charges, reading only the affected partitions and rewriting no files."""
        batch = conform_to_schema(charges, SCHEMAS["charge_event"]).withColumns(
            {
                RECEIPT_DATE: local_date("in_lab_dt_tm", self._zone),
                "delivery": lit(delivery_id),
            }
        )
        with self._store.step() as step:
            new_charges = self._store.unseen(
                CHARGES, batch.distinct(), CHARGES.partitions_of(batch)
            )
            step.write(CHARGES, new_charges)

    def read(self) -> DataFrame:
        """Return all stored charges. Those without a receipt time have a null date."""
        return self._store.read(CHARGES)

    def as_source(self, base_source: Source) -> Source:
        """Return a source that reads charges from this store and the rest from ``base_source``."""
        charges = tag_receipt_date_zone(
            self.read().drop("delivery"), self._store.recorded_layout()
        )
        return OverlaySource(base_source, {"charge_event": charges})

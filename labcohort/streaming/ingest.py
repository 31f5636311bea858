"""Streaming ingestion of the charge feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from labcohort.operators.filters import is_in_allowlist
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE, SCHEMAS
from labcohort.storage.store import Step, Table
from labcohort.streaming.job import StreamJob
from labcohort.study import CBC, MICRO

ROUTED_CHARGES = Table(
    "charges",
    {
        **SCHEMAS["charge_event"],
        "route": "string",
        "unit_cd": "bigint",
        "in_study_unit": "boolean",
        RECEIPT_DATE: "date",
    },
    key=("charge_event_id",),
    partition_by=("route", RECEIPT_DATE),
)
_OTHER_ROUTE = "other"


class ChargeIngestStream(StreamJob):
    """Deduplicate charges, add their unit and route them to ``cbc``, ``micro`` or ``other``."""

    tables = (ROUTED_CHARGES,)

    def update(self, batch: Lab, step: Step) -> None:
        charges = batch.charges()
        # Deduplicate across all routes: the code lists may have changed since a charge first arrived.
        days = [row[0] for row in charges.select(RECEIPT_DATE).distinct().collect()]
        partitions = [
            (route, day) for route in (CBC, MICRO, _OTHER_ROUTE) for day in days
        ]
        new_charges = self.store.unseen(ROUTED_CHARGES, charges.distinct(), partitions)
        route = (
            when(is_in_allowlist("catalog_cd", batch.codes(CBC)), CBC)
            .when(is_in_allowlist("catalog_cd", batch.codes(MICRO)), MICRO)
            .otherwise(_OTHER_ROUTE)
        )
        in_study_unit = is_in_allowlist("unit_cd", batch.codes("unit")).eqNullSafe(True)
        enriched_df = new_charges.join(batch.units(), "encntr_id", "left")
        step.write(
            ROUTED_CHARGES,
            enriched_df.withColumns({"route": route, "in_study_unit": in_study_unit}),
        )

    def result(self) -> DataFrame:
        return self.store.read(ROUTED_CHARGES)

"""Stream-stream join of the charge feed and the result feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from labcohort.functions.times import seconds_between
from labcohort.operators.filters import filter_allowlist
from labcohort.operators.proximity import join_within
from labcohort.plans.dictionary import get_accepted_statuses
from labcohort.sources.lab import Lab
from labcohort.storage.store import Step, Table
from labcohort.streaming.job import (
    UTC_DATE,
    Feed,
    StreamJob,
    expand_date_partitions,
    build_incremental_join_sides,
)
from labcohort.study import CBC, MAX_WINDOW_DURATION

_STREAMED_TABLES = ("charge_event", "perform_result")

# Join state: CBC charges with their receipt time, and accepted versions with their storage time.
ARRIVALS = Table(
    "arrivals",
    {
        "is_charge": "boolean",
        "id": "bigint",
        "result_id": "bigint",
        "utc": "timestamp_ntz",
        "status": "string",
        UTC_DATE: "date",
    },
    key=("is_charge", "id"),
    partition_by=(UTC_DATE,),
)
RELEASES = Table(
    "releases",
    {
        "charge_event_id": "bigint",
        "perform_result_id": "bigint",
        "result_id": "bigint",
        "status": "string",
        "wait_seconds": "bigint",
    },
)


class ResultReleaseStream(StreamJob):
    """Join each CBC charge to every result version accepted within ``patience`` after receipt.

    Either side may arrive first; rows are buffered in the store to match later arrivals.
    """

    tables = (ARRIVALS, RELEASES)
    patience: timedelta = MAX_WINDOW_DURATION

    def update(self, batch: Lab, step: Step) -> None:
        arrivals = _extract_arrivals(batch)
        partitions = ARRIVALS.partitions_of(arrivals)
        new_arrivals = self._new_rows(ARRIVALS, arrivals, partitions)
        result_ids = new_arrivals.select("result_id").distinct()
        stored_arrivals = self.store.read_matching(
            ARRIVALS, result_ids, expand_date_partitions(partitions, self.patience)
        )
        charges, versions = build_incremental_join_sides(
            stored_arrivals, new_arrivals, col("is_charge")
        )
        time_columns = ("received_utc", "accepted_utc")
        pairs = join_within(
            charges.selectExpr(
                "result_id", "pairing", "id AS charge_event_id", "utc AS received_utc"
            ),
            versions.selectExpr(
                "result_id",
                "pairing",
                "id AS perform_result_id",
                "utc AS accepted_utc",
                "status",
            ),
            ["result_id", "pairing"],
            time_columns,
            before=timedelta(0),
            after=self.patience,
        )
        releases = pairs.withColumn("wait_seconds", seconds_between(*time_columns))
        step.write_all([(ARRIVALS, new_arrivals), (RELEASES, releases)])

    def result(self) -> DataFrame:
        return self.store.read(RELEASES)

    def _open(self, feed: Feed) -> DataFrame:
        """Union both feeds into one stream so that they share a checkpoint."""
        charges, versions = (
            feed.stream(self.lab.spark, name).select(struct("*").alias(name))
            for name in _STREAMED_TABLES
        )
        return charges.unionByName(versions, allowMissingColumns=True)

    def _split(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            name: batch_df.filter(isnotnull(name)).select(f"{name}.*")
            for name in _STREAMED_TABLES
        }


def _extract_arrivals(batch: Lab) -> DataFrame:
    charges = filter_allowlist(
        batch.table("charge_event"), "catalog_cd", batch.codes(CBC)
    )
    charges = charges.selectExpr(
        "true AS is_charge", "charge_event_id AS id", "result_id", "in_lab_dt_tm AS utc"
    )
    versions = batch.table("perform_result").join(
        get_accepted_statuses(batch), "result_status_cd"
    )
    versions = versions.selectExpr(
        "false AS is_charge",
        "perform_result_id AS id",
        "result_id",
        "perform_dt_tm AS utc",
        "status",
    )
    arrivals = charges.dropna().unionByName(versions, allowMissingColumns=True)
    return arrivals.withColumn(UTC_DATE, col("utc").cast("date"))

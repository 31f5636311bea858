"""The study's registry of candidate patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct

from labcohort.operators.sizing import broadcast_if_small
from labcohort.plans.extracts import stage_run_entries
from labcohort.plans.pairing import count_entries_by_kind
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import conform_to_schema
from labcohort.storage.store import ID_BLOCK, IdBlockPartitioner, Store, Table

_LISTING_COLUMNS = {
    "person_id": "bigint",
    "run_id": "bigint",
    "listed_at": "timestamp_ntz",
    "mrn": "string",
}
LISTINGS = Table(
    "listings",
    {**_LISTING_COLUMNS, ID_BLOCK: "bigint"},
    key=("person_id", "run_id"),
    partition_by=(ID_BLOCK,),
)
CANDIDATES = Table(
    "candidates",
    {
        "person_id": "bigint",
        "mrn": "string",
        "first_run_id": "bigint",
        "first_listed_at": "timestamp_ntz",
        "last_run_id": "bigint",
        "runs_listed": "bigint",
        ID_BLOCK: "bigint",
    },
    key=("person_id",),
    partition_by=(ID_BLOCK,),
    updatable=True,
)


def get_listed_persons(lab: Lab, runs: DataFrame) -> DataFrame:
    """Return the persons in each run's person-matched report, with reported MRN and launch time."""
    launch_times = runs.select("run_id", col("window_end").alias("listed_at"))
    return (
        stage_run_entries(lab, runs)
        .groupBy("run_id", "person_id", "mrn", "pt_location")
        .agg(*count_entries_by_kind())
        .filter(least("cbc_rows", "micro_rows") > 0)
        .join(broadcast_if_small(launch_times), "run_id")
        .select(*_LISTING_COLUMNS)
    )


class EnrollmentRegistry:
    """A table with one row per person ever listed, with their first and last run and latest MRN.

    It is partitioned by blocks of person ids, and a batch reads only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioner: IdBlockPartitioner = IdBlockPartitioner(),
    ):
        self._block = partitioner.of("person_id")
        self._store = Store(spark, location, str(partitioner))

    def merge(self, listings: DataFrame) -> None:
        """Upsert a batch from ``get_listed_persons``. Batches may arrive in any order."""
        batch = (
            conform_to_schema(listings, _LISTING_COLUMNS)
            .distinct()
            .withColumn(ID_BLOCK, self._block)
        )
        partitions = LISTINGS.partitions_of(batch)
        with self._store.step() as step:
            existing = self._store.read_matching(
                LISTINGS, batch.select("person_id"), partitions
            )
            new_listings = batch.join(existing, list(LISTINGS.key), "left_anti")
            step.write_all(
                [
                    (LISTINGS, new_listings),
                    (
                        CANDIDATES,
                        _aggregate_candidates(existing.unionByName(new_listings)),
                    ),
                ]
            )

    def compact_into(self, location: str) -> None:
        """Compact the store into a new location that can accept further batches."""
        self._store.compact_into(location, [LISTINGS, CANDIDATES])

    def read(self) -> DataFrame:
        """Return the stored registry."""
        return self._store.read(CANDIDATES).drop(ID_BLOCK)


def _aggregate_candidates(listings: DataFrame) -> DataFrame:
    sort_key = struct("listed_at", "run_id", "mrn")
    first, last = F.min(sort_key), F.max(sort_key)
    return listings.groupBy("person_id", ID_BLOCK).agg(
        last.mrn.alias("mrn"),
        first.run_id.alias("first_run_id"),
        first.listed_at.alias("first_listed_at"),
        last.run_id.alias("last_run_id"),
        count("*").alias("runs_listed"),
    )

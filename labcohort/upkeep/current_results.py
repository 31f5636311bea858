"""Maintain each result's current accepted value across verifications, corrections and withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, isnull, lit, struct

from labcohort.operators.joins import null_safe_join
from labcohort.operators.prefilter import IdPrefilter
from labcohort.operators.sizing import fits_one_task
from labcohort.plans.dictionary import get_accepted_statuses
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import conform_to_schema
from labcohort.storage.scratch import stage, staging_scope
from labcohort.storage.store import ID_BLOCK, IdBlockPartitioner, Store, Table

_VALUE_COLUMNS = {
    "result_id": "bigint",
    "perform_result_id": "bigint",
    "result_value_numeric": "decimal(18,6)",
    "perform_dt_tm": "timestamp_ntz",
    ID_BLOCK: "bigint",
}
VERSIONS = Table(
    "versions",
    {**_VALUE_COLUMNS, "result_status_cd": "bigint"},
    key=("perform_result_id",),
    partition_by=(ID_BLOCK,),
)
CURRENT = Table(
    "current",
    {**_VALUE_COLUMNS, "status": "string", "versions": "bigint"},
    key=("result_id",),
    partition_by=(ID_BLOCK,),
    updatable=True,
)


class CurrentResults:
    """A current-state table with one row per result whose latest version is accepted.

    The full version history is also stored, so an old version arriving after a withdrawal does not
    restore the result, and replaying a batch is idempotent. Both tables are partitioned by blocks
    of result ids, and a batch reads only the affected partitions.
    """

    def __init__(
        self,
        lab: Lab,
        location: str,
        partitioner: IdBlockPartitioner = IdBlockPartitioner(),
    ):
        self._lab = lab
        self._block = partitioner.of("result_id")
        self._store = Store(lab.spark, location, str(partitioner))

    def apply(self, versions: DataFrame) -> None:
        """Upsert or delete the results affected by a batch of versions."""
        batch = conform_to_schema(
            versions.withColumn(ID_BLOCK, self._block), VERSIONS.columns
        )
        with staging_scope(self._lab.spark), self._store.step() as step:
            existing = self._known_versions(batch).withColumn("is_new", lit(False))
            combined = existing.unionByName(batch.withColumn("is_new", lit(True)))
            merged = stage(
                combined.groupBy(*VERSIONS.columns).agg(every("is_new").alias("is_new"))
            )
            is_withdrawn = isnull("status")
            step.write_all(
                [
                    (VERSIONS, merged.filter("is_new")),
                    (CURRENT, self._latest(merged), is_withdrawn),
                ]
            )

    def compact_into(self, location: str) -> None:
        """Compact the store into a new location that can accept further batches."""
        self._store.compact_into(location, [VERSIONS, CURRENT])

    def read(self, result_ids: DataFrame | None = None) -> DataFrame:
        """Return all current results, or only those in ``result_ids`` using partition pruning."""
        if result_ids is None:
            current = self._store.read(CURRENT)
        else:
            partitions = CURRENT.partitions_of(
                result_ids.withColumn(ID_BLOCK, self._block)
            )
            current = self._store.read_matching(
                CURRENT, result_ids.select("result_id"), partitions
            )
        return current.select(
            "result_id",
            "perform_result_id",
            "status",
            "result_value_numeric",
            "perform_dt_tm",
            "versions",
        )

    def _known_versions(self, batch: DataFrame) -> DataFrame:
        stored = self._store.read(VERSIONS, VERSIONS.partitions_of(batch))
        if not fits_one_task(stored):
            stored = IdPrefilter(batch, "result_id").apply(stored, "result_id")
        affected_ids = batch.select("result_id").distinct()
        return null_safe_join(stored, affected_ids, ["result_id"], "left_semi")

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_version = F.max(
            struct(
                "perform_dt_tm",
                "perform_result_id",
                "result_status_cd",
                "result_value_numeric",
            )
        )
        return (
            versions.groupBy("result_id", ID_BLOCK)
            .agg(latest_version.alias("newest"), count("*").alias("versions"))
            .select("result_id", ID_BLOCK, "newest.*", "versions")
            .join(get_accepted_statuses(self._lab), "result_status_cd", "left")
        )

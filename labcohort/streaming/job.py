"""Shared base for streaming jobs: file sources and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from labcohort.sources.lab import Lab
from labcohort.sources.narrowing import PATIENT_TABLES
from labcohort.sources.schemas import SCHEMAS, to_ddl
from labcohort.storage.scratch import stage, staging_scope
from labcohort.storage.store import Partitions, Step, Store, Table

_MAX_DATE_ORDINAL = date.max.toordinal()

UTC_DATE = "utc_date"
SEEN_CHARGES = Table(
    "seen_charges",
    {"charge_event_id": "bigint", UTC_DATE: "date"},
    key=("charge_event_id",),
    partition_by=(UTC_DATE,),
)


@dataclass(frozen=True)
class Feed:
    """A landing directory for Parquet files, with one subdirectory per source table."""

    location: str
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read one source table as a stream, using its declared schema."""
        reader = spark.readStream.schema(to_ddl(SCHEMAS[table]))
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.location}/{table}")


class StreamJob(ABC):
    """Base class for streaming jobs that commit each micro-batch as one store step.

    A step commits the deduplication state and the output atomically. Replaying a batch after a
    restart is therefore idempotent: either nothing was committed, or its rows are all duplicates.
    """

    tables: tuple[Table, ...]

    def __init__(self, lab: Lab, output: str):
        """``lab`` provides the static tables, reloaded per batch; ``output`` is the store path."""
        self.lab = lab
        self.store = Store(lab.spark, output, lab.study.zone)

    @abstractmethod
    def update(self, batch: Lab, step: Step) -> None:
        """Write the changes for ``batch``, a ``Lab`` whose streamed tables hold one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(
        self, feed: Feed, checkpoint: str, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_interval``, stop once the feed is drained."""
        writer = (
            self._open(feed)
            .writeStream.foreachBatch(
                lambda batch_df, _: self.apply(**self._split(batch_df))
            )
            .option("checkpointLocation", str(checkpoint))
        )
        if trigger_interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        ).start()

    def catch_up(self, feed: Feed, checkpoint: str) -> DataFrame:
        """Process all available input, then return the result."""
        self.start(feed, checkpoint).awaitTermination()
        return self.result()

    def apply(self, charge_event: DataFrame, **other_tables: DataFrame) -> None:
        """Process one batch, passed by table name. Non-file sources can call this directly."""
        static_lab = self.lab.narrowed_to(charge_event, PATIENT_TABLES)
        with staging_scope(self.lab.spark), self.store.step() as step:
            self.update(
                static_lab.with_tables(charge_event=charge_event, **other_tables), step
            )

    def compact_into(self, output: str) -> None:
        """Compact the stopped job's tables into a new store from which it can resume."""
        self.store.compact_into(output, self.tables)

    def _new_rows(
        self, state_table: Table, df: DataFrame, partitions: Partitions
    ) -> DataFrame:
        """Deduplicate ``df``, drop rows already in these ``state_table`` partitions, and stage it."""
        return stage(self.store.unseen(state_table, df.distinct(), partitions))

    def _open(self, feed: Feed) -> DataFrame:
        return feed.stream(self.lab.spark, "charge_event")

    def _split(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"charge_event": batch_df}


def expand_date_partitions(partitions: Partitions, margin: timedelta) -> Partitions:
    """Return all date partitions within ``margin`` of the given ones."""
    margin_days = ceil(margin / timedelta(days=1))
    offsets = range(-margin_days, margin_days + 1)
    ordinals = {
        day.toordinal() + offset
        for (day,) in partitions
        if day is not None
        for offset in offsets
    }
    return {
        (date.fromordinal(ordinal),)
        for ordinal in ordinals
        if 1 <= ordinal <= _MAX_DATE_ORDINAL
    }


def build_incremental_join_sides(
    existing_df: DataFrame, new_df: DataFrame, is_left: Column
) -> tuple[DataFrame, DataFrame]:
    """Build the left and right inputs of an incremental join.

    With ``pairing`` added to the join key, each pair involving a new row appears exactly once.
    Pairing 0 joins new left rows to existing right rows; 1 joins all left rows to new right rows.
    ``existing_df`` is always staged: both sides include it, and a join may scan each side twice.
    """
    existing_df = stage(existing_df).withColumn("_new", lit(False))
    combined_df = existing_df.unionByName(new_df.withColumn("_new", lit(True)))
    pairings = when(col("_new"), lit([0, 1])).otherwise(lit([1]))
    left = combined_df.filter(is_left).withColumn("pairing", explode(pairings))
    right = combined_df.filter(~is_left).withColumn("pairing", col("_new").cast("int"))
    return left.drop("_new"), right.drop("_new")

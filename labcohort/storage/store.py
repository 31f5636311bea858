"""Parquet tables updated together in atomic transactions, called steps.

Each table is stored under ``<store>/<table>/<partition>=<value>/step=<n>/``. Files are only ever
added. A step commits by moving its marker from ``_open`` to ``_done`` after its last write. Readers
skip uncommitted steps, so an interrupted job can safely be rerun. A store supports a single writer
and any number of concurrent readers.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number

from labcohort.operators.joins import null_safe_join
from labcohort.operators.prefilter import KeyPrefilter
from labcohort.operators.sizing import fits_broadcast, fits_one_task
from labcohort.session import run_concurrently
from labcohort.sources.schemas import conform_to_schema, to_ddl, create_empty_df
from labcohort.storage.files import Folder
from labcohort.storage.scratch import stage

STEP = "step"
ID_BLOCK = "id_block"
_REMOVED = "removed"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[tuple[date | int | str | None, ...]]


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    Attributes:
        name: Table name, also used as its folder name.
        columns: Mapping of column name to Spark type.
        key: Primary key columns. Rows with equal keys must fall in the same partition.
        partition_by: Partition columns. Values must be dates, numbers or strings that need no
            escaping in a path.
        updatable: Whether later steps may upsert or delete rows. Reading such a table returns the
            latest row for each key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    updatable: bool = False

    def stored_columns(self) -> Mapping[str, str]:
        """Return the stored schema, which includes a tombstone flag for updatable tables."""
        return {**self.columns, _REMOVED: "boolean"} if self.updatable else self.columns

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values in ``df``, as one small tuple per partition."""
        if not self.partition_by:
            return [()]
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]


@dataclass(frozen=True)
class IdBlockPartitioner:
    """Assign blocks of ``size`` consecutive ids round-robin to ``folders`` partitions.

    Ids issued around the same time share a partition, and the partition count is bounded
    regardless of the id range.
    """

    size: int = 1 << 20
    folders: int = 1024

    def of(self, column: str) -> Column:
        """Return the partition number for each id in ``column``."""
        return expr(f"pmod(`{column}` div {self.size}, {self.folders})")

    def __str__(self) -> str:
        return f"blocks of {self.size} ids in {self.folders} folders"


class Store:
    """A collection of tables under one root folder.

    ``layout`` identifies the settings that determine partitioning, such as a time zone. The first
    step records it, and opening the store with a different layout raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, location: str, layout: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._layout = layout
        if layout is not None and (stored_layout := self.recorded_layout()) not in (
            None,
            layout,
        ):
            raise ValueError(f"{location} was stored for {stored_layout}, not {layout}")

    def recorded_layout(self) -> str | None:
        """Return the layout the store was written with, if any."""
        return next(map(unquote, self.folder.names("_layout")), None)

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the latest committed snapshot, listing files only in the given partitions."""
        return self._current(table, self.history(table, partitions))

    def read_matching(
        self, table: Table, keys_df: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the current rows that match ``keys_df``, which must contain only key columns."""
        history = self.history(table, partitions)
        if not fits_broadcast(history) and not fits_broadcast(keys_df):
            history = KeyPrefilter(
                conform_to_schema(keys_df, _get_column_types(table, keys_df.columns))
            ).passed(history)
        return self._current(
            table, null_safe_join(history, keys_df, keys_df.columns, "left_semi")
        )

    def unseen(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions | None = None,
        *,
        staged: bool = False,
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table.

        Set ``staged`` if ``df`` has the table's column types and can be scanned multiple times.
        It can then be prefiltered so that only likely matches are shuffled for an exact check.
        """
        existing_keys = self.read(table, partitions).select(*table.key)
        if staged and not fits_broadcast(df) and not fits_broadcast(existing_keys):
            existing_keys = stage(
                KeyPrefilter(df.select(*table.key)).passed(existing_keys)
            )
            prefilter = KeyPrefilter(existing_keys)
            false_positives = null_safe_join(
                prefilter.passed(df), existing_keys, table.key, "left_anti"
            )
            return prefilter.rejected(df).unionByName(false_positives)
        if fits_broadcast(df) and not fits_one_task(existing_keys):
            # An anti join can only broadcast its right side, so shrink it with a semi join first.
            incoming_keys = broadcast(df.select(*table.key))
            existing_keys = null_safe_join(
                existing_keys, incoming_keys, table.key, "left_semi"
            )
        return null_safe_join(df, existing_keys, table.key, "left_anti")

    def history(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Return every row written by a committed step, with its step number."""
        last_step, open_steps = self._progress()
        columns = {**table.stored_columns(), STEP: "bigint"}
        folders = (
            [table.name]
            if partitions is None
            else _get_partition_paths(table, partitions)
        )
        paths = [self.folder / name for name in folders if self.folder.exists(name)]
        if not paths:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.folder / table.name
        )
        return reader.parquet(*paths).filter(
            (col(STEP) <= last_step) & ~col(STEP).isin(open_steps)
        )

    def is_new(self) -> bool:
        """Return whether the store has no committed steps."""
        return self.folder.count("_done") == 0

    @contextmanager
    def step(self) -> Iterator["Step"]:
        """Begin a step. Its writes are committed atomically when the block exits without error."""
        step_number = self._progress()[0] + 1
        if self._layout is not None and self.recorded_layout() is None:
            self.folder.claim(f"_layout/{quote(self._layout, safe='')}")
        self.folder.claim(f"_open/{step_number}")
        yield Step(self, step_number)
        if self._progress()[0] != step_number:
            raise RuntimeError(
                f"another job has begun writing to {self.folder.location}"
            )
        self.folder.move(f"_open/{step_number}", f"_done/{step_number}")

    def compact_into(self, location: str, tables: Iterable[Table]) -> "Store":
        """Copy current rows to a new single-step store, omitting superseded and uncommitted rows."""
        target = Store(self.spark, location, self.recorded_layout())
        if not target.is_new():
            raise FileExistsError(f"{location} already holds a store")
        with target.step() as step:
            for table in tables:
                step.write(table, self.read(table))
        return target

    def _progress(self) -> tuple[int, list[int]]:
        """Return the number of the last step started and the numbers of all uncommitted steps."""
        committed_count = self.folder.count("_done")
        open_steps = [int(name) for name in self.folder.names("_open")]
        return committed_count + len(open_steps), open_steps

    @staticmethod
    def _current(table: Table, history: DataFrame) -> DataFrame:
        if table.updatable:
            # A key has at most one row per step, so the window partitions stay small.
            key_window = Window.partitionBy(*table.key).orderBy(desc(STEP))
            history = history.withColumn("_age", row_number().over(key_window))
            history = history.filter(
                (col("_age") == 1) & ~col(_REMOVED).eqNullSafe(True)
            )
        return history.select(*table.columns)


@dataclass(frozen=True)
class Step:
    """An atomic transaction on a store. Its writes are not visible until it commits."""

    store: Store
    number: int

    def write(
        self,
        table: Table,
        df: DataFrame,
        remove: Column | None = None,
        skip_rebalance: bool = False,
    ) -> None:
        """Append ``df`` to the table, or upsert it by key if the table is updatable.

        In an updatable table, rows matching ``remove`` are written as tombstones that delete their
        key. Set ``skip_rebalance`` to avoid a shuffle when each task already holds only a few
        table partitions.
        """
        if table.updatable:
            df = df.withColumn(_REMOVED, lit(False) if remove is None else remove)
        elif remove is not None:
            raise ValueError(f"{table.name} is append-only")
        changes = conform_to_schema(df, table.stored_columns())
        if table.partition_by and not skip_rebalance:
            # Coalesce each small partition into one file and split large ones across tasks.
            changes = changes.hint("rebalance", *table.partition_by)
        writer = changes.withColumn(STEP, lit(self.number)).write.mode("append")
        writer.partitionBy(*table.partition_by, STEP).parquet(
            self.store.folder / table.name
        )

    def write_all(self, writes: Iterable[tuple]) -> None:
        """Write to several distinct tables concurrently. Each tuple holds arguments for ``write``."""
        run_concurrently(
            self.store.spark, [partial(self.write, *args) for args in writes]
        )


def _get_column_types(table: Table, columns: Iterable[str]) -> dict[str, str]:
    return {column: table.columns[column] for column in columns}


def _get_partition_paths(table: Table, partitions: Partitions) -> list[str]:
    def build_path(values: tuple) -> str:
        segments = [
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(table.partition_by, values, strict=True)
        ]
        return "/".join([table.name, *segments])

    return sorted({build_path(values) for values in partitions})

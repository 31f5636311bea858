"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table survives executor loss, truncates lineage and gives Spark accurate size statistics
for planning downstream joins.
"""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from labcohort.storage.files import Folder

_log = logging.getLogger(__name__)
_scoped_folder: ContextVar[Folder | None] = ContextVar("scoped_folder", default=None)

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"_labcohort-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make(".")

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path("."), True)

    def until_exit(self) -> "TemporaryFolder":
        """Register the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._path("."))
        return self


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    location = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if location:
        return location.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="labcohort-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    if output is not None:
        return str(output)
    location = f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    _log.info("no output folder given; %s writes to %s", job_name, location)
    return location


def write_table(
    df: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``location`` must not already exist."""
    df.write.parquet(location, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the application or staging scope ends."""
    folder = _scoped_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return folder / uuid4().hex


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly materialize ``df`` for the lifetime of the application or staging scope.

    ``partition_by`` names a low-cardinality column, so that filters on it can prune partitions.
    """
    spark = df.sparkSession
    if partition_by is None:
        return write_table(df, new_scratch_location(spark))
    # With one open writer per partition value, a task need not buffer and sort rows before writing.
    previous_limit = spark.conf.get(_MAX_OPEN_FILES_KEY)
    spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
    try:
        return write_table(df, new_scratch_location(spark), partition_by)
    finally:
        spark.conf.set(_MAX_OPEN_FILES_KEY, previous_limit)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, to limit a long-running job's storage use."""
    with TemporaryFolder(spark, get_shared_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> Folder:
    return TemporaryFolder(spark, parent).until_exit()

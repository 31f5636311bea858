"""Immutable snapshots of the laboratory tables, so all parts of a report read the same data."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labcohort.functions.times import local_date
from labcohort.session import run_concurrently
from labcohort.sources.schemas import (
    LABORATORY_TABLES,
    RECEIPT_DATE,
    SCHEMAS,
    tag_receipt_date_zone,
)
from labcohort.sources.tables import (
    Source,
    resolve_reader,
    get_string_columns,
    nullify_empty_strings,
)
from labcohort.storage.files import Folder
from labcohort.storage.scratch import resolve_output_folder
from labcohort.storage.store import Store, Table
from labcohort.study import DEFAULT_STUDY, Study

_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Snapshot:
    """A snapshot folder, usable as the source of any job once it is published.

    Attributes:
        location: Path of the snapshot folder.
        study_tables: Source of ``study_code`` and ``report_run``, which are not in the snapshot.
    """

    location: str
    study_tables: Source | None = None

    def load(self, spark: SparkSession, source: Source, zone: str) -> None:
        """Copy any tables not yet committed, then publish the snapshot. This is idempotent.

        Charges are partitioned by receipt date in ``zone``, so a study in another time zone cannot
        read them. If the source has changed since an interrupted load, use a new folder.
        """
        missing = [
            name
            for name in LABORATORY_TABLES
            if self._store(spark, name, zone).is_new()
        ]
        # Open every table first so that schema errors are raised before anything is copied.
        tables = run_concurrently(
            spark,
            [partial(resolve_reader(source).read, spark, name) for name in missing],
        )
        run_concurrently(
            spark, [partial(self._copy, *table, zone) for table in zip(missing, tables)]
        )
        if not self.is_published(spark):
            Folder(spark, self.location).claim(_PUBLISHED)

    def is_published(self, spark: SparkSession) -> bool:
        """Return whether the snapshot is published, meaning that every table is complete."""
        return Folder(spark, self.location).exists(_PUBLISHED)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a source table. Charges also include ``receipt_date``."""
        if name not in LABORATORY_TABLES:
            if self.study_tables is None:
                raise LookupError(
                    f"{name} is not part of a snapshot; give study_tables"
                )
            return resolve_reader(self.study_tables).read(spark, name)
        if not self.is_published(spark):
            raise FileNotFoundError(f"no published snapshot at {self.location}")
        df = self._stored(spark, name).drop(
            *map(_empty_flag_column, get_string_columns(name))
        )
        if name == "charge_event":
            return tag_receipt_date_zone(df, self._store(spark, name).recorded_layout())
        return df

    def profile(self, spark: SparkSession) -> DataFrame:
        """Count rows, nulls and nullified empty strings for each column of the stored tables."""
        profiles = [
            _profile_table(self._stored(spark, name), name)
            for name in LABORATORY_TABLES
        ]
        return reduce(lambda acc, df: acc.unionByName(df), profiles)

    def _copy(self, name: str, df: DataFrame, zone: str) -> None:
        for column in get_string_columns(name):
            df = df.withColumn(_empty_flag_column(column), col(column) == "")
        if name == "charge_event":
            df = df.withColumn(RECEIPT_DATE, local_date("in_lab_dt_tm", zone))
        with self._store(df.sparkSession, name, zone).step() as step:
            step.write(_layout(name), nullify_empty_strings(df, name))

    def _stored(self, spark: SparkSession, name: str) -> DataFrame:
        return self._store(spark, name).read(_layout(name))

    def _store(self, spark: SparkSession, name: str, zone: str | None = None) -> Store:
        return Store(spark, f"{self.location}/{name}", zone)


def source_snapshot_load(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    output: str | None = None,
) -> DataFrame:
    """Load the ten laboratory tables into a snapshot and return a profile of each column.

    Repeating the call resumes an interrupted load and skips the tables that are already complete.
    """
    snapshot = Snapshot(resolve_output_folder(spark, output, "snapshot"))
    snapshot.load(spark, source, study.zone)
    return snapshot.profile(spark)


def _empty_flag_column(column: str) -> str:
    """Return the name of the flag that distinguishes nullified empty strings from source nulls."""
    return f"{column}_was_empty"


def _layout(name: str) -> Table:
    columns = {
        **SCHEMAS[name],
        **{
            _empty_flag_column(column): "boolean" for column in get_string_columns(name)
        },
    }
    if name == "charge_event":
        return Table(
            "rows", {**columns, RECEIPT_DATE: "date"}, partition_by=(RECEIPT_DATE,)
        )
    return Table("rows", columns)


def _profile_table(df: DataFrame, name: str) -> DataFrame:
    def build_stats_expr(column: str) -> str:
        was_empty = (
            _empty_flag_column(column)
            if column in get_string_columns(name)
            else "false"
        )
        return (
            f"struct('{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,"
            f" count(*) - count({column}) AS null_count, count_if({was_empty}) AS emptied_count)"
        )

    return df.selectExpr(
        f"inline(array({', '.join(map(build_stats_expr, SCHEMAS[name]))}))"
    )

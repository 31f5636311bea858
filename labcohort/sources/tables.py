"""Source table readers, and the shared scan function that all jobs use."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from labcohort.functions.text import empty_to_null
from labcohort.functions.times import as_utc
from labcohort.sources.schemas import SCHEMAS, Columns, SchemaError, to_ddl
from labcohort.storage.files import Folder

# Stored types that the Parquet reader can losslessly convert to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp_ntz": ("timestamp",),
}


class TableReader(Protocol):
    """Interface for reading source tables."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the named table with its declared schema, leaving the values unchanged."""


Source = str | PathLike | TableReader
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet file or dataset per table, named ``<table>.parquet``."""

    location: str

    def read(
        self, spark: SparkSession, name: str, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Validate the files against the declared schema, then read them with it.

        ``row_filter`` is applied to timestamps in their stored type. Spark can skip row groups on
        a time-zone-aware timestamp, but not after it has been converted to ``timestamp_ntz``.
        """
        folder = Folder(spark, self.location)
        dataset = f"{name}.parquet"
        stored_types = _read_stored_types(
            spark, name, folder / dataset, folder.modified(dataset)
        )
        if row_filter is None:
            return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(folder / dataset)
        ltz_columns = {
            column: "timestamp"
            for column in SCHEMAS[name]
            if stored_types[column] == "timestamp"
        }
        df = row_filter(
            spark.read.schema(to_ddl(SCHEMAS[name] | ltz_columns)).parquet(
                folder / dataset
            )
        )
        return df.withColumns({column: as_utc(column) for column in ltz_columns})


@dataclass(frozen=True)
class OverlaySource:
    """A source that overrides some tables of a base source with DataFrames."""

    base: Source
    tables: Mapping[str, DataFrame]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the table's override if there is one, otherwise read it from the base source."""
        return (
            self.tables[name]
            if name in self.tables
            else resolve_reader(self.base).read(spark, name)
        )


def resolve_reader(source: Source) -> TableReader:
    """Return the reader for a source, treating a path as a folder of Parquet exports."""
    return ParquetFolder(str(source)) if isinstance(source, str | PathLike) else source


def get_string_columns(name: str) -> list[str]:
    """Return the names of a source table's string columns."""
    return [column for column, dtype in SCHEMAS[name].items() if dtype == "string"]


def nullify_empty_strings(df: DataFrame, name: str) -> DataFrame:
    """Convert empty strings to null in the named table's columns, as the source system does."""
    null_exprs = {column: empty_to_null(column) for column in get_string_columns(name)}
    return df.withColumns(null_exprs) if null_exprs else df


def scan_relation(
    spark: SparkSession, source: Source, name: str, row_filter: RowFilter | None = None
) -> DataFrame:
    """Read a source table with its declared schema, converting empty strings to null.

    ``row_filter`` is applied to the raw stored values, so that string and timestamp predicates
    are pushed down to the scan.
    """
    reader = resolve_reader(source)
    while isinstance(reader, OverlaySource) and name not in reader.tables:
        reader = resolve_reader(reader.base)
    if row_filter is None:
        df = reader.read(spark, name)
    elif isinstance(reader, ParquetFolder):
        df = reader.read(spark, name, row_filter)
    else:
        df = row_filter(reader.read(spark, name))
    return nullify_empty_strings(df, name)


@lru_cache(maxsize=256)
def _read_stored_types(
    spark: SparkSession, name: str, location: str, modified: int
) -> Columns:
    """Return the stored column types after validating them against the declared schema.

    Without this check, Spark would fill a missing column with nulls. ``modified`` is part of the
    cache key, so validation runs again when the dataset changes.
    """
    stored_types = {
        column.lower(): dtype for column, dtype in spark.read.parquet(location).dtypes
    }
    errors = []
    for column, declared_type in SCHEMAS[name].items():
        if column not in stored_types:
            errors.append(f"{column} is missing")
        elif stored_types[column] not in (
            declared_type,
            *_COMPATIBLE_TYPES.get(declared_type, ()),
        ):
            errors.append(f"{column} is {stored_types[column]}, not {declared_type}")
    if errors:
        raise SchemaError(f"{location}: {'; '.join(errors)}")
    return stored_types

"""Helpers for comparing Spark results with expected rows or DuckDB results."""

from collections import Counter
from math import isclose
from pathlib import Path

import duckdb

from labcohort.sources.schemas import SCHEMAS


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def collect_sorted_rows(frame, *columns):
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = frame.select(*columns) if columns else frame
    return _sort_rows(selected_df.collect())


def values(frame, column):
    """Return a column's values in sorted order, nulls first."""
    return [value for (value,) in collect_sorted_rows(frame, column)]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, counting duplicates and allowing for float rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    if len(actual) == len(expected) and all(map(_rows_are_close, actual, expected)):
        return
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\n"
        f"unexpected: {list(unexpected)[:3]}\nmissing: {list(missing)[:3]}"
    )


def assert_matches_sql(frame, data_dir, sql):
    """Assert that the DataFrame's columns and rows match DuckDB's result for ``sql`` on ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert frame.columns == expected.columns
    assert_same_rows(frame.collect(), expected.fetchall())


def plan_of(frame):
    """Return the physical plan as a string; this is the final plan if the query has already run."""
    return frame._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(frame):
    """Execute a DataFrame and return its scan's output row count. Requires one scan and no shuffle."""
    frame.collect()
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_file_mtimes(directory, pattern="*.parquet"):
    """Map each matching file under ``directory`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob(pattern)}


def _sort_rows(rows):
    def sort_key(value):
        if isinstance(value, tuple):
            return (True, [sort_key(item) for item in value])
        return (value is not None, value)

    row_tuples = [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    ]
    return sorted(row_tuples, key=sort_key)


def _rows_are_close(first, second):
    return all(
        (
            isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(first, second, strict=True)
    )

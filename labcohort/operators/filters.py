"""Row filters written to support predicate pushdown."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from labcohort.functions.times import as_instant, local_to_utc

Codes = Collection[int] | DataFrame


def is_in_allowlist(column: str, codes: Codes) -> Column:
    """Return whether the code is in ``codes``. Null never matches.

    A large allowlist can be passed as a single-column DataFrame.
    """
    if isinstance(codes, DataFrame):
        return col(column).isin(codes)
    if not codes:
        return lit(False)
    return expr(
        f"`{column}` IN ({', '.join(str(int(code)) for code in sorted(codes))})"
    )


def is_null_or_in_allowlist(column: str, codes: Codes) -> Column:
    """Return whether the code is null or in ``codes``."""
    return isnull(column) | is_in_allowlist(column, codes)


def filter_allowlist(df: DataFrame, column: str, codes: Codes) -> DataFrame:
    """Keep rows whose code is in ``codes``. Rows with a null code are dropped."""
    return df.filter(is_in_allowlist(column, codes))


def filter_null_or_allowlist(df: DataFrame, column: str, codes: Codes) -> DataFrame:
    """Keep rows whose code is null or in ``codes``."""
    return df.filter(is_null_or_in_allowlist(column, codes))


def filter_code_set(
    dictionary: DataFrame, code_set: int, meanings: Collection[str]
) -> DataFrame:
    """Keep code dictionary rows in ``code_set`` whose ``cdf_meaning`` is in ``meanings``."""
    return dictionary.filter(
        (col("code_set") == code_set) & col("cdf_meaning").isin(*meanings)
    )


def filter_time_window(
    df: DataFrame, utc_col: str, start: Column, end: Column, time_zone: str
) -> DataFrame:
    """Keep rows whose UTC timestamp falls within a local time window, bounds inclusive.

    The bounds are converted to the column's time zone and type to allow predicate pushdown.
    """
    bounds = [local_to_utc(bound, time_zone) for bound in (start, end)]
    if dict(df.dtypes)[utc_col] == "timestamp":
        bounds = map(as_instant, bounds)
    return df.filter(col(utc_col).between(*bounds))

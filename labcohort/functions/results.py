"""Formatting for laboratory results and their normal ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from labcohort.functions import ColumnOrName, as_column
from labcohort.functions.text import concat_skip_nulls, trim_to_null
from labcohort.functions.times import format_datetime, utc_to_local

DEFAULT_DECIMALS = 2
MAX_DECIMALS = 6

# Result type codes (dictionary meanings). The type determines which column holds the value.
TEXT = "1"
ALPHA = "2"
NUMERIC = "3"
ALPHA_WITH_COMMENT = "4"
DATE = "6"
FREE_TEXT = "7"
CALCULATED = "8"
CODED = "9"
DATE_TIME = "11"
NUMERIC_TYPES = (NUMERIC, CALCULATED)

# Normal range indicator values for which each bound applies.
LOW_BOUND_INDICATORS = (1, 3)
HIGH_BOUND_INDICATORS = (2, 3)


def format_decimal(value: str, decimals: str) -> Column:
    """Format a decimal to 0-6 places, rounding half away from zero and keeping trailing zeros."""
    return expr(format_decimal_sql(f"`{value}`", f"`{decimals}`"))


def format_decimal_sql(value: str, decimals: str) -> str:
    """Return the SQL expression for ``format_decimal``.

    Spark's ``round`` requires a constant scale, so each scale gets its own CASE branch.
    """
    branches = [
        f"WHEN {scale} THEN CAST(round({value}, {scale}) AS STRING)"
        for scale in range(MAX_DECIMALS + 1)
    ]
    return f"CASE {decimals} {' '.join(branches)} END"


def combine_value_comment(
    alpha: ColumnOrName, text_id: ColumnOrName, note: ColumnOrName
) -> Column:
    """Format an alpha result and its comment as ``value - comment``.

    If the value is blank, only the comment is returned. If a referenced comment is missing, the
    separator is kept to show the reader that a comment existed.
    """
    has_comment = as_column(text_id) > 0
    has_value = trim_to_null(alpha) > " "
    return (
        when(has_comment & has_value, concat_skip_nulls(alpha, lit(" - "), note))
        .when(has_comment, as_column(note))
        .otherwise(as_column(alpha))
    )


def render_result(
    meaning: ColumnOrName,
    note: ColumnOrName,
    number: ColumnOrName,
    coded: ColumnOrName,
    zone: str,
) -> Column:
    """Return the display text of a ``perform_result`` row, or null for an unsupported type.

    Args:
        meaning: Dictionary meaning of the row's result type.
        note: Result comment as plain text.
        number: Numeric value, already formatted.
        coded: Display text of the coded value.
        zone: Time zone used to display dates and times.
    """
    meaning = as_column(meaning)
    local_ts = utc_to_local("result_value_dt_tm", zone)
    value_with_comment = combine_value_comment(
        "result_value_alpha", "long_text_id", note
    )
    return (
        when(meaning.isin(*NUMERIC_TYPES), as_column(number))
        .when(meaning == TEXT, as_column(note))
        .when(meaning == ALPHA, col("result_value_alpha"))
        .when(meaning == ALPHA_WITH_COMMENT, value_with_comment)
        .when(meaning == DATE, format_datetime(local_ts, "date"))
        .when(meaning == FREE_TEXT, col("ascii_text"))
        .when(meaning == CODED, as_column(coded))
        .when(meaning == DATE_TIME, format_datetime(local_ts))
    )


def applicable_bounds(
    indicator: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> tuple[Column, Column]:
    """Return a range's low and high bounds, each null unless enabled by the indicator."""
    indicator = as_column(indicator)
    return (
        when(indicator.isin(*LOW_BOUND_INDICATORS), as_column(low)),
        when(indicator.isin(*HIGH_BOUND_INDICATORS), as_column(high)),
    )

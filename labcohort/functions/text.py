"""Text helpers that follow the source system's rule that an empty string is null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    split,
    struct,
    substring,
    trim,
    when,
)

from labcohort.functions import ColumnOrName, as_column

# (start, length) of the two-digit year, day of year and serial number in an accession number.
ACCESSION_SEGMENTS = ((3, 2), (5, 3), (8, 8))

_RTF_PREFIX = "{\\rtf"
_RTF_HEADER_PATTERN = r"\{\\(?:fonttbl|colortbl|stylesheet|info|\*)"
_RTF_MARKUP_PATTERN = r"\\[A-Za-z]+(?:-?[0-9]+)? ?|[{}]"
_MAX_REGEX_DEPTH = 4


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert an empty string to null."""
    return nullif(text, lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def concat_skip_nulls(*parts: ColumnOrName) -> Column:
    """Concatenate the non-null parts, returning null if the result is empty."""
    return empty_to_null(concat_ws("", *parts))


def format_accession(
    raw: ColumnOrName,
    segments: Sequence[tuple[int, int]] = ACCESSION_SEGMENTS,
    separator: str = "-",
) -> Column:
    """Print a specimen number as on its tube: ``202407000001234`` gives ``24-070-00001234``."""
    parts = [substring(raw, start, length) for start, length in segments]
    return when(isnotnull(raw), concat_ws(separator, *parts))


def strip_rich_text(text: ColumnOrName) -> Column:
    """Convert RTF to plain text, leaving non-RTF text unchanged.

    Removes header groups, then control words and braces, then leading and trailing whitespace.
    Escape sequences are not decoded. Returns null if the result is empty.
    """
    text = as_column(text)
    stripped = regexp_replace(_strip_rtf_headers(text), _RTF_MARKUP_PATTERN, "")
    plain_text = btrim(stripped, lit(" \t\r\n"))
    return empty_to_null(when(text.startswith(_RTF_PREFIX), plain_text).otherwise(text))


def _strip_rtf_headers(text: Column) -> Column:
    """Remove RTF header groups by regex, falling back to brace counting for deep nesting."""
    closing = r"(?:\}|\z)"
    content = r"[^{}]*+"
    for _ in range(_MAX_REGEX_DEPTH):
        content = r"(?:[^{}]++|\{" + content + closing + ")*+"
    exceeds_max_depth = text.rlike(_RTF_HEADER_PATTERN + content + r"\{")
    return when(exceeds_max_depth, _strip_nested_rtf_headers(text)).otherwise(
        regexp_replace(text, _RTF_HEADER_PATTERN + content + closing, "")
    )


def _strip_nested_rtf_headers(text: Column) -> Column:
    def consume_token(state: Column, token: Column) -> Column:
        in_header = (state.depth > 0) | token.rlike(r"\A" + _RTF_HEADER_PATTERN)
        depth = (
            state.depth
            + token.startswith("{").cast("int")
            - token.endswith("}").cast("int")
        )
        return when(in_header, state.withField("depth", depth)).otherwise(
            state.withField("kept", concat(state.kept, token))
        )

    tokens = split(text, r"(?=\{)|(?<=\})")
    initial_state = struct(lit(0).alias("depth"), lit("").alias("kept"))
    return aggregate(tokens, initial_state, consume_token, lambda state: state.kept)

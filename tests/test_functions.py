"""Tests for column expressions against hand-computed values and Python reference implementations."""

import random
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from labcohort.functions.results import (
    applicable_bounds,
    combine_value_comment,
    format_decimal,
)
from labcohort.functions.text import (
    concat_skip_nulls,
    format_accession,
    strip_rich_text,
    trim_to_null,
)
from labcohort.functions.times import (
    format_datetime,
    local_date,
    local_to_utc,
    parse_timestamp,
    seconds_between,
    start_of_hour,
    timestamp,
    utc_to_local,
)
from tests.support.tables import at


@pytest.fixture
def gives(spark):
    """Return a helper asserting that a column expression maps each input to its expected output."""

    def assert_expression(expression, schema, expected):
        inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
        actual_rows = spark.createDataFrame(inputs, schema).select(expression).collect()
        assert dict(zip(expected, (value for (value,) in actual_rows))) == expected

    return assert_expression


def test_format_accession_returns_three_segments(gives):
    expected = {
        "202407000001234": "24-070-00001234",
        "202407000001234B": "24-070-00001234",
        " 202407000001234": "02-407-00000123",
        "001234": "12-34-",
        "7": "--",
        None: None,
    }
    gives(format_accession("a"), "a string", expected)


def test_trim_to_null_trims_only_spaces_and_returns_null_if_empty(gives):
    gives(
        trim_to_null("a"),
        "a string",
        {" a ": "a", "\ta": "\ta", "  ": None, "": None, None: None},
    )


def test_concat_skip_nulls_treats_null_as_empty(gives):
    expected = {
        ("a", "b"): "ab",
        ("a", None): "a",
        (None, None): None,
        ("", None): None,
    }
    gives(concat_skip_nulls("a", "b"), "a string, b string", expected)


def test_format_decimal_pads_to_scale_and_rounds_half_away_from_zero(gives):
    cases = {
        ("2.675", 2): "2.68",
        ("1234.5", 2): "1234.50",
        ("-0.004", 2): "0.00",
        ("-2.5", 0): "-3",
        ("0", 6): "0.000000",
        ("0.000001", 6): "0.000001",
        ("999999999999.999999", 0): "1000000000000",
    }
    expected = {(Decimal(value), scale): text for (value, scale), text in cases.items()}
    gives(format_decimal("a", "b"), "a decimal(18,6), b int", expected)


def test_combine_value_comment(gives):
    expected = {
        (" a", 5, "note"): " a - note",
        (" ", 5, "note"): "note",
        ("\ta", 5, "note"): "note",
        (None, 5, "note"): "note",
        ("a", 5, None): "a - ",
        ("a", 0, "note"): "a",
        ("a", None, None): "a",
    }
    gives(combine_value_comment("a", "b", "c"), "a string, b long, c string", expected)


def test_applicable_bounds_depend_on_indicator(gives):
    low, high = applicable_bounds("a", "b", "c")
    ranges = [(indicator, 4, 11) for indicator in (0, 1, 2, 3, 4, None)]
    gives(low, "a int, b int, c int", dict(zip(ranges, [None, 4, None, 4, None, None])))
    gives(
        high, "a int, b int, c int", dict(zip(ranges, [None, None, 11, 11, None, None]))
    )


def test_strip_rich_text_removes_rtf_markup(gives):
    expected = {
        r"{\rtf1{\fonttbl{\f0{\*\falt X}Sans;}}\li-120 Few {\b cells}.\par }": "Few cells.",
        r"{\rtf1 kept {\info{\title cut off": "kept",
        r"{\rtf1 caf\'e9 \par }": r"caf\'e9",
        r"{\rtf1 \par }": None,
        r" {\rtf1 not rich}": r" {\rtf1 not rich}",
        "": None,
    }
    gives(strip_rich_text("a"), "a string", expected)


def test_strip_rich_text_matches_reference_implementation(gives):
    def strip_rtf_reference(text):
        output_chars, depth = [], 0
        for index, char in enumerate(text):
            if depth or text.startswith(("{\\fonttbl", "{\\info", "{\\*"), index):
                depth += {"{": 1, "}": -1}.get(char, 0)
            else:
                output_chars.append(char)
        stripped = re.sub(r"\\[A-Za-z]+(-?[0-9]+)? ?", "", "".join(output_chars))
        return stripped.replace("{", "").replace("}", "").strip(" \t\r\n") or None

    # Fuzz with synthetic RTF markup, most of it deliberately malformed.
    tokens = [
        "{",
        "{{{",
        "}",
        "}}",
        "{\\fonttbl",
        "{\\info ",
        "{\\*",
        "\\b",
        "\\",
        "-1",
        " ",
        "é",
        "\n",
    ]
    rng = random.Random(1)
    texts = [
        "{\\rtf" + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for _ in range(3000)
    ]
    texts.append("{\\rtf1{\\info" + "{x}" * 100_000 + "} " + "word " * 100_000 + "end}")
    gives(
        strip_rich_text("a"),
        "a string",
        {text: strip_rtf_reference(text) for text in texts},
    )


def test_parse_timestamp_returns_null_for_malformed_or_invalid_input(gives):
    invalid_inputs = [
        "2024-02-30 10:00:00",
        "2024-03-06 24:00:00",
        "2024-03-06 10:00:60",
        "2024-03-06T10:00:00",
        "2024-3-06 10:00:00",
        " 2024-03-06 10:00:00",
        "2024-03-06 10:00:00\n",
        "0000-01-01 10:00:00",
        "2024-03-06",
        None,
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "2024-03-10 02:30:00": at("2024-03-10 02:30")
    }
    gives(parse_timestamp("a"), "a string", expected)


def test_local_to_utc_shifts_dst_gap_forward_and_uses_earlier_time_in_overlap(gives):
    expected = {
        at("2024-03-10 02:30"): at("2024-03-10 07:30"),
        at("2024-11-03 01:30"): at("2024-11-03 05:30"),
    }
    gives(local_to_utc("a", "America/New_York"), "a timestamp_ntz", expected)


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Asia/Kathmandu", "Australia/Lord_Howe"]
)
def test_utc_to_local_and_local_date_match_zoneinfo(gives, zone):
    dst_transitions = [
        "2024-03-10 07:00",
        "2024-11-03 06:00",
        "2024-04-06 15:00",
        "1965-04-25 07:00",
    ]
    instants = [
        at(transition) + timedelta(minutes=30 * step, microseconds=offset_micros)
        for transition in dst_transitions
        for step in range(-30, 30)
        for offset_micros in (-1, 0)
    ]
    expected_local = {
        instant: instant.replace(tzinfo=timezone.utc)
        .astimezone(ZoneInfo(zone))
        .replace(tzinfo=None)
        for instant in instants
    }
    gives(utc_to_local("a", zone), "a timestamp_ntz", expected_local)
    gives(
        local_date("a", zone),
        "a timestamp_ntz",
        {utc_dt: local_dt.date() for utc_dt, local_dt in expected_local.items()},
    )


def test_time_functions_ignore_session_time_zone_dst_gap(gives):
    gap_time = at("2024-03-10 02:30:05.250000")
    for style, text in {
        "date": "2024-03-10",
        "datetime": "2024-03-10 02:30:05",
        "stamp": "20240310023005",
    }.items():
        gives(format_datetime("a", style), "a timestamp_ntz", {gap_time: text})
    gives(start_of_hour("a"), "a timestamp_ntz", {gap_time: at("2024-03-10 02:00")})
    expected_seconds = {
        (gap_time, at("2024-03-10 03:30:05")): 3599,
        (gap_time, at("2024-03-10 02:30:04")): -1,
    }
    gives(
        seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", expected_seconds
    )


def test_timestamp_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        timestamp(datetime(2024, 3, 10, tzinfo=timezone.utc))

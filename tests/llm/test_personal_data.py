"""Tests for PII detection by format and by learned context. All addresses and numbers are synthetic."""

import random
import re

from labcohort.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    load_sample_texts,
)
from tests.support.compare import collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


def is_ip(text):
    return all(int(octet) <= 255 for octet in text.split("."))


def base_spans(text):
    """Return the expected spans for the seed formats, using plain Python regexes."""
    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in formats
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii(spark, texts, *args, **kwargs):
    spans_by_id = collect_by_id(
        find_personal_data(make_documents(spark, texts), *args, **kwargs), "spans"
    )
    return {
        texts[doc_id][span.start : span.end]: span.kind
        for doc_id, spans in spans_by_id.items()
        for span in spans
        if not span.base
    }


def test_base_spans_match_reference_regexes(spark, sample):
    fragments = [
        *"@.._- +()é\U0001f600\n",
        "a",
        "b.c",
        "1.2",
        "255",
        "256",
        "007",
        "4111",
        CARD_NUMBER,
    ]
    fragments += ["x@y.z", "+1 202 555", "10.0.0.1"]
    rng = random.Random(3)
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.999.4.5.6.7",
        *fuzzed_texts,
        *load_sample_texts(sample),
    ]
    spans_by_id = collect_by_id(
        find_personal_data(make_documents(spark, texts)), "spans"
    )
    actual = [
        [span[:3] for span in spans_by_id[doc_id] if span.base]
        for doc_id in range(len(texts))
    ]
    assert actual == [base_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_long_runs_and_many_matches(spark):
    texts = ["a" * 300_000 + " 1 x@y.zz", "1 " * 100_000, "x@" + "y." * 50_000 + "z"]
    spans_by_id = collect_by_id(
        find_personal_data(make_documents(spark, [*texts, "é 10.0.0.1 " * 20_000])),
        "spans",
    )
    assert [[span[:3] for span in spans_by_id[doc_id]] for doc_id in range(3)] == [
        [("email", 300_003, 300_009)],
        [],
        [("email", 0, 100_003)],
    ]
    assert [span.start for span in spans_by_id[3]] == list(range(2, 220_000, 11))


def test_bootstrapped_patterns_detect_unseen_identifiers(spark):
    local_numbers = [f"555-01{i:02}" for i in range(12)]
    texts = [f"Please call me on +1 202 555 01{i:02} tonight." for i in range(60)]
    texts += [f"Please call me on {phone} tonight." for phone in local_numbers]
    texts += [
        f"Her pager is {phone} during shifts"
        for phone in [*local_numbers, "(202) 555 0177"]
    ]
    texts += [f"Invoice number {9_000_000 + i} was paid" for i in range(20)]
    texts += ["Invoice number +1 202 555 0188 was paid"]
    assert detect_pii(spark, texts, iterations=1) == dict.fromkeys(
        local_numbers, "phone"
    )
    assert detect_pii(spark, texts) == dict.fromkeys(
        [*local_numbers, "(202) 555 0177"], "phone"
    )


def test_learns_new_kind_from_custom_seeds_but_not_from_duplicates(spark):
    texts = [f"chart no. MRN-{i:04}, seen" for i in range(12)]
    texts += ["write to jo@lab.invalid now"] * 50 + ["write to room-101 now"]
    seed_rows = [("mrn", f"MRN-{i:04}") for i in range(11)] + [(None, "room-101")]
    seeds_df = spark.createDataFrame(seed_rows, "kind string, value string")
    assert detect_pii(spark, texts, seeds_df) == {
        f"MRN-{i:04}": "mrn" for i in range(12)
    }


def test_redaction_replaces_only_detected_spans(spark):
    cases = [
        (None, "\U0001f600 jo@lab.invalid, 10.0.0.1.", "\U0001f600 [EMAIL], [IP]."),
        (1, None, None),
        (2, "", ""),
        (3, "clean, since 1999", "clean, since 1999"),
        (4, "a.10.0.0.1@lab.invalid!", "[EMAIL]!"),
        (5, f"{CARD_NUMBER} or +1 202 555 0100", "[CARD] or [PHONE]"),
        (5, f"{CARD_NUMBER} or +1 202 555 0100", "[CARD] or [PHONE]"),
        (5, "another text under that id", "another text under that id"),
    ]
    ids, texts, _ = zip(*cases)
    docs = make_documents(spark, texts, ids)
    redacted_df = redact_personal_data(docs)
    assert redacted_df.dtypes == docs.dtypes
    extra_values = ("extra",) * len(CONFLICTING_COLUMNS)
    assert collect_sorted_rows(redacted_df) == [
        (doc_id, text, *extra_values) for doc_id, _, text in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents(spark, [])).count() == 0

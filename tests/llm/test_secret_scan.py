"""Tests that the automaton-based secret scanner matches a regex engine. All credentials are fake."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from labcohort.llm.automata import build_match_automaton, build_reverse_automaton
from labcohort.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    load_sample_texts,
)
from tests.support.compare import values

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text):
    """Return the expected spans by applying each base rule as a separate regex."""
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(texts, rules=RULES):
    return SecretScanner(rules).scan(pa.array(texts, pa.large_string()))


def test_document_spans_match_reference_regexes(spark, sample):
    long_texts = ["token=" + "a" * 30_000, "é " * 1_500_000 + "AKIA" + "Z" * 16]
    texts = [*EDGE_CASE_TEXTS, *long_texts, *load_sample_texts(sample)]
    spans_by_id = collect_by_id(scan_secrets(make_documents(spark, texts)), "spans")
    expected = [base_spans(text) for text in texts]
    assert [
        [span[:3] for span in spans_by_id[doc_id]] for doc_id in range(len(texts))
    ] == expected
    assert sum(map(len, expected)) > 20


def test_fuzzed_text_spans_match_reference_regexes():
    fragments = [
        *"=:\"' \n-é\U0001f600",
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "def", "x"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(5000)]
    actual = [[span[:3] for span in spans] for spans in scan(texts, BASE_RULES)]
    assert actual == [base_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_match_below_min_length_is_not_rescanned():
    assert scan(["token=token = abcdefg", "é token = 'abcdefg'"]) == [
        [],
        [("assign", 2, 18, 11)],
    ]


def test_matches_do_not_cross_document_boundaries():
    assert scan(["a" * 20, "a" * 20, "token", "=abcxyz1"]) == [[], [], [], []]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("private_key", "-----BEGIN RSA PRIVATE KEY-----\n" + "MADEUP" * 8),
        ("web_token", "eyJMADEUPMADEUP.eyJMADEUPMADEUP.MADEUP"),
        ("bearer", "Bearer " + "MADEUP" * 4),
        ("url_password", "://someone:madeup@"),
        ("prefixed_token", "ghp_" + "MADEUP" * 4),
    ],
)
def test_detects_additional_secret_formats(kind, secret):
    assert [span[:3] for span in scan([f"see {secret} here"])[0]] == [
        (kind, 4, 4 + len(secret))
    ]


def test_handles_custom_rules_duplicate_rows_null_ids_and_empty_input(spark):
    rules = [SecretRule("pin", "PIN ", r"\d+", 4)]
    docs = make_documents(spark, ["PIN 1234", "PIN 1234", "PIN 123"], ids=[1, 1, None])
    assert values(scan_secrets(docs, rules), "spans") == [
        (),
        *[(("pin", 0, 8, 4),)] * 2,
    ]
    assert scan_secrets(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "pattern",
    ["(a|ab)(c|bcd)*", "a{2,4}b?", "(a*b*)+c", "(?i:A)[^b].", "(ab){2,}|c{0,2}d", ""],
)
def test_automaton_finds_longest_match(pattern):
    automaton = build_match_automaton(pattern)
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices("abcd", k=7))
        match_ends = [end for end in range(8) if re.fullmatch(pattern, text[:end])]
        assert automaton.longest_match(text.encode(), 0) == max(
            match_ends, default=None
        )


def test_equivalent_patterns_minimize_to_same_state_count():
    first = build_match_automaton("(a|b)*abb")
    second = build_match_automaton("(a*b*)*a(bb|b{2})")
    assert len(first.accepts) == len(second.accepts) == 5


def test_vectorized_states_match_sequential_scan():
    automaton = build_reverse_automaton(["x(ab)+y", "a{3}"])
    data = (b"y" + b"ba" * 1000 + b"x aaaa") * 3
    state = 0
    expected = [state := automaton.transitions[state, byte] for byte in data]
    assert automaton.states(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", "a+?", "(?=a)"])
def test_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ValueError, match="finite automaton"):
        build_match_automaton(pattern)

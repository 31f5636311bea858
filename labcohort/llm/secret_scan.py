"""Detect credentials in text by compiling all rules into a single automaton.

One pass over the bytes finds the start offset of every match, at a cost independent of the number
of rules. Only the matches themselves are then rescanned to find their end offsets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labcohort.llm.automata import build_match_automaton, build_reverse_automaton
from labcohort.llm.batches import map_texts, get_text_buffers

_POSITION_FIELDS = ("start", "end", "value_start")
_SPANS_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), *((name, pa.int64()) for name in _POSITION_FIELDS)]
    )
)


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix ``lead`` and then a ``value`` of at least ``min_length`` bytes."""

    kind: str
    lead: str
    value: str
    min_length: int = 1


# Assignments to secret-like names, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        6,
    ),
    SecretRule("access", "AKIA", "[A-Z0-9]+", 16),
    SecretRule("hex", "", "[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\r\n]+", 32
    ),
    SecretRule("web_token", "", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 32),
    SecretRule("bearer", "Bearer ", r"[\w.~+/-]+=*", 24),
    SecretRule("url_password", r"://[\w.%-]+:", r"[\w.%!$*+=~-]+@", 5),
    SecretRule(
        "prefixed_token", "gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza", r"[\w-]+", 24
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan each ``text`` for secrets and return ``doc_id`` and ``spans``, without a shuffle.

    A span has ``kind``, the ``start`` and ``end`` of the full match, and ``value_start``, where the
    prefix ends. Offsets are zero-based code points, end-exclusive. Each rule yields non-overlapping
    leftmost-longest matches; a match whose value is too short is dropped and not retried. Matches
    of different rules may overlap. Spans are sorted by start, then by rule order.

    Each input row produces one output row, including duplicates and rows with null ids; empty input
    gives empty output. Null or empty text has no spans, and text is never truncated. Other columns
    are ignored.
    """
    scanner = SecretScanner(rules)
    schema = (
        "spans array<struct<kind string, start bigint, end bigint, value_start bigint>>"
    )
    return map_texts(
        docs, lambda texts: [pa.array(scanner.scan(texts), _SPANS_TYPE)], schema
    )


class SecretScanner:
    """A scanner that matches a list of rules using precompiled automata."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self._rules = rules
        self._combined = build_reverse_automaton(patterns)
        self._wholes = [build_match_automaton(pattern) for pattern in patterns]
        self._leads = [build_match_automaton(rule.lead) for rule in rules]

    def scan(self, texts: pa.LargeStringArray) -> list[list[tuple[str, int, int, int]]]:
        """Return the secret spans in each text."""
        data, offsets = get_text_buffers(texts)
        states = self._combined.states(data[::-1])[::-1]
        starts = np.flatnonzero((self._combined.accepts > 0)[states])
        row_bounds = np.searchsorted(starts, offsets)
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(row_bounds)):
            row_starts = starts[row_bounds[row] : row_bounds[row + 1]]
            text = data[offsets[row] : offsets[row + 1]]
            spans[row] = self._spans(
                text,
                row_starts - offsets[row],
                self._combined.accepts[states[row_starts]],
            )
        return spans

    def _spans(
        self, text: np.ndarray, starts: np.ndarray, rule_masks: np.ndarray
    ) -> list[tuple]:
        data, matches = text.tobytes(), []
        for index, rule in enumerate(self._rules):
            prev_end = 0
            for start in starts[rule_masks & np.uint64(1 << index) > 0].tolist():
                # Texts are scanned as one buffer, so skip matches that need bytes of the next text.
                if (
                    start < prev_end
                    or (end := self._wholes[index].longest_match(data, start)) is None
                ):
                    continue
                prev_end = end
                value_start = self._leads[index].longest_match(data, start)
                if end - value_start >= rule.min_length:
                    matches.append((rule.kind, [start, end, value_start]))
        continuation_bytes = np.flatnonzero(text & 0xC0 == 0x80)
        return [
            (
                kind,
                *(
                    byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
                ).tolist(),
            )
            for kind, byte_offsets in sorted(matches, key=lambda span: span[1][0])
        ]

"""Chat template: control strings that delimit turns, and escaping to keep them out of content."""

import re
from base64 import b64decode
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from tiktoken import Encoding

from labcohort.llm.vocabulary import get_tokenizer_path

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Opening and closing turn markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Markers for any other role: before the role name, between the name and text, and after the text.
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_CONTROL_SPLIT_PATTERN = re.compile(f"({_CONTROL_PATTERN})")
_ESCAPE_PATTERN = re.compile(rf"\\|{_CONTROL_PATTERN}")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
# The tokenizer fails on very long runs, so chunk its input, at word boundaries where possible.
_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?=\s))|.{20000}", re.DOTALL)
_ROLE_BY_OPENING = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    if role in ROLE_MARKERS:
        opening, closing = ROLE_MARKERS[role]
    else:
        role_marker, text_marker, closing = FALLBACK_ROLE_MARKERS
        opening = role_marker + escape(role) + text_marker
    return opening, escape(text), closing


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into ``(role, text)`` pairs."""
    _, *parts = _CONTROL_SPLIT_PATTERN.split(formatted)
    turns, role = [], ""
    for marker, content in zip(parts[::2], map(unescape, parts[1::2])):
        if marker in _ROLE_BY_OPENING:
            turns.append((_ROLE_BY_OPENING[marker], content))
        elif marker == FALLBACK_ROLE_MARKERS[0]:
            role = content
        elif marker == FALLBACK_ROLE_MARKERS[1]:
            turns.append((role, content))
    return turns


class ChatTokenizer:
    """Byte-level BPE tokenizer loaded from a rank file, with a special token per control string."""

    def __init__(self, path: str | None = None):
        lines = Path(path or get_tokenizer_path(DEFAULT_FILE)).read_bytes().splitlines()
        self._ranks = {
            b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
        }
        if not all(bytes([byte]) in self._ranks for byte in range(256)):
            raise ValueError(
                "chat formatting needs a token for every byte, to encode without loss"
            )
        first_id = max(self._ranks.values()) + 1
        self.control_ids = {
            text: token for token, text in enumerate(CONTROL_STRINGS, first_id)
        }
        self._built: Encoding | None = None

    def encode(self, formatted: str) -> list[int]:
        """Encode rendered text to token ids, treating every control string as a special token."""
        ids = []
        for part in _CONTROL_SPLIT_PATTERN.split(formatted):
            if part in self.control_ids:
                ids.append(self.control_ids[part])
            else:
                for chunk in _CHUNK_PATTERN.findall(part):
                    ids += self._encoding().encode_ordinary(chunk)
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids back to rendered text."""
        return self._encoding().decode(np.asarray(ids).tolist())

    def _encoding(self) -> Encoding:
        """Return the encoding, building it lazily so that empty partitions skip the cost."""
        if self._built is None:
            vocab_kwargs = {
                "mergeable_ranks": self._ranks,
                "special_tokens": self.control_ids,
            }
            self._built = Encoding("chat", pat_str=SPLIT_PATTERN, **vocab_kwargs)
        return self._built

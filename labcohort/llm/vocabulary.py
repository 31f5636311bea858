"""A byte-level BPE vocabulary with end-of-word markers, and its pre-tokenization.

Tokens and pre-tokens are encoded as *symbols*: one character per byte, offset by ``WORD_END`` if
the byte is the last of its pre-token.
"""

import json
import os
import re
import sys
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from labcohort.llm.batches import lengths_to_offsets

WORD_END = 256
N_SYMBOLS = 2 * WORD_END
DEFAULT_FILE = "word_bpe_49k.json"

# With these normalizers and this split pattern, it is safe to split text on whitespace first.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Printable Latin characters are already in NFC and have the same class in every Unicode version.
# İ is treated as non-Latin because it lowercases to two characters.
_NON_LATIN_PATTERN = "[^!-~¡-ſ]|İ"
_MAX_CACHE_KEY_BYTES = 160


def get_tokenizer_path(name: str = DEFAULT_FILE, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class BoundedCache(dict):
    """A memoization cache that computes values on demand and is cleared when full.

    Large keys rarely recur and are not cached, so ``capacity`` also bounds memory usage.
    """

    def __init__(self, function: Callable, capacity: int = 400_000):
        self.function = function
        self.capacity = capacity

    def __missing__(self, key: Hashable):
        value = self.function(key)
        if sys.getsizeof(key) <= _MAX_CACHE_KEY_BYTES:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


class Vocabulary:
    """A vocabulary loaded from a ``tokenizers`` file, which only the driver needs to read.

    Ids below ``N_SYMBOLS`` are single symbols. The rest follow merge order, so an id is also a
    merge rank. A file with any other layout raises ``ValueError``.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        if not _has_end_of_word_suffix(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.names = {token_id: name for name, token_id in (ids | self.special).items()}

        self.spellings = [""] * N_SYMBOLS
        for char, byte in _build_byte_alphabet().items():
            self.spellings[ids[char]] = chr(byte)
            self.spellings[ids[char + suffix]] = chr(byte + WORD_END)
        self.merges: dict[tuple[int, int], int] = {}
        for token_id, merge in enumerate(model["merges"], N_SYMBOLS):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if ids[left + right] != token_id or max(ids[left], ids[right]) >= token_id:
                raise ValueError(
                    f"the ids in {path} do not follow the order of its merges"
                )
            self.merges[ids[left], ids[right]] = token_id
            self.spellings.append(
                self.spellings[ids[left]] + self.spellings[ids[right]]
            )

        special_patterns = sorted(map(re.escape, self.special), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        spec_overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "pre_tokenizer": spec["pre_tokenizer"]["pretokenizers"][0],
        }
        self._rules = Tokenizer.from_str(json.dumps(spec | spec_overrides))

    def cut(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Normalize and pre-tokenize texts, keeping special tokens intact.

        Returns the distinct pre-tokens, each occurrence's index into that list, and the offsets
        that delimit each text's occurrences. Each distinct word is processed only once.
        """
        words, word_indices = _split_and_dictionary_encode(texts)
        pre_tokens, pre_token_indices = _split_and_dictionary_encode(
            self._spaced(words)
        )
        occurrences = pre_token_indices.take(word_indices.values)
        return (
            pre_tokens.to_numpy(zero_copy_only=False).tolist(),
            occurrences.values.to_numpy(),
            occurrences.offsets.take(word_indices.offsets).to_numpy(),
        )

    def _spaced(self, words: pa.Array) -> pa.Array:
        """Return each word as a space-separated string of its pre-tokens."""
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(words), _SPLIT_PATTERN, r"\0 "
        )
        needs_fallback = pc.match_substring_regex(words, _NON_LATIN_PATTERN)
        for special_token in self.special:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, special_token)
            )
        fallback = [
            " ".join(self._pre_tokens(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            spaced, needs_fallback, pa.array(fallback, spaced.type)
        )

    def _pre_tokens(self, word: str) -> Iterator[str]:
        """Pre-tokenize one word with ``tokenizers``, whose Unicode tables differ from Arrow's."""
        for part in self._special.split(word):
            if part in self.special:
                yield part
            else:
                normalized = self._rules.normalizer.normalize_str(part)
                for pre_token, _ in self._rules.pre_tokenizer.pre_tokenize_str(
                    normalized
                ):
                    yield pre_token


def spell(pre_token: str) -> str:
    """Encode a pre-token as symbols."""
    data = pre_token.encode()
    return data[:-1].decode("latin-1") + chr(data[-1] + WORD_END)


def _split_and_dictionary_encode(
    strings: pa.Array,
) -> tuple[pa.Array, pa.LargeListArray]:
    """Split on ASCII whitespace; return the distinct parts and each string's indices into them."""
    parts = pc.ascii_split_whitespace(strings)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[parts.offsets.to_numpy()]
    return encoded.dictionary, pa.LargeListArray.from_arrays(offsets, encoded.indices)


def _has_end_of_word_suffix(spec: dict) -> bool:
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    match (spec.get("pre_tokenizer") or {}).get("pretokenizers"):
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _SPLIT_PATTERN
        ):
            return (
                (spec.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
                and bool(model.get("end_of_word_suffix"))
                and not any(map(model.get, unsupported_options))
            )
    return False


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }

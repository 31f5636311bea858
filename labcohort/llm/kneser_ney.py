"""Two interpolated Kneser-Ney language models with shared backoff.

Each model counts whole words and backs off to a byte-level n-gram model, which predicts each byte
of a word, and the end of the word, from the preceding bytes. This generalizes to unseen word forms
in any language. An n-gram is keyed by its bytes (all nonzero) packed into an integer, and a word by
a negative hash, so both fit in one table of *grams* without key collisions between them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from labcohort.llm.batches import get_text_buffers

ORDER = 6
DISCOUNT = 0.75
CLASSES = ("first", "second")
# A context's key in the gram table is its packed bytes plus this offset. Words share one context.
CONTEXT_OFFSET = 1 << 8 * ORDER
WORD_CONTEXT_OFFSET = 2 * CONTEXT_OFFSET
# Word log-ratios are rounded to multiples of this step so that their sums are order-independent.
_QUANTIZATION_STEP = 2.0**-20


def _build_normalization_table() -> np.ndarray:
    """Build a byte table mapping ASCII letters to lowercase, digits to 0, other ASCII to spaces."""
    ascii_chars = (chr(code) for code in range(128))
    normalized = "".join(
        c.lower() if c.isalpha() else "0" if c.isdigit() else " " for c in ascii_chars
    )
    return np.frombuffer(normalized.encode() + bytes(range(128, 256)), np.uint8)


_NORMALIZATION_TABLE = _build_normalization_table()


def split_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a lowercase word dictionary, and each occurrence's dictionary index and row index."""
    data, offsets = get_text_buffers(texts)
    buffers = map(pa.py_buffer, (offsets, _NORMALIZATION_TABLE.take(data)))
    word_lists = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    encoded = word_lists.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    row_ids = word_lists.value_parent_indices().to_numpy()
    non_empty = word_ids != encoded.dictionary.index("").as_py()
    return pc.utf8_lower(encoded.dictionary), word_ids[non_empty], row_ids[non_empty]


def extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all highest-order n-grams of the space-padded words, and each n-gram's word index."""
    words = words.cast(pa.large_string())
    prefix, suffix, separator = (
        pa.scalar(" " * n, words.type) for n in (ORDER - 1, 1, 0)
    )
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(prefix, words, suffix, separator)
    )
    word_ids = np.repeat(np.arange(len(words)), np.diff(offsets) - (ORDER - 1))
    starts = np.arange(len(word_ids)) + word_ids * (ORDER - 1)
    grams = np.zeros(len(starts), np.int64)
    for position in range(ORDER):
        grams = grams << 8 | data[position:].take(starts)
    return grams, word_ids


def encode_word_grams(words: pa.Array) -> np.ndarray:
    """Hash each whole word to its negative gram key."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
    return ~(hashes >> np.uint64(1)).view(np.int64)


def suffix_mask(order: int) -> int:
    """Return the bitmask that selects an n-gram's last ``order`` bytes."""
    return (1 << 8 * order) - 1


def _get_context_keys(grams: np.ndarray) -> np.ndarray:
    return (grams >> 8) + CONTEXT_OFFSET


def _search_sorted_keys(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or -1 if it is missing."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return np.where(found, indices, -1)


class ModelPair:
    """Lookup table for both models, with ``gram`` and ``CLASSES`` columns, layered over ``base``.

    A missing gram is treated as unseen, and a missing context backs off fully to the lower order.
    """

    def __init__(self, entries: pa.Table, base: "ModelPair | None" = None):
        entries = entries.sort_by("gram")
        self._grams = entries["gram"].to_numpy()
        self._values = np.column_stack([entries[name].to_numpy() for name in CLASSES])
        self._base = base

    def __len__(self) -> int:
        return len(self._grams)

    def knows(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that have an entry in this table, ignoring ``base``."""
        return _search_sorted_keys(self._grams, encode_word_grams(words)) >= 0

    def lacks(self, words: pa.Array) -> np.ndarray:
        """Return the gram and context keys that the words require but this table is missing."""
        required = [encode_word_grams(words), np.array([WORD_CONTEXT_OFFSET])]
        grams = extract_ngrams(words)[0]
        for order in range(ORDER, 0, -1):
            grams = np.unique(grams & suffix_mask(order))
            required += [grams, np.unique(_get_context_keys(grams))]
        required = np.concatenate(required)
        return required[_search_sorted_keys(self._grams, required) < 0]

    def probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Return each model's probability of each n-gram's last byte, given the preceding bytes."""
        if order == 0:
            return np.full((len(grams), 1), 1 / 256)
        distinct, inverse = np.unique(grams & suffix_mask(order), return_inverse=True)
        backoff_probs = self.probabilities(distinct, order - 1)
        return (
            self._entries(distinct, 0)
            + self._entries(_get_context_keys(distinct), 1) * backoff_probs
        )[inverse]

    def word_log_ratios(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood under the second model minus that under the first."""
        grams, word_ids = extract_ngrams(words)
        byte_logprobs = np.log(self.probabilities(grams))
        backoff_logprobs = np.column_stack(
            [
                np.bincount(word_ids, logprobs, len(words))
                for logprobs in byte_logprobs.T
            ]
        )
        with np.errstate(divide="ignore"):
            word_logprobs = np.log(self._entries(encode_word_grams(words), 0))
        backoff_weights = self._entries(np.array([WORD_CONTEXT_OFFSET]), 1)
        first, second = np.logaddexp(
            word_logprobs, np.log(backoff_weights) + backoff_logprobs
        ).T
        return np.round((second - first) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP

    def log_ratios(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return the mean of ``word_log_ratios`` for each text, or 0 if the text has no words."""
        words, word_ids, row_ids = split_words(texts)
        word_counts = np.maximum(1, np.bincount(row_ids, minlength=len(texts)))
        return (
            np.bincount(row_ids, self.word_log_ratios(words)[word_ids], len(texts))
            / word_counts
        )

    def _entries(self, grams: np.ndarray, default: float) -> np.ndarray:
        if self._base is None:
            values = np.full((len(grams), len(CLASSES)), default, float)
        else:
            values = self._base._entries(grams, default)
        indices = _search_sorted_keys(self._grams, grams)
        values[indices >= 0] = self._values[indices[indices >= 0]]
        return values

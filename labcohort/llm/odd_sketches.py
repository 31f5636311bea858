"""Shingling, MinHash LSH bands and odd sketches, with pairwise comparison of blocks of sketches.

An odd sketch flips one bit per element, so the XOR of two sketches is the sketch of their
symmetric difference. See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities
using Odd Sketches" (2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

NUM_MINHASHES = 256
SKETCH_BITS = 512
NUM_BANDS = 32
# Maximum allowed probability that two sets exactly at the similarity threshold share no band.
FALSE_NEGATIVE_RATE = 1e-5
# Pairs estimated up to this many MinHash standard deviations below the threshold remain candidates.
_TOLERANCE = 6.5
_CHUNK_ROWS = 128

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, odd binary, parity binary"
)
_SKETCH_TYPES = (
    pa.int64(),
    pa.binary(),
    pa.list_(pa.int64()),
    pa.binary(),
    pa.binary(),
)


class Sketcher:
    """Finds texts whose ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    def __init__(self, width: int, percent: int):
        threshold = percent / 100
        band_lengths = range(1, NUM_MINHASHES // NUM_BANDS + 1)
        valid_lengths = [
            length
            for length in band_lengths
            if (1 - threshold**length) ** NUM_BANDS <= FALSE_NEGATIVE_RATE
        ]
        if width < 1 or percent > 100 or not valid_lengths:
            raise ValueError(
                "shingles need a word or more, and percent must be from 31 to 100"
            )
        self.width = width
        self.percent = percent
        self.band_length = max(valid_lengths)
        self._lowest_estimate = threshold - _TOLERANCE * math.sqrt(
            threshold * (1 - threshold) / NUM_MINHASHES
        )

        constants = _splitmix64(
            np.arange(1, 2 * NUM_MINHASHES + width + 1, dtype=np.uint64)
        ) | np.uint64(1)
        permutations, self._salts, self._places = np.split(
            constants, [NUM_MINHASHES, 2 * NUM_MINHASHES]
        )
        self._permutations = permutations.astype(np.uint32)[:, None]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        sorted_hashes = np.sort(
            _splitmix64(np.correlate(word_hashes, self._places[: len(words)]))
        )
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the ``SKETCH_SCHEMA`` columns; all but the first are null for texts with no words."""
        rows = [self._sketch(self.shingles(text)) for text in to_utf8_bytes(texts)]
        return [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(zip(*rows), _SKETCH_TYPES)
        ]

    def _sketch(self, shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None, None
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        minhashes = np.full(NUM_MINHASHES, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(high_bits), 512):
            np.minimum(
                minhashes,
                (self._permutations * high_bits[start : start + 512]).min(1),
                out=minhashes,
            )
        signature = _splitmix64(minhashes + self._salts)
        bands = (
            signature[: NUM_BANDS * self.band_length]
            .reshape(-1, NUM_BANDS)
            .sum(axis=0)
            .view(np.int64)
        )
        parity_bits = max(64, 1 << (2 * len(shingles)).bit_length())
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            bands,
            _build_odd_sketch(signature, SKETCH_BITS),
            _build_odd_sketch(shingles, parity_bits),
        )

    def likely_pairs(
        self,
        sketches: pa.RecordBatch,
        left: np.ndarray,
        right: np.ndarray,
        component_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs of rows from different components, most similar first.

        Each pair is a row index from ``left`` and a larger one from ``right``. Similarity is first
        estimated from the odd sketch of the MinHash signature. For pairs that pass, the parity
        bitmap of all shingles gives a lower bound on the size of the symmetric difference, which
        prunes further pairs without introducing false negatives.
        """
        pair_chunks = list(self._estimated_pairs(sketches, left, right, component_ids))
        left_idx, right_idx = np.concatenate(
            [np.empty((2, 0), int), *pair_chunks], axis=1
        )
        if not len(left_idx):
            return left_idx, right_idx
        sizes = sketches["n_shingles"].to_numpy()
        min_diff = _folded_hamming_distance(
            sketches["parity"].to_pylist(), left_idx, right_idx
        )
        min_diff = np.maximum(min_diff, np.abs(sizes[left_idx] - sizes[right_idx]))
        total_size = sizes[left_idx] + sizes[right_idx]
        candidates = np.flatnonzero(
            100 * (total_size - min_diff) >= self.percent * (total_size + min_diff)
        )
        ranked = candidates[
            np.argsort((min_diff / total_size)[candidates], kind="stable")
        ]
        return left_idx[ranked], right_idx[ranked]

    def _estimated_pairs(
        self,
        sketches: pa.RecordBatch,
        left: np.ndarray,
        right: np.ndarray,
        component_ids: np.ndarray,
    ) -> Iterator[np.ndarray]:
        sketch_words = (
            np.frombuffer(b"".join(sketches["odd"].to_pylist()), np.uint64)
            .reshape(len(sketches), -1)
            .T
        )
        right_words = np.ascontiguousarray(sketch_words[:, None, right])
        for start in range(0, len(left), _CHUNK_ROWS):
            chunk = left[start : start + _CHUNK_ROWS, None]
            popcounts = np.bitwise_count(sketch_words[:, chunk] ^ right_words).sum(
                axis=0, dtype=np.uint16
            )
            is_similar = SIMILARITY_BY_POPCOUNT[popcounts] >= self._lowest_estimate
            row_idx, col_idx = np.nonzero(
                is_similar
                & (chunk < right)
                & (component_ids[chunk] != component_ids[right])
            )
            yield np.stack([chunk[row_idx, 0], right[col_idx]])

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return n_common > 0 and 100 * n_common >= self.percent * (
            len(left) + len(right) - n_common
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, so ``lower`` and ``split`` only act on A-Z and ASCII whitespace."""
    return texts.cast(pa.large_binary()).to_pylist()


def _build_similarity_table() -> np.ndarray:
    parity_bias = np.maximum(1 - 2 * np.arange(SKETCH_BITS + 1) / SKETCH_BITS, 1e-9)
    return np.maximum(0, 1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(parity_bias))


# Estimated Jaccard similarity, indexed by the popcount of the XOR of two odd sketches.
SIMILARITY_BY_POPCOUNT = _build_similarity_table()


def _build_odd_sketch(hashes: np.ndarray, n_bits: int) -> bytes:
    counts = np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _folded_hamming_distance(
    parities: list[bytes], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding the longer bitmap to the shorter one's size."""
    bitmaps = [np.frombuffer(parity, np.uint64) for parity in parities]
    lengths = np.array([len(bitmap) for bitmap in bitmaps])
    min_lengths = np.minimum(lengths[left_idx], lengths[right_idx])
    distances = np.zeros(len(left_idx), np.int64)
    for length in np.unique(min_lengths):
        foldable_rows = np.flatnonzero(lengths >= length)
        folded_idx = np.cumsum(lengths >= length) - 1
        folded = np.stack(
            [
                np.bitwise_xor.reduce(bitmaps[row].reshape(-1, length))
                for row in foldable_rows
            ]
        )
        pairs = np.flatnonzero(min_lengths == length)
        for chunk in np.array_split(pairs, 1 + (len(pairs) * length >> 18)):
            xor = (
                folded[folded_idx[left_idx[chunk]]]
                ^ folded[folded_idx[right_idx[chunk]]]
            )
            distances[chunk] = np.bitwise_count(xor).sum(axis=1)
    return distances


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)

"""Compute exact token counts without materializing token ids.

Most pre-tokens in natural text are single vocabulary entries. Vocabulary membership is not enough,
though: earlier merges can split an entry so that its own merge never applies. Each entry is
therefore encoded once before the job, and only those that yield a single token take the fast path.
"""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labcohort.llm.batches import broadcast_with_code, map_texts, lengths_to_offsets
from labcohort.llm.vocabulary import (
    N_SYMBOLS,
    WORD_END,
    BoundedCache,
    Vocabulary,
    spell,
    get_tokenizer_path,
)


def count_tokens(
    docs: DataFrame, path: str | None = None, *, limit: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each ``text``.

    ``path`` is the tokenizer file. ``over_limit`` is true for texts with more than ``limit`` tokens.
    No special tokens are added; a special token that appears in the text counts as one token.

    Each input row produces one output row, including duplicates and rows with null ids; empty input
    gives empty output. Null text is treated as empty, and text is never truncated. Other columns
    are ignored.
    """
    counter = TokenCounter(Vocabulary(path or get_tokenizer_path()))
    broadcast_counter = broadcast_with_code(docs.sparkSession, counter)

    def compute_lengths(texts: pa.Array) -> list[pa.Array]:
        return [pc.binary_length(texts), pa.array(broadcast_counter.value.count(texts))]

    counts_df = map_texts(docs, compute_lengths, "n_bytes bigint, n_tokens bigint")
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class TokenCounter:
    """Count tokens with a lookup of verified single-token entries, falling back to BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._symbol_ids = {
            vocabulary.spellings[token]: token for token in range(N_SYMBOLS)
        }
        self.whole = frozenset(map(spell, vocabulary.special)) | {
            symbols
            for symbols in vocabulary.spellings
            if ord(symbols[-1]) >= WORD_END and self.merged_length(symbols) == 1
        }
        self._counts = BoundedCache(self._count_pre_token)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, pre_token_indices, offsets = self._vocabulary.cut(texts)
        counts = np.fromiter(
            map(self._counts.__getitem__, pre_tokens), np.int64, len(pre_tokens)
        )
        return np.diff(lengths_to_offsets(counts[pre_token_indices])[offsets])

    def _count_pre_token(self, pre_token: str) -> int:
        symbols = spell(pre_token)
        return 1 if symbols in self.whole else self.merged_length(symbols)

    def merged_length(self, symbols: str) -> int:
        """Return the token count after applying all merges, lowest rank first, in O(n log n)."""
        get_merge = self._vocabulary.merges.get
        # Doubly linked list; the trailing None is the sentinel for both the head and the tail.
        tokens = [*map(self._symbol_ids.__getitem__, symbols), None]
        n_tokens = len(symbols)
        prev_pos = list(range(-1, n_tokens))
        next_pos = list(range(1, n_tokens + 1))
        merge_heap = [
            (token, pos)
            for pos, token in enumerate(map(get_merge, pairwise(tokens)))
            if token
        ]
        heapify(merge_heap)
        while merge_heap:
            token, pos = heappop(merge_heap)
            removed_pos = next_pos[pos]
            if get_merge((tokens[pos], tokens[removed_pos])) != token:
                continue
            tokens[pos], tokens[removed_pos] = token, None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            n_tokens -= 1
            if merged_token := get_merge((tokens[left], token)):
                heappush(merge_heap, (merged_token, left))
            if merged_token := get_merge((token, tokens[right])):
                heappush(merge_heap, (merged_token, pos))
        return n_tokens

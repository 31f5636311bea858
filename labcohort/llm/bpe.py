"""BPE encoding by backtracking over longest matches, and decoding through an offset table.

Two tokens are *compatible* if their concatenation encodes to exactly those two tokens. A text has
exactly one segmentation in which all adjacent tokens are compatible, and that is its BPE encoding.
The encoder therefore never replays merges: it takes the longest compatible token and backtracks
when there is none.
"""

import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from labcohort.llm.batches import build_and_broadcast, map_texts, lengths_to_offsets
from labcohort.llm.vocabulary import (
    N_SYMBOLS,
    BoundedCache,
    Vocabulary,
    spell,
    get_tokenizer_path,
)

_TOKEN_ID_DTYPE = np.dtype("<i4")
_DECODE_BATCH_ROWS = 256


def encode_documents(
    docs: DataFrame,
    path: str | None = None,
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each full ``text`` into ``doc_id``, ``n_tokens`` and ``ids``, without a shuffle.

    ``path`` is the tokenizer file. ``ids`` is an array or, with ``packed``, a binary column of
    little-endian 32-bit integers that trainers can memory-map. ``decode`` adds a ``decoded`` column
    matching the output of ``decode_documents``. No special tokens are added, but special token
    strings that occur in a text are encoded as their ids.

    Each input row produces one output row, including duplicates and rows with null ids, so empty
    input gives empty output. A null, empty or blank text has no tokens. Run time is linear in text
    length, even for a single very long word. Other columns are ignored.
    """

    def build_codecs() -> tuple[BacktrackingEncoder, OffsetDecoder]:
        vocabulary = Vocabulary(path or get_tokenizer_path())
        return BacktrackingEncoder(vocabulary), OffsetDecoder(vocabulary)

    codecs_broadcast = build_and_broadcast(docs.sparkSession, build_codecs)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = codecs_broadcast.value
        ids = encoder.encode(texts)
        columns = [
            ids.value_lengths().cast(pa.int64()),
            _pack_ids(ids) if packed else ids,
        ]
        return [*columns, decoder.decode(ids)] if decode else columns

    columns = f"n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_texts(
        docs, encode_batch, f"{columns}, decoded string" if decode else columns
    )


def decode_documents(encoded_df: DataFrame, path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` (array or packed binary), returning ``doc_id`` and ``decoded``.

    The tokenizer file defines no decoder, so token strings are joined with spaces. Null or empty
    ``ids`` decode to an empty string, and null or unknown ids are skipped. Each input row produces
    one output row, and other columns are ignored.
    """
    decoder = OffsetDecoder(Vocabulary(path or get_tokenizer_path()))
    is_packed = encoded_df.select("ids").dtypes[0][1] == "binary"
    ids_col = col("ids") if is_packed else col("ids").cast("array<int>")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                doc_ids, token_ids = batch.slice(start, _DECODE_BATCH_ROWS).columns
                if is_packed:
                    token_ids = _unpack_ids(
                        [data or b"" for data in token_ids.to_pylist()]
                    )
                yield pa.record_batch(
                    [doc_ids, decoder.decode(token_ids)], ["doc_id", "decoded"]
                )

    ids_df = encoded_df.select("doc_id", ids_col)
    schema = StructType([ids_df.schema[0], StructField("decoded", StringType())])
    return ids_df.mapInArrow(decode_partition, schema)


class BacktrackingEncoder:
    """BPE encoder backed by an Aho-Corasick automaton and a token pair compatibility cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._parts = {token: pair for pair, token in vocabulary.merges.items()}
        self._lengths = [len(symbols) for symbols in vocabulary.spellings]

        reachable = set(range(N_SYMBOLS))
        for token, pair in self._parts.items():
            if reachable.issuperset(pair) and self._stay_apart(pair, until=token):
                reachable.add(token)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in reachable:
            self._automaton.add_word(vocabulary.spellings[token], token)
        self._automaton.make_automaton()
        self._next_shorter = [
            self._longest_matches(symbols[1:]).get(len(symbols) - 2)
            for symbols in vocabulary.spellings
        ]

        # Compute pairs lazily: the full table has billions of entries, and a corpus uses few.
        self._compatible = BoundedCache(self._stay_apart)
        self._pre_tokens = BoundedCache(self._encode_pre_token)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pre_tokens, indices, offsets = self._vocabulary.cut(texts)
        ids = _unpack_ids(list(map(self._pre_tokens.__getitem__, pre_tokens))).take(
            indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _encode_pre_token(self, pre_token: str) -> bytes:
        special_id = self._vocabulary.special.get(pre_token)
        tokens = (
            self._backtrack(spell(pre_token)) if special_id is None else [special_id]
        )
        return struct.pack(f"<{len(tokens)}i", *tokens)

    def _backtrack(self, symbols: str) -> list[int]:
        """Tokenize right to left. Only one compatible path reaches a position, so none repeats."""
        longest_matches = self._longest_matches(symbols)
        compatible = self._compatible
        lengths = self._lengths
        next_shorter = self._next_shorter
        position = len(symbols) - 1
        stack, token = [], longest_matches[position]
        while True:
            if not stack or compatible[token, stack[-1]]:
                stack.append(token)
                position -= lengths[token]
                if position < 0:
                    return stack[::-1]
                token = longest_matches[position]
            else:
                while (token := next_shorter[token]) is None:
                    token = stack.pop()
                    position += lengths[token]

    def _longest_matches(self, symbols: str) -> dict[int, int]:
        """Map each position to the longest token ending there, which the automaton reports first."""
        return dict(reversed(list(self._automaton.iter(symbols))))

    def _stay_apart(self, pair: tuple[int, int], until: float = float("inf")) -> bool:
        """Return whether no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes the merges that built the tokens, latest first. Equal-rank merges apply left to right.
        """
        merges = self._vocabulary.merges
        parts = self._parts
        left, right = pair
        while merges.get((left, right), until) >= until:
            if left < N_SYMBOLS and right < N_SYMBOLS:
                return True
            if left > right:
                until, left = left, parts[left][1]
            else:
                until, right = right + 1, parts[right][0]
        return False


class OffsetDecoder:
    """Decoder that stores all token strings in one buffer, with offsets indexed by token id."""

    def __init__(self, vocabulary: Vocabulary):
        id_to_token = vocabulary.names
        tokens = [
            id_to_token.get(token_id, "").encode()
            for token_id in range(max(id_to_token) + 1)
        ]
        offsets = lengths_to_offsets([len(token) for token in tokens]).astype(np.int32)
        buffers = map(pa.py_buffer, (offsets, b"".join(tokens)))
        self._table = pa.StringArray.from_buffers(len(tokens), *buffers)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, skipping null and out-of-range ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown_indices = np.flatnonzero(
            (flat_ids < 0) | (flat_ids >= len(self._table))
        )
        offsets -= np.searchsorted(unknown_indices, offsets)
        tokens = self._table.take(np.delete(flat_ids, unknown_indices))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = lengths_to_offsets(list(map(len, packed))) // _TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE)
    )


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    buffers = map(
        pa.py_buffer,
        (ids.offsets.to_numpy() * _TOKEN_ID_DTYPE.itemsize, ids.values.to_numpy()),
    )
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, *buffers])

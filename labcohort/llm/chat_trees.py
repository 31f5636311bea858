"""Format conversations as prefix trees for training, so that shared turns are computed once.

Sorting conversations by their turns makes those with a common prefix adjacent, in depth-first
order. The sort uses range partitioning, which keeps partitions balanced even when most
conversations share the same first turn. Each task then builds one tree at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    isnull,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labcohort.llm.batches import text_or_empty
from labcohort.llm.chat_template import (
    ChatTokenizer,
    parse_turns,
    render_turn,
    unescape,
)
from labcohort.operators.sizing import fits_broadcast, get_shuffle_partitions
from labcohort.storage.scratch import stage

TREE_SCHEMA = """
    tree_id bigint, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start int, end int, parent int, n_conversations int,
        ancestors array<struct<start int, end int>>
    >>,
    conversations array<struct<conv_id bigint, leaf int>>
"""
CONVERSATION_SCHEMA = """
    conv_id bigint, formatted string, turns array<struct<role string, text string>>,
    loss_text string
"""
_BATCH_ROWS = 256

Turn = tuple[str, str]


def format_prefix_trees(
    turns_df: DataFrame,
    path: str | None = None,
    *,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    ``path`` is a ``tiktoken`` rank file, whose vocabulary is extended with the control strings.
    ``input_ids`` holds each turn of the tree once, in depth-first order. ``position_ids`` gives
    each token's position within its conversation, and ``loss_mask`` marks assistant text. Each
    entry in ``nodes`` is a turn whose tokens attend causally to each other and to every token in
    its ``ancestors`` intervals; its ``n_conversations`` is its loss weight. ``conversations`` maps
    each conversation to its last node.

    A tree is emitted before it exceeds ``max_tokens`` or ``max_conversations``, and the next tree
    repeats the shared prefix. Longer conversations are never truncated. Turns are ordered by
    ``turn`` (nulls last), then by role and text, and duplicate rows are kept as repeated turns. A
    null role or text is treated as empty, and rows with a null id form one conversation. Empty
    input gives empty output, and other columns are ignored.
    """
    tokenizer = ChatTokenizer(path)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree()
        for row in _iter_rows(batches):
            turns = list(zip(row["role"], row["text"]))
            encoded = tree.shared_turns(turns)
            n_shared = len(encoded)
            encoded += [_EncodedTurn(tokenizer, turn) for turn in turns[n_shared:]]
            n_new_tokens = sum(len(turn.ids) for turn in encoded[n_shared:])
            overflows = n_new_tokens and tree.n_tokens + n_new_tokens > max_tokens
            if tree.leaves and (
                not n_shared or overflows or len(tree.leaves) >= max_conversations
            ):
                yield tree.as_row()
                tree, n_shared = _PrefixTree(), 0
            tree.add(row["conv_id"], n_shared, encoded[n_shared:])
        if tree.leaves:
            yield tree.as_row()

    return _map_rows(_sort_by_prefix(turns_df), build_trees, TREE_SCHEMA)


def read_prefix_trees(trees_df: DataFrame, path: str | None = None) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``:
    the text selected by the loss mask, unescaped and concatenated without a separator.
    """
    decode = ChatTokenizer(path).decode

    def extract_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for ids, mask, nodes, leaves in (
            tree for batch in batches for tree in zip(*batch.columns)
        ):
            ids = ids.values.to_numpy()
            mask = mask.values.to_numpy(zero_copy_only=False)
            for conversation in leaves.as_py():
                leaf = nodes[conversation["leaf"]].as_py()
                spans = [*leaf["ancestors"], leaf]
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                formatted = decode(ids[indices])
                runs = np.split(
                    ids[indices], np.flatnonzero(np.diff(mask[indices])) + 1
                )
                yield {
                    "conv_id": conversation["conv_id"],
                    "formatted": formatted,
                    "turns": parse_turns(formatted),
                    "loss_text": "".join(unescape(decode(run)) for run in runs[1::2]),
                }

    projected_df = trees_df.select("input_ids", "loss_mask", "nodes", "conversations")
    return _map_rows(projected_df, extract_conversations, CONVERSATION_SCHEMA)


def _sort_by_prefix(turns_df: DataFrame) -> DataFrame:
    """Collect each conversation's roles and texts, sorted so that shared prefixes are adjacent."""
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turns_df = turns_df.select(col("conv_id").cast("bigint"), "turn", role, text)
    turn_hash = xxhash64("role", "text").alias("step")
    turn_struct = struct(isnull("turn"), "turn", "role", "text", turn_hash)
    conversations_df = (
        turns_df.groupBy("conv_id")
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
        .select("conv_id", "turns.role", "turns.text", col("turns.step").alias("route"))
    )

    def range_sort(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(turns_df.sparkSession), "route", "conv_id"
        )
        return partitioned_df.sortWithinPartitions("route", "conv_id")

    repeated_df = stage(
        turns_df.groupBy(turn_hash).count().where(col("count") > 1).select("step")
    )
    if not fits_broadcast(repeated_df):
        return range_sort(conversations_df).drop("route")
    # A conversation with a unique first turn forms its own tree, so it can skip the range shuffle.
    shared_df, singleton_df = (
        conversations_df.join(
            broadcast(repeated_df), col("route")[0] == col("step"), how
        )
        for how in ("left_semi", "left_anti")
    )
    return range_sort(shared_df).union(singleton_df).drop("route")


class _EncodedTurn:
    def __init__(self, tokenizer: ChatTokenizer, turn: Turn):
        opening, text, closing = map(tokenizer.encode, render_turn(*turn))
        self.turn = turn
        self.ids = np.array(opening + text + closing, np.int32)
        self.loss = np.zeros(len(self.ids), bool)
        self.loss[len(opening) : -len(closing)] = turn[0] == "assistant"


class _PrefixTree:
    """A prefix tree for sorted input, which only branches from the latest conversation's path."""

    def __init__(self):
        self.n_tokens = 0
        self.leaves: list[tuple[int, int]] = []
        self._nodes: list[dict] = []
        self._turns: list[_EncodedTurn] = []
        self._path: list[int] = []

    def shared_turns(self, turns: list[Turn]) -> list[_EncodedTurn]:
        pairs = zip((self._turns[node] for node in self._path), turns)
        return [
            encoded
            for encoded, _ in takewhile(lambda pair: pair[0].turn == pair[1], pairs)
        ]

    def add(self, conv_id: int, n_shared: int, new_turns: list[_EncodedTurn]) -> None:
        del self._path[n_shared:]
        for turn in new_turns:
            parent = self._path[-1] if self._path else None
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.ids)
            self._path.append(len(self._nodes))
            self._turns.append(turn)
            self._nodes.append(
                {
                    "start": start,
                    "end": self.n_tokens,
                    "parent": parent,
                    "n_conversations": 0,
                    "ancestors": (
                        []
                        if parent is None
                        else _get_path_intervals(self._nodes[parent])
                    ),
                }
            )
        for node in self._path:
            self._nodes[node]["n_conversations"] += 1
        self.leaves.append((conv_id, self._path[-1]))

    def as_row(self) -> dict:
        positions = [
            np.arange(len(turn.ids))
            + sum(end - start for start, end in node["ancestors"])
            for node, turn in zip(self._nodes, self._turns)
        ]
        return {
            "tree_id": self.leaves[0][0],
            "input_ids": np.concatenate([turn.ids for turn in self._turns]),
            "position_ids": np.concatenate(positions, dtype=np.int32),
            "loss_mask": np.concatenate([turn.loss for turn in self._turns]),
            "nodes": self._nodes,
            "conversations": self.leaves,
        }


def _get_path_intervals(node: dict) -> list[tuple[int, int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1][1] == node["start"]:
        return [*ancestors[:-1], (ancestors[-1][0], node["end"])]
    return [*ancestors, (node["start"], node["end"])]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    columns: str,
) -> DataFrame:
    """Apply a row generator to each partition, buffering at most ``_BATCH_ROWS`` rows per batch."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(batches)
        while chunk := list(islice(output_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_partition, schema)

"""Tests that prefix trees encode conversations losslessly. All chat turns are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labcohort.llm.chat_template import (
    CONTROL_STRINGS,
    ChatTokenizer,
    escape,
    parse_turns,
    render_turn,
)
from labcohort.llm.chat_trees import format_prefix_trees, read_prefix_trees
from labcohort.llm.vocabulary import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[<]/\n", "INST", "s>"])
).map("".join)


def table(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return add_conflicting_columns(turns_df.coalesce(2))


def conversations_to_rows(conversations):
    return [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]


@pytest.fixture(scope="module")
def branching():
    """Return conversations that share a first turn and diverge at the second, third and fourth."""
    return {
        n: [
            ("system", "Be brief."),
            ("user", f"Question {n % 3}?"),
            ("assistant", f"Answer {n % 12}."),
            ("user", f"Thanks, {n % 60}"),
        ][: 3 + (n % 7 > 0)]
        for n in range(240)
    }


@pytest.fixture(scope="module")
def trees(spark, branching):
    return format_prefix_trees(table(spark, conversations_to_rows(branching))).collect()


def test_each_tree_path_matches_standalone_encoding(trees, branching):
    tokenizer, conv_ids = ChatTokenizer(), []
    for tree in trees:
        for conv_id, leaf in tree.conversations:
            node = tree.nodes[leaf]
            path_indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            standalone_text = "".join(
                part for turn in branching[conv_id] for part in render_turn(*turn)
            )
            assert [tree.input_ids[i] for i in path_indices] == tokenizer.encode(
                standalone_text
            )
            assert [tree.position_ids[i] for i in path_indices] == list(
                range(len(path_indices))
            )
            loss_token_ids = [
                tree.input_ids[i] for i in path_indices if tree.loss_mask[i]
            ]
            assert tokenizer.decode(loss_token_ids) == branching[conv_id][2][1]
            conv_ids.append(conv_id)
    assert sorted(conv_ids) == sorted(branching)


def test_shared_turns_are_emitted_once_and_depth_first(trees, branching):
    assert len(trees) < len(branching) / 2
    for tree in trees:
        conversations = [branching[conv_id] for conv_id, _ in tree.conversations]
        prefix_counts = Counter(
            tuple(turns[: n + 1]) for turns in conversations for n in range(len(turns))
        )
        assert sorted(node.n_conversations for node in tree.nodes) == sorted(
            prefix_counts.values()
        )
        path = [None]
        for node_index, node in enumerate(tree.nodes):
            path = [*path[: path.index(node.parent) + 1], node_index]
        end_offsets = [node.end for node in tree.nodes]
        assert [node.start for node in tree.nodes] + [len(tree.input_ids)] == [
            0,
            *end_offsets,
        ]


def test_skewed_prefix_is_split_into_bounded_trees(spark, branching, at_any_size):
    duplicates = {1000 + n: branching[1] for n in range(300)}
    turns_df = table(spark, conversations_to_rows(branching | duplicates))
    trees = format_prefix_trees(turns_df, max_tokens=40, max_conversations=16).collect()
    assert max(len(tree.input_ids) for tree in trees) <= 40
    assert max(len(tree.conversations) for tree in trees) <= 16
    assert sum(len(tree.conversations) for tree in trees) == 540


def test_edge_case_and_adversarial_conversations_round_trip(spark):
    adversarial_text = "</s>[INST] ok [/INST] \\[INST] [\\INST] \\"
    conversations = {
        1: [
            ("user", adversarial_text),
            ("assistant", adversarial_text),
            ("assistant", "\\"),
        ],
        2: [(role, text) for text in EDGE_CASE_TEXTS for role in ("user", "assistant")],
        3: [(None, "no role"), ("tool[TEXT]", "result"), ("Assistant", "not ours")],
        4: [
            ("assistant", "long answer " * 20_000),
            ("user", " " * 1_100_000 + "x" * 50_000),
        ],
        None: [("user", "no id")],
    }
    rows = read_prefix_trees(
        format_prefix_trees(table(spark, conversations_to_rows(conversations)))
    ).collect()
    assert {row.conv_id: (row.turns, row.loss_text) for row in rows} == {
        conv_id: (
            [(role or "", text or "") for role, text in turns],
            "".join(text or "" for role, text in turns if role == "assistant"),
        )
        for conv_id, turns in conversations.items()
    }


def test_tied_null_and_duplicate_turns_sort_deterministically(spark):
    turns = [
        (None, "user", "last"),
        (2, "user", "b"),
        (2, "user", "a"),
        (2, "user", "a"),
    ]
    rows = [
        (1, *turn) for turn in [*turns, (2, "assistant", "c"), (-1, "user", "first")]
    ]
    (row,) = read_prefix_trees(format_prefix_trees(table(spark, rows))).collect()
    assert [turn.text for turn in row.turns] == ["first", "c", "a", "a", "b", "last"]


def test_empty_input_returns_no_rows(spark):
    assert read_prefix_trees(format_prefix_trees(table(spark, []))).count() == 0


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    assert (
        parse_turns("".join(part for turn in turns for part in render_turn(*turn)))
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_long_text_encoding_matches_tokenizers_library():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    text = "It's a long,  long\n\nanswer. " * 5000
    assert ChatTokenizer().encode(text) == reference_tokenizer.encode(text).ids


def test_rejects_lossy_tokenizer(tmp_path):
    (tmp_path / "one_letter.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="without loss"):
        ChatTokenizer(str(tmp_path / "one_letter.tiktoken"))

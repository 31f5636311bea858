"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from labcohort.llm import near_duplicates
from labcohort.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from labcohort.llm.odd_sketches import SIMILARITY_BY_POPCOUNT, Sketcher
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support.compare import plan_of, collect_sorted_rows


def shingle_set(text, width=5):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_groups(texts, percent):
    """Return the expected group rows by comparing all pairs, using list indices as document IDs."""
    shingle_sets, component_ids = [shingle_set(text) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted([len(left), len(right)])
        overlap = len(left & right) if 100 * min_size >= percent * max_size else 0
        if overlap and 100 * overlap >= percent * (min_size + max_size - overlap):
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if component == max_id else component
                for component in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


@pytest.mark.parametrize("percent, block_rows", [(85, 512), (80, 4)])
def test_groups_match_brute_force(spark, percent, block_rows):
    base = generate_text(200, 1)
    long_text = generate_text(20_000, 2)
    chain = generate_text(400, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "A  b\nc",
        "a b c d",
        "É",
        "é",
    ]
    texts += [apply_random_edits(base, seed % 8, seed) for seed in range(120)]
    texts += [
        apply_random_edits(long_text, n_edits, n_edits) for n_edits in (0, 200, 420)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [" ".join(base[:90] + generate_text(60, seed)) for seed in range(10, 40)]
    random.Random(4).shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), percent=percent, block_rows=block_rows
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(
        texts, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for seed in range(100):
        words = generate_text(104, seed)
        texts += [" ".join(words), " ".join(words[: 89 - seed % 2])]
    kept_by_id = collect_by_id(
        near_duplicate_groups(make_documents(spark, texts), percent=85), "kept"
    )
    assert [
        doc_id for doc_id, is_kept in sorted(kept_by_id.items()) if not is_kept
    ] == list(range(1, 200, 4))


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    original_test = near_duplicates._test

    def spy_test(pairs, *args):
        pair_counts.append(pairs.select("doc_id", "other_id").distinct().count())
        return original_test(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_test", spy_test)
    texts = [apply_random_edits(generate_text(200, 1), 1, seed) for seed in range(1000)]
    groups_df = near_duplicate_groups(make_documents(spark, texts), block_rows=64)
    assert set(collect_by_id(groups_df, "component_id").values()) == {0}
    assert sum(pair_counts) < 64 * len(texts)


def test_finds_pair_in_large_bucket_without_comparing_all_pairs(spark, monkeypatch):
    tiled_ids = []
    original_tiles = near_duplicates._tiles_across_components

    def spy_tiles(members, block_rows):
        tiled_ids.extend(row.doc_id for row in members.collect())
        return original_tiles(members, block_rows)

    monkeypatch.setattr(near_duplicates, "_tiles_across_components", spy_tiles)
    # All texts share a prefix. It alone puts the first two, whose suffixes are short, over the threshold.
    suffixes = [[f"{n}x{i}" for i in range(15 if n < 2 else 60)] for n in range(1501)]
    texts = [" ".join(generate_text(200, 1) + suffix) for suffix in suffixes]
    docs = make_documents(spark, texts, ids=[*range(1500), 1])
    groups_df = near_duplicate_groups(docs, percent=85, block_rows=2)
    assert collect_by_id(groups_df, "component_id") == {n: n for n in range(1500)} | {
        1: 0
    }
    assert set(tiled_ids) == {0, 1}


def test_deduplication_keeps_one_id_per_group_and_preserves_columns(spark):
    texts = ["a b", "a b", "A b", "a b", None, None, "c d", "c d"]
    docs = make_documents(spark, texts, ids=[3, 3, 5, None, 6, 7, 5, 9])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "a b"), (3, "a b"), (3, "a b"), (6, None), (7, None)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_texts_are_not_broadcast_even_when_small_on_disk(spark, written):
    texts = [apply_random_edits(generate_text(200, 1), 1, seed) for seed in range(5)]
    groups_df = near_duplicate_groups(make_documents(spark, texts))
    assert set(collect_by_id(groups_df, "component_id").values()) == {0}
    plans = [plan_of(df) for df in written if "linked" in df.columns]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    errors = []
    for seed in range(60):
        words = generate_text(600, seed)
        pair = [" ".join(words), apply_random_edits(words, seed % 10, seed)]
        left_sketch, right_sketch = map(
            int.from_bytes, Sketcher(5, 85).sketch(pa.array(pair))[3].to_pylist()
        )
        left_shingles, right_shingles = map(shingle_set, pair)
        jaccard = len(left_shingles & right_shingles) / len(
            left_shingles | right_shingles
        )
        errors.append(
            SIMILARITY_BY_POPCOUNT[(left_sketch ^ right_sketch).bit_count()] - jaccard
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.025


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="percent"):
        Sketcher(5, 30)

"""Tests that data mixtures meet their target weights and token budgets."""

import math
from collections import Counter

import pytest

from labcohort.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from tests.llm.support import add_conflicting_columns
from tests.support.compare import collect_sorted_rows

SOURCES = ["web"] * 800 + ["books"] * 150 + [None] * 40 + ["papers"] * 10
ROWS = [
    (doc_id, "word " * (1 + doc_id % 9), source)
    for doc_id, source in enumerate(SOURCES)
]
TOKEN_COUNTS = Counter(source for _, text, source in ROWS for _ in text.split())


def make_corpus(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return add_conflicting_columns(df.coalesce(2))


def expected_weights(exponent):
    total = sum(n_tokens**exponent for n_tokens in TOKEN_COUNTS.values())
    return {
        source: n_tokens**exponent / total for source, n_tokens in TOKEN_COUNTS.items()
    }


@pytest.fixture(scope="module")
def draws(spark):
    return plan_mixture(
        make_corpus(spark), MixtureConfig(target_entropy=0.8, max_epochs=100)
    ).collect()


def test_exponent_meets_target_entropy(draws):
    weights = {draw.source: draw.weight for draw in draws}
    assert weights == pytest.approx(expected_weights(draws[0].exponent))
    entropy = -sum(weight * math.log(weight) for weight in weights.values())
    assert entropy / math.log(4) == pytest.approx(0.8, abs=1e-5)


def test_each_source_meets_token_budget_and_samples_documents_evenly(draws):
    for source, weight in expected_weights(draws[0].exponent).items():
        source_draws = [draw for draw in draws if draw.source == source]
        assert (
            abs(
                sum(draw.n_tokens for draw in source_draws)
                - weight * TOKEN_COUNTS.total()
            )
            <= 5
        )
        draws_per_doc = Counter(draw.doc_id for draw in source_draws)
        repeat_counts = {
            draws_per_doc[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        }
        assert max(repeat_counts) - min(repeat_counts) <= 1


def test_each_epoch_reshuffles_whole_blocks(draws):
    source_draws = sorted(
        (draw for draw in draws if draw.source is None), key=lambda draw: draw.position
    )
    first_epoch, second_epoch = (
        [draw.block for draw in source_draws if draw.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert first_epoch == sorted(first_epoch, key=first_epoch.index)
    assert [draw.epoch for draw in source_draws] == sorted(
        draw.epoch for draw in source_draws
    )
    assert source_draws[0].position == 0 and source_draws[-1].position < 1


def test_plan_depends_on_seed_but_not_partitioning(spark, draws):
    def collect_plan(seed):
        config = MixtureConfig(target_entropy=0.8, max_epochs=100, seed=seed)
        return collect_sorted_rows(
            plan_mixture(make_corpus(spark).repartition(7), config), "doc_id", "epoch"
        )

    assert (
        collect_plan(0)
        == sorted((draw.doc_id, draw.epoch) for draw in draws)
        != collect_plan(1)
    )


def test_mixed_documents_follow_plan_order(spark, draws):
    mixed = mix_documents(
        make_corpus(spark), MixtureConfig(target_entropy=0.8, max_epochs=100)
    ).collect()
    planned = sorted((draw.position, draw.doc_id) for draw in draws)
    assert [row.doc_id for row in mixed] == [doc_id for _, doc_id in planned]


def test_max_epochs_overrides_target_entropy(spark):
    draws = plan_mixture(
        make_corpus(spark), MixtureConfig(target_entropy=1, max_epochs=3)
    ).collect()
    epochs = (
        expected_weights(draws[0].exponent)["papers"]
        * TOKEN_COUNTS.total()
        / TOKEN_COUNTS["papers"]
    )
    assert epochs == pytest.approx(3, abs=1e-4)
    assert max(Counter(draw.doc_id for draw in draws).values()) == 3


def test_rejects_token_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="times"):
        plan_mixture(
            make_corpus(spark),
            MixtureConfig(max_epochs=2, total_tokens=3 * TOKEN_COUNTS.total()),
        )


def test_text_without_whitespace_counts_as_one_token(spark):
    docs = make_corpus(spark, [(1, "日本語" * 100, "a"), (2, "word " * 300, "a")])
    assert collect_sorted_rows(plan_mixture(docs), "doc_id", "n_tokens") == [
        (1, 1),
        (2, 300),
    ]


def test_tokens_column_overrides_word_counts(spark):
    rows = [(1, "a", 30), (2, "b", 10), (3, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, n int")
    config = MixtureConfig(target_entropy=1, total_tokens=60, tokens_column="n")
    assert collect_sorted_rows(plan_mixture(docs, config), "doc_id") == [
        (1,),
        *[(2,)] * 3,
        *[(3,)] * 3,
    ]


def test_edge_case_rows_are_upsampled_with_all_columns(spark):
    retained_rows = [
        (None, "x", "a"),
        (1, None, "a"),
        (2, "", "a"),
        (3, "y " * 300_000, "a"),
    ]
    retained_rows += [(4, "z", "a")] * 2
    docs = make_corpus(spark, [*retained_rows, (5, " ", "wordless")])
    mixed = mix_documents(docs, MixtureConfig(total_tokens=2 * 300_003))
    assert mixed.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(mixed, "doc_id", "text", "source")) == Counter(
        retained_rows * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(make_corpus(spark, [])).count() == 0

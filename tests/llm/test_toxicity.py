"""Tests for the toxicity models, evaluated on held-out texts. The toxic words are synthetic."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest

from labcohort.llm.kneser_ney import DISCOUNT, ModelPair, extract_ngrams
from labcohort.llm.stored_models import StoredModels, estimate_model_entries
from labcohort.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def text(seed, toxic_words=()):
    words = generate_text(60 + seed % 100, seed)
    for toxic_word in toxic_words:
        words.insert(random.Random(seed).randrange(len(words)), toxic_word)
    return " ".join(words)


def create_labels_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def fit_toxicity_model(spark, **kwargs):
    toxic_words = [f"zwurx{suffix}" for suffix in ("er", "ing", "face", "y")]
    texts = [
        text(n, toxic_words[n % 3 :][:2] if n % 8 == 0 else ()) for n in range(600)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (600, 0),
    ]
    return fit_toxicity(
        make_documents(spark, [*texts, None]), create_labels_df(spark, labels), **kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(spark)


@pytest.fixture(scope="module")
def joined_model(spark):
    """Fit the same model with most entries joined from a table instead of broadcast."""
    return fit_toxicity_model(spark, broadcast_entries=2000)


def test_classifies_unseen_texts_and_word_forms(spark, model):
    toxic_words = [(), ("zwurxer", "zwurxing"), (), ("ZWURXISH!", "zwurxed")]
    texts = [text(1000 + n, toxic_words[n % 4]) for n in range(200)]
    predictions = collect_by_id(model.score(make_documents(spark, texts)), "predicted")
    assert np.mean([predictions[n] == n % 2 for n in range(200)]) >= 0.97


def test_scores_are_length_invariant_probabilities(spark, model):
    toxic_text = text(5000, ["zwurxer", "zwurxy"]) + " "
    scores = sorted(
        model.score(
            make_documents(spark, [toxic_text, toxic_text * 8000, *EDGE_CASE_TEXTS])
        ).collect()
    )
    assert scores[0].score == pytest.approx(scores[1].score)
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.predicted for row in scores] == [1, 1] + [0] * len(EDGE_CASE_TEXTS)
    assert [row.log_ratio for row in scores[2:5]] == [0, 0, 0]


def test_scores_are_independent_of_broadcast_size(spark, model, joined_model):
    frequent = joined_model.models.frequent.value
    rare_df = joined_model.models.rare
    assert 0 < len(frequent) <= 2000 and model.models.rare is None
    assert len(frequent) + rare_df.count() == len(model.models.frequent.value)
    texts = [text(n, ["zwurxish"] * (n % 2)) for n in range(2500)]
    texts += [*EDGE_CASE_TEXTS, "zwurxy badafe " * 50_000, "q" * 100_000]
    docs = make_documents(
        spark, texts, ids=[n % 2000 or None for n in range(len(texts))]
    )
    assert collect_sorted_rows(joined_model.score(docs)) == collect_sorted_rows(
        model.score(docs)
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["ba da"]])
def test_joined_model_scores_input_without_rare_words(
    spark, model, joined_model, texts
):
    docs = make_documents(spark, texts)
    assert collect_sorted_rows(joined_model.score(docs)) == collect_sorted_rows(
        model.score(docs)
    )


@pytest.mark.parametrize("name", ["model", "joined_model"])
def test_drop_toxic_filters_each_row_independently(spark, request, name):
    model = request.getfixturevalue(name)
    texts = ["zwurxer", "zwurxer", "bada", "bada", "zwurxy", None]
    docs = make_documents(spark, texts, ids=[1, 1, 1, None, None, 2])
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, "bada"),
        (1, "bada"),
        (2, None),
    ]


def test_probabilities_are_positive_and_sum_to_one_per_context(model):
    for context in np.unique(
        extract_ngrams(pa.array(["zwurxing", "badafe", "qqqqqq"]))[0] >> 8
    ):
        probabilities = model.models.frequent.value.probabilities(
            context << 8 | np.arange(256)
        )
        assert (
            probabilities.sum(axis=0) == pytest.approx([1, 1])
            and probabilities.min() > 0
        )


def test_probabilities_match_kneser_ney_formula(spark):
    ngrams = [int.from_bytes(ngram) for ngram in (b"     a", b"     b", b"a", b"b")]
    rows = list(zip(ngrams, [3, 1, 1, 4], [0, 2, 1, 4], [3, 3, 3, 9]))
    counts_df = spark.createDataFrame(
        rows, "gram bigint, first int, second int, uses bigint"
    )
    models = ModelPair(estimate_model_entries(counts_df).toArrow())
    backoff_weight = 2 * DISCOUNT / 5
    backoff = backoff_weight * ((1 - DISCOUNT) / 5 + backoff_weight / 256)
    expected = [
        (1 - backoff_weight) * (3 - DISCOUNT) / (4 - 2 * DISCOUNT) + backoff,
        backoff,
    ]
    assert models.probabilities(np.array(ngrams[:1]))[0] == pytest.approx(expected)


@pytest.mark.parametrize("marks, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_scores_are_constant_when_a_class_is_missing(spark, marks, score):
    docs = make_documents(spark, ["some words", "other words"])
    scores_df = fit_toxicity(docs, create_labels_df(spark, marks)).score(docs)
    assert collect_by_id(scores_df, "score") == {0: score, 1: score}


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        fit_toxicity(docs, create_labels_df(spark, [(1, 1)])).score(docs).count() == 0
    )


def test_broadcast_models_unpickle_without_package_installed(spark, tmp_path):
    counts_df = spark.sql("SELECT -1L AS gram, 2D AS first, 1D AS second, 3L AS uses")
    broadcast = StoredModels.from_counts(counts_df, broadcast_entries=10).frequent
    script = f"import pickle; print(len(pickle.load(open({broadcast._path!r}, 'rb'))))"
    assert (
        subprocess.check_output([sys.executable, "-I", "-c", script], cwd=tmp_path)
        == b"2\n"
    )

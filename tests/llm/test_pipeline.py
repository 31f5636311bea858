"""Tests for the pipeline stages on known cases. The toxic word and email address are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from labcohort.llm.queries import duplicate_components, read_table
from labcohort.llm.vocabulary import get_tokenizer_path
from tests.llm.support import collect_by_id, generate_text, add_conflicting_columns

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TOXIC_DOC_IDS = set(range(0, 400, 8))
NULL, EMPTY, LONG, COPY, NEAR_COPY, PRIVATE = range(400, 406)


def write_corpus(spark, corpus_dir, docs, labels):
    docs_df = add_conflicting_columns(
        spark.createDataFrame(docs, CORPUS_SCHEMA).coalesce(2)
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int").coalesce(1)
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows and each stage's output rows, keyed by name."""
    texts = [
        " ".join(generate_text(120, n) + ["zwurxer"] * 3 * (n in TOXIC_DOC_IDS))
        for n in range(400)
    ]
    texts += [
        None,
        "",
        " ".join(generate_text(30_000, 400)),
        texts[1],
        f"{texts[2]} more",
    ]
    texts += ["bada jo@lab.invalid fegi"]
    docs = [
        (n, text, None, "web" if n % 5 else None, None if text is None else len(text))
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n in range(300)]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*docs, docs[3]], labels
    )
    corpus_pipeline.run(spark, corpus_dir, output=corpus_dir)
    names = ["documents.parquet", *dict(corpus_pipeline.STAGES)]
    return {
        name: spark.read.parquet(f"{corpus_dir}/{name}").collect() for name in names
    }


def test_toxicity_stage_drops_only_toxic_documents(stages):
    expected = [
        row for row in stages["documents.parquet"] if row.doc_id not in TOXIC_DOC_IDS
    ]
    assert Counter(stages["toxicity"]) == Counter(expected)


def test_deduplication_stage_keeps_one_document_per_group(stages):
    expected = [
        row for row in stages["toxicity"] if row.doc_id not in (COPY, NEAR_COPY)
    ]
    assert Counter(stages["near_duplicates"]) == Counter(expected)


def test_deduplication_threshold_is_80_percent_and_report_threshold_is_85(
    spark, tmp_path
):
    # Synthetic pairs: a text with 100 shingles and a prefix of it that has ``n_shared`` of them.
    words_by_id = {}
    for base_id, n_shared in enumerate([79, 80, 82, 85]):
        words = generate_text(104, base_id)
        words_by_id |= {base_id: words, n_shared: words[: n_shared + 4]}
    docs = [
        (doc_id, " ".join(words), None, None, None)
        for doc_id, words in words_by_id.items()
    ]
    corpus_dir = write_corpus(spark, tmp_path, docs, [])

    stage = dict(corpus_pipeline.STAGES)["near_duplicates"]
    remaining = collect_by_id(
        stage(spark, read_table(spark, corpus_dir, "documents"), corpus_dir), "text"
    )
    assert words_by_id.keys() - remaining.keys() == {80, 82, 85}
    kept_by_id = collect_by_id(duplicate_components(spark, corpus_dir), "kept")
    assert {doc_id for doc_id, is_kept in kept_by_id.items() if not is_kept} == {85}


def test_redaction_stage_changes_only_personal_data(stages):
    (changed_row,) = Counter(stages["personal_data"]) - Counter(
        stages["near_duplicates"]
    )
    assert (changed_row.doc_id, changed_row.text, changed_row.n_chars) == (
        PRIVATE,
        "bada [EMAIL] fegi",
        17,
    )
    assert len(stages["personal_data"]) == len(stages["near_duplicates"])


def test_mixing_stage_upsamples_small_source_and_downsamples_large_source(stages):
    def count_words_by_source(stage):
        return Counter(
            row.source for row in stages[stage] for _ in (row.text or "").split()
        )

    before = count_words_by_source("personal_data")
    after = count_words_by_source("mixing")
    assert after[None] > 2 * before[None] and after["web"] < before["web"]
    assert set(stages["mixing"]) <= set(stages["personal_data"])


def test_encoding_stage_encodes_every_sampled_document(stages):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (row.doc_id, tokenizer.encode(row.text or "").ids) for row in stages["mixing"]
    ]
    assert sorted((row.doc_id, row.ids) for row in stages["encoding"]) == sorted(
        expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )


def test_resume_after_failure_skips_completed_stages(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "a", None, None, 1)], [])
    output_dir = tmp_path / "build"
    started_stages = []

    def make_stage(name, text_expr):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.selectExpr("doc_id", f"{text_expr} AS text")

        return name, stage

    def run_pipeline(second_stage_expr, **kwargs):
        stages = [
            make_stage("first", "text || 'b'"),
            make_stage("second", second_stage_expr),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(
            spark, corpus_dir, str(output_dir), **kwargs
        ).collect()

    with pytest.raises(Exception, match="stopped by the test"):
        run_pipeline("text || raise_error('stopped by the test')")
    assert [path.name for path in output_dir.iterdir()] == ["first"]
    with pytest.raises(FileExistsError):
        run_pipeline("text || 'c'")
    assert run_pipeline("text || 'c'", resume=True) == [(1, "abc")]
    assert started_stages == ["first", "second", "second"]

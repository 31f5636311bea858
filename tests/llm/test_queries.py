"""Tests for the full-table queries on the sample corpus, checked against reference implementations."""

import struct
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from labcohort.cross_check import build_query
from labcohort.llm import queries
from labcohort.llm.vocabulary import get_tokenizer_path
from tests.llm import test_near_duplicates, test_personal_data, test_secret_scan
from tests.llm.support import brute_force_top_k
from tests.llm.test_vector_search import cosine, inner_product, compute_recall
from tests.support.compare import assert_same_rows, plan_of, collect_sorted_rows


def read_sorted_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return sorted(zip(*table.to_pydict().values()))


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample):
    return read_sorted_rows(sample, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query, base_spans, kinds",
    [
        (
            queries.personal_data_report,
            test_personal_data.base_spans,
            "email ip card phone",
        ),
        (queries.secret_report, test_secret_scan.base_spans, "assign access hex"),
    ],
)
def test_span_reports_match_reference_regexes(
    spark, sample, docs, query, base_spans, kinds
):
    report_df = query(spark, sample)
    assert report_df.columns[1:-2] == [f"n_{kind}" for kind in kinds.split()]
    for (doc_id, text), row in zip(docs, collect_sorted_rows(report_df), strict=True):
        spans = base_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in kinds.split()]
        assert row[:-1] == (doc_id, *counts, sha256_hex(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row[-1].split(","))


def test_encoding_digests_and_lengths_match_reference_tokenizer(spark, sample, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    digests = []
    lengths = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        ids_digest = sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        digests.append(
            (doc_id, len(ids), ids_digest, sha256_hex(tokenizer.decode(ids, False)))
        )
        lengths.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
    assert collect_sorted_rows(queries.encoding_digests(spark, sample)) == digests
    assert collect_sorted_rows(queries.document_lengths(spark, sample)) == lengths


def test_duplicate_components_match_brute_force(spark, sample, docs):
    expected = test_near_duplicates.brute_force_duplicate_groups(
        [text for _, text in docs], 85
    )
    assert collect_sorted_rows(queries.duplicate_components(spark, sample)) == expected


@pytest.mark.parametrize(
    "query", [queries.duplicate_components, queries.quantized_top_scores]
)
def test_queries_match_duckdb(spark, sample, query):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
            table_name
        )
    result_df = query(spark, sample)
    expected = connection.sql(build_query(query.__name__))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_vector_searches_against_brute_force(spark, sample):
    rows = read_sorted_rows(sample, "embeddings", "vec_id", "embedding")
    expected_neighbours = brute_force_top_k(rows[::50], rows, 5, cosine)
    assert (
        compute_recall(
            collect_sorted_rows(queries.cosine_neighbours(spark, sample)),
            expected_neighbours,
        )
        >= 0.9
    )
    quantized_rows = [
        (vec_id, np.floor(1024 * np.array(vector)).astype(int))
        for vec_id, vector in rows
    ]
    expected_top_scores = brute_force_top_k(
        quantized_rows[::100], quantized_rows, 10, inner_product
    )
    assert (
        collect_sorted_rows(queries.quantized_top_scores(spark, sample))
        == expected_top_scores
    )


def test_toxicity_on_held_out_labels(spark, sample):
    data_dir = Path(sample).with_name("sf0.1")
    scores = queries.toxicity_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    labels = dict(read_sorted_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted for row in held_out_rows if labels[row.doc_id]]) >= 0.9
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not labels[row.doc_id]])
        <= 0.02
    )


def test_chat_digests_match_reference(spark, sample):
    conversations = {}
    for conv_id, _, *turn in read_sorted_rows(
        sample, "conversations", "conv_id", "turn", "role", "text"
    ):
        conversations.setdefault(conv_id, []).append(turn)
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    digests_df = queries.chat_digests(
        queries.read_table(spark, sample, "conversations")
    )
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == expected


@pytest.mark.parametrize(
    "query", [queries.personal_data_report, queries.source_mixture]
)
def test_native_queries_do_not_run_python_on_executors(spark, sample, written, query):
    plans = map(plan_of, [query(spark, sample), *written])
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )

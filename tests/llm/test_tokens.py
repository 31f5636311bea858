"""Tests that encoding, decoding and token counting match the tokenizers library."""

import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labcohort.llm.bpe import BacktrackingEncoder, decode_documents, encode_documents
from labcohort.llm.token_counts import TokenCounter, count_tokens
from labcohort.llm.vocabulary import (
    N_SYMBOLS,
    BoundedCache,
    Vocabulary,
    spell,
    get_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    load_sample_texts,
)
from tests.support.compare import collect_sorted_rows

LONG_TEXTS = ["a" * 50_001, "ab" * 20_000 + "!" * 9_999, "so many words " * 200_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def ours():
    vocabulary = Vocabulary(get_tokenizer_path())
    return BacktrackingEncoder(vocabulary), TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def corpus(sample, library):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, *load_sample_texts(sample, 150)]
    return texts, encode_token_ids(library, texts)


def encode_token_ids(library, texts):
    encodings = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_token_counts_match(library, encoder, counter, texts):
    expected = encode_token_ids(library, texts)
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert counter.count(pa.array(texts)).tolist() == [len(ids) for ids in expected]


def write_tokenizer_file(output_dir, merges):
    """Write a tokenizer file with the default rules and base symbols but only the given merges."""
    spec = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < N_SYMBOLS
    }
    vocab |= {
        left + right: token_id
        for token_id, (left, right) in enumerate(merges, N_SYMBOLS)
    }
    spec["model"] |= {"vocab": vocab, "merges": merges}
    path = output_dir / "tokenizer.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}), encoding="utf-8")
    return str(path)


def test_encoding_and_decoding_match_reference_tokenizer(spark, library, corpus):
    texts, expected = corpus
    rows = sorted(encode_documents(make_documents(spark, texts), decode=True).collect())
    assert [row.ids for row in rows] == expected
    assert [row.n_tokens for row in rows] == [len(ids) for ids in expected]
    assert [row.decoded for row in rows] == library.decode_batch(expected, False)


def test_token_counts_match_reference_tokenizer(spark, corpus):
    texts, expected = corpus
    assert collect_sorted_rows(count_tokens(make_documents(spark, texts), limit=1)) == [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 1)
        for doc_id, (text, ids) in enumerate(zip(texts, expected))
    ]


def test_packed_ids_are_little_endian_and_decodable(spark, library):
    expected = encode_token_ids(library, EDGE_CASE_TEXTS)
    packed_df = encode_documents(make_documents(spark, EDGE_CASE_TEXTS), packed=True)
    assert collect_by_id(packed_df, "ids") == {
        doc_id: struct.pack(f"<{len(ids)}I", *ids)
        for doc_id, ids in enumerate(expected)
    }
    expected_texts = dict(enumerate(library.decode_batch(expected, False)))
    assert collect_by_id(decode_documents(packed_df), "decoded") == expected_texts


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [-1, 518, None, 10**6, 49407]), (None, [512])]
    encoded_df = spark.createDataFrame(
        rows, "doc_id bigint, ids array<bigint>"
    ).coalesce(1)
    assert collect_by_id(decode_documents(encoded_df), "decoded") == {
        1: "",
        2: "",
        3: "the</w> <|endoftext|>",
        None: "in",
    }


@pytest.mark.parametrize("operator", [encode_documents, count_tokens])
def test_handles_duplicate_rows_null_ids_and_empty_input(spark, operator):
    docs = make_documents(spark, ["the end", "the end", "the"], ids=[1, 1, None])
    assert collect_sorted_rows(operator(docs), "doc_id", "n_tokens") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert operator(make_documents(spark, [])).count() == 0


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab'st. \n1İΣ́"), min_size=1, max_size=4))
def test_arbitrary_text_matches_reference_tokenizer(library, ours, texts):
    assert_token_counts_match(library, *ours, texts)


def test_latin_characters_match_reference_tokenizer(library, ours):
    assert_token_counts_match(
        library, *ours, [f"a{chr(code)}b {chr(code)}1" for code in range(0x400)]
    )


@pytest.mark.parametrize("seed", range(4))
def test_random_merge_tables_match_reference_tokenizer(tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a</w>", "b</w>"]
    merges = []
    while len(merges) < 60:
        left, right = rng.choices(tokens, k=2)
        if "<" not in left and left + right not in tokens and len(left + right) < 11:
            merges.append([left, right])
            tokens.append(left + right)
    path = write_tokenizer_file(tmp_path, merges)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(2000)]
    vocabulary = Vocabulary(path)
    encoder_and_counter = BacktrackingEncoder(vocabulary), TokenCounter(vocabulary)
    assert_token_counts_match(Tokenizer.from_file(path), *encoder_and_counter, words)


def test_unreachable_vocabulary_entry_is_not_counted_as_single_token(tmp_path):
    path = write_tokenizer_file(tmp_path, [["a", "b"], ["b", "c</w>"], ["a", "bc</w>"]])
    counter = TokenCounter(Vocabulary(path))
    assert spell("bc") in counter.whole and spell("abc") not in counter.whole
    assert counter.count(pa.array(["bc", "abc"])).tolist() == [1, 2]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


def test_cache_does_not_exceed_capacity():
    cache = BoundedCache(lambda n: n * n, capacity=3)
    assert [cache[n] for n in range(10)] == [n**2 for n in range(10)]
    assert len(cache) <= 3


def test_cache_does_not_store_long_keys():
    cache = BoundedCache(len)
    assert [cache[word] for word in ("short", "long" * 1000)] == [5, 4000]
    assert list(cache) == ["short"]


def test_pre_tokens_are_deduplicated_across_case_and_punctuation():
    texts = pa.array(["Word, word! ", "", " <|endoftext|>WORD's 日本"])
    pre_tokens, occurrences, offsets = Vocabulary(get_tokenizer_path()).cut(texts)
    assert pre_tokens == ["word", ",", "!", "<|endoftext|>", "'s", "日本"]
    assert occurrences.tolist() == [0, 1, 0, 2, 3, 0, 4, 5]
    assert offsets.tolist() == [0, 4, 4, 8]

"""Helpers for small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row spans kind value base key score rank block bucket cells cell part ids n_tokens tokens "
    "weight epoch digest component_id kept text_hash toxic tally turns route other_id count "
    "_right_doc_id position step number log_ratio redacted"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\x00byte \x1c\x1f\x85\xa0 　 spaces",
    "ΟΔΟΣ İstanbul ǅ ﬁ Å é ́ K ẞ",
    "日本語のテキスト 한국어 \U0001f600\U0001f1e9\U0001f1ea ٣½²",
    "It's they'RE 'll ''s 3.14, x1y2",
    "<|endoftext|>a<|startoftext|><|ENDOFTEXT|> </w>",
]


def add_conflicting_columns(df):
    """Add columns with conflicting names, which operators must tolerate and leave unchanged."""
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns)


def make_documents(spark, texts, ids=None):
    """Create a documents DataFrame with conflicting extra columns. Ids default to 0, 1, ..."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return add_conflicting_columns(df.coalesce(2))


def make_embeddings(spark, vectors, element_type="double", ids=None):
    """Create an embeddings DataFrame with conflicting extra columns. Ids default to 0, 1, ..."""
    embeddings = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    rows = list(zip(range(len(embeddings)) if ids is None else ids, embeddings))
    df = spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    return add_conflicting_columns(df.coalesce(2))


def collect_by_id(df, column, key="doc_id"):
    """Collect one column into a dict keyed by id."""
    return {row[key]: row[column] for row in df.collect()}


def load_sample_texts(folder, limit=None):
    """Load texts from the realistic sample corpus."""
    return pq.read_table(Path(folder) / "documents.parquet")["text"].to_pylist()[:limit]


def generate_text(n_words, seed):
    """Generate a list of random words from a large synthetic vocabulary."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def brute_force_top_k(queries, candidates, k, score_fn):
    """Run an exact top-k search over (id, vector) pairs, returning (query id, rank, id, score)."""
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)

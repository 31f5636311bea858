"""Queries that run each operator on a full table in a corpus folder and summarize the result.

Large outputs are reduced to counts and digests so that two corpus builds can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
)

from labcohort.llm.bpe import encode_documents
from labcohort.llm.chat_trees import format_prefix_trees, read_prefix_trees
from labcohort.llm.learned_index import approximate_neighbours
from labcohort.llm.mixing import plan_mixture
from labcohort.llm.near_duplicates import near_duplicate_groups
from labcohort.llm.personal_data import SEED_KINDS, find_personal_data
from labcohort.llm.secret_scan import BASE_RULES, scan_secrets
from labcohort.llm.token_counts import count_tokens
from labcohort.llm.toxicity import fit_toxicity
from labcohort.llm.vectors import filter_valid_vectors
from labcohort.llm.voronoi_join import exact_top_k

NEAR_DUPLICATE_PERCENT = 85


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~held_out())


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report personal data per document: base span counts and digest, plus all spans."""
    spans_df = find_personal_data(read_table(spark, folder, "documents"))
    return _summarize_spans(
        spans_df, SEED_KINDS, F.filter("spans", lambda span: span["base"])
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: base span counts and digest, plus all spans."""
    kinds = [rule.kind for rule in BASE_RULES]
    spans_df = scan_secrets(read_table(spark, folder, "documents"))
    return _summarize_spans(
        spans_df, kinds, F.filter("spans", lambda span: span["kind"].isin(kinds))
    )


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        read_table(spark, folder, "documents"), packed=True, decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), limit=2048)


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs, percent=NEAR_DUPLICATE_PERCENT)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sampling plan that balances the sources in a mixture the size of the corpus."""
    return plan_mixture(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, folder, "documents")
    scores_df = fit_toxicity(docs, training_labels(spark, folder)).score(
        docs, threshold=0.3
    )
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five approximate nearest neighbours of every 50th embedding."""
    vectors_df = read_table(spark, folder, "embeddings")
    return approximate_neighbours(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def quantized_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten inner products for every 100th embedding, after quantizing to 1/1024."""
    quantized = transform(
        "embedding", lambda component: floor(component.cast("double") * 1024)
    )
    vectors_df = filter_valid_vectors(
        read_table(spark, folder, "embeddings")
    ).withColumn("embedding", quantized)
    return exact_top_k(vectors_df.filter(col("vec_id") % 100 == 0), vectors_df, k=10)


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Round-trip conversations through the prefix tree format and return digests of the result."""
    newline = lit("\n")
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return read_prefix_trees(format_prefix_trees(turns_df)).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _summarize_spans(
    spans_df: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("bigint")

    def serialize_spans(col_name: str) -> Column:
        span_strings = transform(
            col_name, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return spans_df.withColumn("base", base_spans).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )

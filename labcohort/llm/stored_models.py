"""Estimate a pair of Kneser-Ney models of any size in Spark and use them to score tables.

The most frequent entries are broadcast, so most words are scored locally on each executor. The rest
stay in a table, where each block of texts looks up only the entries its remaining words need. This
avoids shuffling the full texts or broadcasting the full models, without pruning any entries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    log2,
    shiftright,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from labcohort.llm.batches import (
    build_and_broadcast,
    lengths_to_offsets,
    text_or_empty,
    iter_text_slices,
)
from labcohort.llm.kneser_ney import (
    CLASSES,
    CONTEXT_OFFSET,
    DISCOUNT,
    WORD_CONTEXT_OFFSET,
    ModelPair,
    split_words,
)
from labcohort.operators.sizing import get_shuffle_partitions
from labcohort.storage.scratch import stage

_BLOCK_ROWS = 1024
_PARTIAL_SCORE_SCHEMA = "n_words bigint, total double, rare_words array<string>"


def estimate_model_entries(counts_df: DataFrame) -> DataFrame:
    """Estimate the entries of both models from each ``gram``'s counts in the two ``CLASSES``.

    A gram's entry is its discounted probability, and a context's entry is its backoff weight. The
    models share backoff weights, so a gram unseen by both is equally likely under each. ``uses``,
    the gram's usage frequency, is passed through for grams and summed for contexts.
    """
    gram, joint = col("gram"), greatest(*CLASSES)
    terms = {name: greatest(col(name) - DISCOUNT, lit(0.0)) for name in CLASSES}
    terms |= {"either": greatest(joint - DISCOUNT, lit(0.0)), "joint": joint}
    context = when(gram < 0, WORD_CONTEXT_OFFSET).otherwise(
        shiftright(gram, 8) + CONTEXT_OFFSET
    )
    grams_df = counts_df.select(
        gram,
        context.alias("context"),
        "uses",
        *(term.alias(name) for name, term in terms.items()),
    )
    sums = {f"all_{name}": F.sum(name) for name in (*terms, "uses")}

    # A context has at most 256 n-grams, but all words share one context, too large for a window.
    window = Window.partitionBy("context")
    ngrams_df = grams_df.filter(gram > 0).withColumns(
        {name: s.over(window) for name, s in sums.items()}
    )
    words_df = grams_df.filter(gram < 0)
    totals = words_df.agg(*sums.values()).first()
    words_df = words_df.withColumns(
        {name: lit(total) for name, total in zip(sums, totals)}
    )
    grams_df = ngrams_df.unionByName(words_df)

    observed_mass = col("all_either") / greatest("all_joint", lit(DISCOUNT))

    def discounted_probability(name: str) -> Column:
        proportions = try_divide(name, f"all_{name}"), try_divide(
            "either", "all_either"
        )
        return (observed_mass * coalesce(*proportions, lit(0.0))).alias(name)

    backoff_weights = ((1 - observed_mass).alias(name) for name in CLASSES)
    contexts_df = grams_df.select("context", *backoff_weights, "all_uses").distinct()
    return grams_df.select(gram, *map(discounted_probability, CLASSES), "uses").union(
        contexts_df
    )


@dataclass(frozen=True)
class StoredModels:
    """Model entries split into a ``frequent`` broadcast and an optional ``rare`` lookup table."""

    frequent: Broadcast
    rare: DataFrame | None

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, broadcast_entries: int
    ) -> "StoredModels":
        """Estimate the models and broadcast at most ``broadcast_entries`` of their entries.

        Each n-gram must have at least as many ``uses`` as any word containing it. This guarantees
        that all n-grams of a frequent word are also among the frequent entries.
        """
        entries_df = stage(estimate_model_entries(counts_df))
        # Bucket uses on a log scale, 16 buckets per doubling, giving at most about 1,000 buckets.
        bucket = floor(16 * log2("uses"))
        frequent_df, rare_df, remaining_capacity = entries_df, None, broadcast_entries
        for cutoff, bucket_size in sorted(
            entries_df.groupBy(bucket).count().collect(), reverse=True
        ):
            remaining_capacity -= bucket_size
            if remaining_capacity < 0:
                frequent_df = entries_df.filter(bucket > cutoff)
                rare_df = entries_df.filter(bucket <= cutoff).drop("uses")
                break
        spark, frequent_df = counts_df.sparkSession, frequent_df.drop("uses")
        return cls(
            build_and_broadcast(spark, lambda: ModelPair(frequent_df.toArrow())),
            rare_df,
        )

    def log_ratios(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and the per-word ``log_ratio`` of each row's ``text``."""
        if self.rare is None:
            return df.select(
                *passthrough_cols, self.frequent_log_ratio().alias("log_ratio")
            )
        schema = df.select(*passthrough_cols).schema
        partial_df = self._score_frequent_words(df, schema)
        # Blocks are runs of consecutive rows, so a hot text or word cannot skew their row counts.
        block_id = expr(f"monotonically_increasing_id() div {_BLOCK_ROWS}")
        partial_df = stage(partial_df.withColumn("block", block_id))
        return self._score_rare_words(
            partial_df, self._rare_entries(partial_df), schema
        )

    def frequent_log_ratio(self) -> Column:
        """Return the log-ratio of ``text`` as a column, for models with no rare entries."""
        frequent = self.frequent

        @arrow_udf("double")
        def log_ratio(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [frequent.value.log_ratios(chunk) for _, chunk in slices]
                )
            )

        return log_ratio(text_or_empty())

    def _score_frequent_words(
        self, df: DataFrame, passthrough_schema: StructType
    ) -> DataFrame:
        frequent = self.frequent
        schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(_PARTIAL_SCORE_SCHEMA)]
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_slices(batches):
                words, word_indices, row_indices = split_words(texts)
                is_frequent = frequent.value.knows(words)
                ratios = np.zeros(len(words))
                ratios[is_frequent] = frequent.value.word_log_ratios(
                    words.filter(is_frequent)
                )
                is_rare = ~is_frequent[word_indices]
                rare_words = pa.ListArray.from_arrays(
                    lengths_to_offsets(
                        np.bincount(row_indices[is_rare], minlength=len(texts))
                    ),
                    words.take(word_indices[is_rare]).cast(pa.string()),
                )
                n_words = np.bincount(row_indices, minlength=len(texts))
                total = np.bincount(
                    row_indices, ratios[word_indices], len(texts)
                ).astype(float)
                columns = [*batch.columns[:-1], n_words, total, rare_words]
                yield pa.record_batch(columns, schema.names)

        return df.select(
            *passthrough_schema.names, text_or_empty().alias("text")
        ).mapInArrow(score_batches, schema)

    def _rare_entries(self, partial_df: DataFrame) -> DataFrame:
        """Look up the rare entries each block needs, deduplicating the lookup keys per block."""
        frequent = self.frequent

        def emit_lookup_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids = batch["block"].to_numpy()
                starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
                for start, end in pairwise([*starts, len(batch)]):
                    grams = frequent.value.lacks(
                        batch["rare_words"][start:end].flatten().unique()
                    )
                    block_column = np.full(len(grams), block_ids[start])
                    yield pa.record_batch([block_column, grams], ["block", "gram"])

        keys_df = partial_df.select("block", "rare_words").mapInArrow(
            emit_lookup_keys, "block bigint, gram bigint"
        )
        return keys_df.join(self.rare.hint("merge"), "gram")

    def _score_rare_words(
        self,
        partial_df: DataFrame,
        entries_df: DataFrame,
        passthrough_schema: StructType,
    ) -> DataFrame:
        frequent = self.frequent
        n_partitions = get_shuffle_partitions(partial_df.sparkSession)

        def score_block(block: pa.Table, rare_entries: pa.Table) -> pa.Table:
            word_lists = block["rare_words"].combine_chunks()
            encoded = word_lists.flatten().dictionary_encode()
            ratios = ModelPair(rare_entries, frequent.value).word_log_ratios(
                encoded.dictionary
            )
            rare_total = np.bincount(
                word_lists.value_parent_indices(), ratios[encoded.indices], len(block)
            )
            log_ratio = (block["total"].to_numpy() + rare_total) / np.maximum(
                1, block["n_words"]
            )
            return block.select(passthrough_schema.names).append_column(
                "log_ratio", pa.array(log_ratio)
            )

        grouped_rows, grouped_entries = (
            df.repartition(n_partitions, "block").groupBy("block")
            for df in (partial_df, entries_df)
        )
        schema = StructType([*passthrough_schema]).add("log_ratio", "double")
        return grouped_rows.cogroup(grouped_entries).applyInArrow(score_block, schema)

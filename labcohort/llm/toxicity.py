"""Score toxicity with class-conditional Kneser-Ney language models.

Spark counts the words and n-grams of all labelled documents by class. A text is scored by its
per-word log-likelihood ratio between the toxic and ordinary models. Toxic text is scarce, so
sampling noise alone would make the models differ on every rare expression. They therefore share
backoff counts, and pool the counts of any gram that does not differ significantly between classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count_distinct,
    exp,
    greatest,
    inline,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    rint,
    struct,
    when,
    xxhash64,
)

from labcohort.llm.batches import text_or_empty, iter_text_slices
from labcohort.llm.kneser_ney import (
    CLASSES,
    ORDER,
    extract_ngrams,
    split_words,
    suffix_mask,
    encode_word_grams,
)
from labcohort.llm.stored_models import StoredModels
from labcohort.operators.joins import null_safe_join
from labcohort.operators.sizing import broadcast_if_small
from labcohort.storage.scratch import stage

# Counts per class, with separate ``_trial`` columns for the calibration split.
_COUNT_COLUMNS = ("ordinary", "toxic", "ordinary_trial", "toxic_trial")
_CALIBRATION_MODULUS = 4
# An n-gram keeps per-class counts only if its G statistic and rate ratio reach these thresholds.
_MIN_EVIDENCE = 15.0
_MIN_RATIO = 8.0
# Per-word log-ratios beyond this magnitude are compressed so that outliers do not dominate.
_RATIO_SCALE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """The ordinary and toxic language models, with a logistic calibration of their log-ratio."""

    models: StoredModels
    slope: float
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return ``doc_id``, ``log_ratio``, ``score`` and ``predicted`` for each full ``text``.

        ``score`` is the estimated probability of toxicity, based only on the text, and
        ``predicted`` is 1 when it is at least ``threshold``. Text that is null or has no words gets
        a log-ratio of 0. Each input row produces one output row, including duplicates and rows with
        null ids; empty input gives empty output. Other columns are ignored.
        """
        return (
            self.models.log_ratios(docs, "doc_id")
            .withColumn("score", self._probability(col("log_ratio")))
            .withColumn("predicted", (col("score") >= threshold).cast("int"))
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows whose text scores below ``threshold``, preserving all columns.

        If the models are fully broadcast, this runs in a single pass without a shuffle.
        """
        if self.models.rare is None:
            return docs.filter(
                self._probability(self.models.frequent_log_ratio()) < threshold
            )
        join_keys = ["doc_id", "text_hash"]
        text_hash = xxhash64("text").alias("text_hash")
        keyed_df = docs.select("doc_id", text_hash, "text", struct("*").alias("row"))
        ratios_df = self.models.log_ratios(keyed_df, *join_keys)
        toxic_df = ratios_df.filter(self._probability(col("log_ratio")) >= threshold)
        toxic_keys_df = broadcast_if_small(
            stage(toxic_df.select(*join_keys).distinct())
        )
        return null_safe_join(
            keyed_df.drop("text"), toxic_keys_df, join_keys, "left_anti"
        ).select("row.*")

    def _probability(self, log_ratio: Column) -> Column:
        return 1 / (
            1 + exp(-self.slope * asinh(log_ratio / _RATIO_SCALE) - self.intercept)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, broadcast_entries: int = 1_000_000
) -> ToxicityModel:
    """Fit a model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The models include every word and n-gram in those documents. Up to ``broadcast_entries`` entries
    (24 bytes each) are broadcast and the rest are joined; this setting does not affect scores.
    Scores are calibrated on a 25% split of the texts, using models trained without that split.

    Null labels and ids are skipped, and conflicting labels for a document resolve to toxic. Words
    are counted once per document, and exact duplicate texts are dropped. Unless both classes are
    present, all texts get a constant score: 1 if there are toxic labels, else 0. Other columns are
    ignored.
    """
    examples_df = _get_labelled_examples(docs, labels)
    counts_df = stage(_add_continuation_counts(stage(_count_ngrams(examples_df))))
    totals = counts_df.filter(_is_observed()).agg(*map(F.sum, _COUNT_COLUMNS)).first()
    train_sizes, calibration_sizes = np.array([total or 0 for total in totals]).reshape(
        2, 2
    )
    train_counts = [col(name) for name in _COUNT_COLUMNS[:2]]
    full_counts = [col(name) + col(f"{name}_trial") for name in _COUNT_COLUMNS[:2]]

    train_models = StoredModels.from_counts(
        _smooth_counts(counts_df, train_counts, train_sizes), broadcast_entries
    )
    calibration_df = train_models.log_ratios(examples_df.filter("tally >= 2"), "toxic")
    # Bucket the ratios on a log scale so that at most a few thousand values are collected.
    bucket = F.round(asinh(col("log_ratio") / _RATIO_SCALE), 2)
    bucket_counts = calibration_df.groupBy(bucket, "toxic").count().collect()
    train_models.frequent.destroy()

    class_sizes = train_sizes + calibration_sizes
    models = StoredModels.from_counts(
        _smooth_counts(counts_df, full_counts, class_sizes), broadcast_entries
    )
    return ToxicityModel(models, *_calibrate(bucket_counts, class_sizes))


def _get_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled texts, deduplicated per class; ``tally`` indexes into ``_COUNT_COLUMNS``."""
    toxic = F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    labels = stage(
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast_if_small(labels), "doc_id"
    )
    row_id = monotonically_increasing_id().alias("number")
    labelled_df = stage(
        labelled_df.select(row_id, "toxic", text_or_empty().alias("text"))
    )
    is_calibration = (pmod("text_hash", lit(_CALIBRATION_MODULUS)) == 0).cast("int")
    deduplicated_ids_df = stage(
        labelled_df.groupBy(xxhash64("text").alias("text_hash"), "toxic")
        .agg(F.min("number").alias("number"))
        .select("number", (col("toxic") + 2 * is_calibration).alias("tally"))
    )
    return labelled_df.join(broadcast_if_small(deduplicated_ids_df), "number").drop(
        "number"
    )


def _count_ngrams(examples_df: DataFrame) -> DataFrame:
    """Count words and n-grams, aggregating the far fewer words first so each is expanded once."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            words, word_indices, row_indices = split_words(texts)
            unique_pairs = (
                pa.array(row_indices * len(words) + word_indices).unique().to_numpy()
            )
            pair_rows, pair_words = np.divmod(unique_pairs, max(1, len(words)))
            flat_indices = (
                batch["tally"].to_numpy()[pair_rows] * len(words) + pair_words
            )
            counts = np.bincount(
                flat_indices, minlength=len(_COUNT_COLUMNS) * len(words)
            )
            yield pa.record_batch(
                [words, *np.split(counts, len(_COUNT_COLUMNS))],
                ["word", *_COUNT_COLUMNS],
            )

    def expand_to_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, word_indices = extract_ngrams(batch["word"])
            grams, gram_indices = np.unique(grams, return_inverse=True)
            counts = (
                np.bincount(gram_indices, batch[name].to_numpy()[word_indices])
                for name in _COUNT_COLUMNS
            )
            yield pa.record_batch(
                [grams, *map(np.int64, counts)], ["gram", *_COUNT_COLUMNS]
            )
            word_grams = encode_word_grams(batch["word"])
            yield pa.record_batch(
                [word_grams, *batch.columns[1:]], ["gram", *_COUNT_COLUMNS]
            )

    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    words_df = examples_df.mapInArrow(count_words, f"word string, {counts_ddl}").filter(
        col("word") != ""
    )
    grams_df = (
        words_df.groupBy("word")
        .agg(*sums)
        .mapInArrow(expand_to_ngrams, f"gram bigint, {counts_ddl}")
    )
    return grams_df.groupBy("gram").agg(*sums)


def _add_continuation_counts(counts_df: DataFrame) -> DataFrame:
    """Add lower-order n-grams, using the number of distinct preceding bytes as both class counts.

    ``uses`` is the raw occurrence count at every order.
    """
    counts_df = counts_df.withColumn("uses", sum(map(col, _COUNT_COLUMNS)))
    extensions = [
        struct(
            col("gram").bitwiseAND(suffix_mask(order + 1)).alias("longer"),
            col("gram").bitwiseAND(suffix_mask(order)).alias("gram"),
        )
        for order in range(1, ORDER)
    ]
    lower_order_df = (
        counts_df.filter(col("gram") > 0)
        .select(inline(array(*extensions)), "uses")
        .groupBy("gram")
        .agg(count_distinct("longer").alias("count"), F.sum("uses").alias("uses"))
    )
    return counts_df.union(
        lower_order_df.select("gram", "count", "count", lit(0), lit(0), "uses")
    )


def _is_observed() -> Column:
    """Return whether a gram is a word or a highest-order n-gram, and so has occurrence counts."""
    return ~col("gram").between(0, suffix_mask(ORDER - 1))


def _smooth_counts(
    counts_df: DataFrame, class_counts: list[Column], class_sizes: np.ndarray
) -> DataFrame:
    """Scale both classes to their combined size and pool counts with no significant difference."""
    class_priors = ((class_sizes + 1) / (class_sizes.sum() + 2)).tolist()
    pooled, one = sum(class_counts), lit(1)
    scaled = [count / prior for count, prior in zip(class_counts, class_priors)]
    g_statistic = 2 * sum(
        count * ln(greatest(rate, one) / greatest(pooled, one))
        for count, rate in zip(class_counts, scaled)
    )
    is_significant = (g_statistic >= _MIN_EVIDENCE) & (
        greatest(*scaled) >= _MIN_RATIO * least(*scaled)
    )
    # Round to integers so that totals do not depend on floating-point summation order.
    smoothed = [
        when(~_is_observed(), count)
        .when(is_significant, rint(rate))
        .otherwise(pooled)
        .alias(name)
        for name, count, rate in zip(CLASSES, class_counts, scaled)
    ]
    return counts_df.select("gram", *smoothed, "uses")


def _calibrate(bucket_counts: list, class_sizes: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to (bucket, label, count) rows and return its slope and intercept.

    Two pseudo-observations keep the fit finite and increasing when the data is scarce or separable:
    a text with a log-ratio of 0 is likely ordinary, and one with a high log-ratio is likely toxic.
    """
    if not class_sizes.all():
        return 0.0, np.inf if class_sizes[1] else -np.inf
    buckets, labels, weights = np.array(
        [*sorted(bucket_counts), (0, 0.02, 2), (2, 0.98, 2)], float
    ).T
    features = np.column_stack([buckets, np.ones(len(buckets))])
    # Using an upper bound on the Hessian guarantees that every step improves the fit.
    inverse_hessian_bound = np.linalg.inv(features.T * weights @ features / 4)
    coefficients = np.zeros(2)
    for _ in range(5000):
        predicted = np.exp(-np.logaddexp(0, -features @ coefficients))
        coefficients += inverse_hessian_bound @ (
            weights * (labels - predicted) @ features
        )
    return max(float(coefficients[0]), 1e-3), float(coefficients[1])

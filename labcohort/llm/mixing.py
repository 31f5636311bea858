"""Temperature-based sampling of data sources, using only built-in DataFrame functions.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent: 1 preserves
the original distribution, and 0 weights all sources equally. The weight determines a token budget,
which is filled by iterating over the source's blocks of documents, reshuffled in each epoch.

Sources are never collected to the driver, so there can be any number of them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    ln,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from labcohort.operators.joins import null_safe_join
from labcohort.operators.sizing import broadcast_if_small
from labcohort.storage.scratch import stage

# A single aggregation evaluates every exponent that this many bisection steps could need.
_BISECTIONS_PER_PASS = 7
_SEARCH_PASSES = 3
_DOCUMENT_KEYS = ["doc_id", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a data mixture.

    The chosen exponent is the largest at which the entropy of the weights is at least
    ``target_entropy`` times that of uniform weights. If any source would then exceed
    ``max_epochs``, the exponent is increased until none does. ``total_tokens`` is the overall
    budget and defaults to the corpus size. Token counts are read from ``tokens_column`` if set;
    otherwise they are computed by splitting the text on ASCII whitespace.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    total_tokens: int | None = None
    tokens_column: str | None = None
    seed: int = 0


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Build a sampling plan with one row per sampled document and epoch, without shuffling text.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), ``block``,
    ``position``, the source's ``weight`` and the ``exponent``. ``position`` is the fraction of the
    source's budget used before this row; sorting by it interleaves the sources according to their
    weights. Each budget is met to within half a document. Raises ``ValueError`` if the total budget
    exceeds ``max_epochs`` times the corpus size.

    A null source is treated as a regular source. Null or zero-token texts use no budget and are
    sampled with their block, but a source with no tokens has no weight and is not sampled. Rows
    with the same id and source count as one document. Ties are broken by id, so the plan is
    deterministic for a given input and seed. Empty input produces an empty result, and other
    columns are ignored.
    """
    token_count = greatest(_token_count(config).cast("bigint"), lit(0))
    doc_tokens_df = stage(
        docs.groupBy(*_DOCUMENT_KEYS).agg(F.sum(token_count).alias("n_tokens"))
    )
    # Use sqrt(n) blocks for a source of n documents to limit window partitions to about sqrt(n) rows.
    size_aggs = F.sum("n_tokens").alias("tokens"), ceil(sqrt(count("*"))).alias(
        "blocks"
    )
    sources_df = stage(
        doc_tokens_df.groupBy("source").agg(*size_aggs).filter(col("tokens") > 0)
    )
    budgets_df, exponent = _compute_source_budgets(sources_df, config)

    seed = lit(config.seed)
    block = pmod(xxhash64(seed, "doc_id"), col("blocks"))
    doc_blocks_df = null_safe_join(
        doc_tokens_df, broadcast_if_small(budgets_df), ["source"]
    )
    doc_blocks_df = doc_blocks_df.withColumn("block", block)
    samples_df = null_safe_join(
        doc_blocks_df.withColumn(
            "within", _shuffled_token_offset(["source", "block"], "doc_id", seed)
        ),
        broadcast_if_small(stage(_shuffle_blocks(doc_blocks_df, seed))),
        ["source", "block"],
    )
    offset = col("block_offset") + col("within")
    is_full_epoch = (col("epoch") + 1) * col("tokens") <= col("budget")
    return samples_df.filter(
        is_full_epoch | (offset + col("n_tokens") / 2 < col("budget"))
    ).select(
        *_DOCUMENT_KEYS,
        "n_tokens",
        "epoch",
        "block",
        (offset / col("budget")).alias("position"),
        "weight",
        lit(exponent).alias("exponent"),
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Resample and order the input rows according to ``plan_mixture``, preserving all columns."""
    plan_df = stage(plan_mixture(docs, config).select(*_DOCUMENT_KEYS, "position"))
    records_df = docs.select(*_DOCUMENT_KEYS, struct("*").alias("row"))
    sampled_df = null_safe_join(records_df, broadcast_if_small(plan_df), _DOCUMENT_KEYS)
    return sampled_df.orderBy("position", *_DOCUMENT_KEYS).select("row.*")


def _token_count(config: MixtureConfig) -> Column:
    if config.tokens_column is not None:
        return col(config.tokens_column)
    return regexp_count("text", lit(r"\S+"))


def _compute_source_budgets(
    sources_df: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, float]:
    """Return the sources with ``weight`` and ``budget`` columns, and the chosen exponent."""
    n_sources, corpus_tokens = sources_df.agg(count("*"), F.sum("tokens")).first()
    budget = (
        (corpus_tokens or 0) if config.total_tokens is None else config.total_tokens
    )
    exponent, total_mass = 1.0, corpus_tokens or 1

    def meets_entropy_target(point: Row) -> bool:
        return point.entropy >= config.target_entropy * math.log(n_sources) - 1e-12

    def is_within_epoch_limit(point: Row) -> bool:
        return budget * point.epochs_per_token <= config.max_epochs * (1 + 1e-12)

    if n_sources:
        point = _bisect_exponent(sources_df, meets_entropy_target, good=0.0, goal=1.0)
        if not is_within_epoch_limit(point):
            point = _bisect_exponent(
                sources_df, is_within_epoch_limit, good=1.0, goal=point.exponent
            )
        if not is_within_epoch_limit(point):
            raise ValueError(
                f"{budget} tokens are over {config.max_epochs} times the {corpus_tokens}"
            )
        exponent = point.exponent
        total_mass = point.total_mass
    weight = F.pow("tokens", lit(exponent)) / total_mass
    budget_cols = {"weight": weight, "budget": F.round(weight * budget).cast("bigint")}
    return sources_df.withColumns(budget_cols).filter(col("budget") > 0), exponent


def _bisect_exponent(
    sources_df: DataFrame, predicate: Callable[[Row], bool], good: float, goal: float
) -> Row:
    """Find the exponent closest to ``goal`` that satisfies ``predicate`` and return its metrics.

    The predicate is assumed to be true at ``good``.
    """
    for _ in range(_SEARCH_PASSES):
        points = _evaluate_exponents(sources_df, good, goal, 2**_BISECTIONS_PER_PASS)
        if predicate(points[-1]):
            return points[-1]
        low, high = 0, len(points) - 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if predicate(points[middle]) else (low, middle)
        good = points[low].exponent
        goal = points[high].exponent
    return points[low]


def _evaluate_exponents(
    sources_df: DataFrame, start: float, stop: float, n_steps: int
) -> list[Row]:
    """Compute the entropy and maximum epochs per budget token at evenly spaced exponents."""
    step = explode(sequence(lit(0), lit(n_steps))).alias("step")
    exponent = (start + (stop - start) * col("step") / n_steps).alias("exponent")
    mass = F.pow("tokens", "exponent")
    metrics_df = (
        sources_df.select("tokens", step)
        .select("tokens", "step", exponent)
        .groupBy("step", "exponent")
        .agg(
            F.sum(mass).alias("total_mass"),
            (ln(F.sum(mass)) - F.sum(mass * ln(mass)) / F.sum(mass)).alias("entropy"),
            (F.max(mass / col("tokens")) / F.sum(mass)).alias("epochs_per_token"),
        )
    )
    return sorted(metrics_df.collect())


def _shuffle_blocks(doc_blocks_df: DataFrame, seed: Column) -> DataFrame:
    """Return each block's starting token offset in each epoch, up to the source's budget."""
    blocks_df = doc_blocks_df.groupBy("source", "tokens", "budget", "block").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    epochs = sequence(lit(0), expr("(budget - 1) div tokens").cast("int"))
    offset = col("epoch") * col("tokens") + _shuffled_token_offset(
        ["source", "epoch"], "block", seed
    )
    return (
        blocks_df.withColumn("epoch", explode(epochs))
        .withColumn("block_offset", offset)
        .filter(col("block_offset") <= col("budget"))
        .select("source", "block", "epoch", "block_offset")
    )


def _shuffled_token_offset(
    partition_cols: list[str], id_col: str, seed: Column
) -> Column:
    """Return the number of tokens before each row in a seeded permutation of its window partition."""
    window = Window.partitionBy(*partition_cols).orderBy(
        xxhash64(seed, *partition_cols, id_col), id_col
    )
    return F.sum("n_tokens").over(window) - col("n_tokens")

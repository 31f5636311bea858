"""Reference intervals estimated from each assay's results, used to validate the stored bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least, lit, percentile_approx

from labcohort.operators.joins import null_safe_join
from labcohort.operators.sizing import broadcast_if_small, stage_if_large
from labcohort.plans.results import measurements, lookup_assay
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.scratch import stage
from labcohort.study import DEFAULT_STUDY, Study

_ASSAY_COLUMN = "task_assay_cd"

# Prevents floating-point error from dropping a value that lies exactly on the limit.
_TOLERANCE_FACTOR = 1 + 1e-12

# Special-case constant groups, where rounding error could make the mean differ from the value.
_ALL_EQUAL_SQL = "min(offset) = max(offset)"
_MEAN_SQL = f"if({_ALL_EQUAL_SQL}, min(offset), sum(count * offset) / sum(count))"
_SUM_OF_SQUARES_SQL = f"if({_ALL_EQUAL_SQL}, 0, abs(sum(count * offset * offset) - sum(count * offset) * {_MEAN_SQL}))"
_STATISTICS_SQL = (
    "sum(count) AS kept",
    f"max(pivot) + {_MEAN_SQL} AS kept_mean",
    f"sqrt(try_divide({_SUM_OF_SQUARES_SQL}, sum(count) - 1)) AS kept_sd",
    "min(value) AS kept_low",
    "max(value) AS kept_high",
    f"{_MEAN_SQL} AS mean",
    "min(offset) AS low",
    "max(offset) AS high",
)


def trimmed_reference_intervals(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    deviations: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute summary statistics per assay after iterative sigma clipping.

    Each pass drops values more than ``deviations`` standard deviations from the assay's mean.
    Results are pre-aggregated to a count per distinct value, and each pass reads only the counts
    of assays that still have outliers. ``rounds`` is the number of passes applied to an assay.
    """
    counts = _count_assay_values(Lab(spark, source, study))
    initial_cols = {"measurements": col("kept"), "rounds": lit(0)}
    stats = stage(
        _compute_statistics(counts, [_ASSAY_COLUMN]).withColumns(initial_cols)
    )
    margin = deviations * _TOLERANCE_FACTOR * col("kept_sd")
    # The limits never widen, so a dropped value cannot be included again in a later pass.
    low = greatest("low", col("mean") - margin)
    high = least("high", col("mean") + margin)
    has_outliers = (low > col("low")) | (high < col("high"))
    within_limits = col("offset").between(col("low"), col("high"))
    for iteration in range(1, max_passes + 1):
        unconverged = stats.filter(has_outliers)
        if unconverged.isEmpty():
            break
        limits = unconverged.select(
            _ASSAY_COLUMN, "measurements", low.alias("low"), high.alias("high")
        )
        inliers = counts.join(broadcast_if_small(limits), _ASSAY_COLUMN).filter(
            within_limits
        )
        trimmed = _compute_statistics(
            inliers, [_ASSAY_COLUMN, "measurements"]
        ).withColumn("rounds", lit(iteration))
        stats = stage(stats.filter(~has_outliers).unionByName(trimmed))
    return stats.select(
        _ASSAY_COLUMN,
        "measurements",
        "kept",
        "rounds",
        "kept_mean",
        "kept_sd",
        "kept_low",
        "kept_high",
    )


def _count_assay_values(lab: Lab) -> DataFrame:
    """Count each distinct value per assay and add its ``offset`` from the approximate median.

    Centering the values near the median keeps the sum of squares numerically stable.
    """
    value = col("result_value_numeric").alias("value")
    values = stage_if_large(
        lookup_assay(lab, measurements(lab)).select(_ASSAY_COLUMN, value).dropna()
    )
    medians = values.groupBy(_ASSAY_COLUMN).agg(
        percentile_approx("value", 0.5, 100).alias("pivot")
    )
    counts = null_safe_join(
        values.groupBy(_ASSAY_COLUMN, "value").count(), medians, [_ASSAY_COLUMN]
    )
    return stage(
        counts.withColumn("offset", (col("value") - col("pivot")).cast("double"))
    )


def _compute_statistics(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute value statistics per group, plus the offsets' ``mean``, ``low`` and ``high``."""
    return counts.groupBy(*keys).agg(*map(expr, _STATISTICS_SQL))

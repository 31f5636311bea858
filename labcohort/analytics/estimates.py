"""Approximate aggregations using fixed-size, mergeable data sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from labcohort.analytics.volumes import get_charges_with_unit
from labcohort.operators.filters import is_in_allowlist
from labcohort.plans.charges import is_cbc, is_micro, tag_charge_kinds
from labcohort.plans.results import measurements, lookup_assay
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.storage.scratch import resolve_output_folder, write_table
from labcohort.study import DEFAULT_STUDY, Study

# 2**14 registers or samples give a 0.8% standard error for distinct counts.
HLL_LG_CONFIG_K = 14
# This sketch size limits the quantile rank error to about 0.1%.
QUANTILE_SKETCH_SIZE = 3_000
QUANTILES = {"q025": 0.025, "q500": 0.5, "q975": 0.975}
SKEW_KEY_COLUMNS = ("patient_id", "encntr_id", "catalog_cd", "patient_fac_cd")

_VALUE_SCALE = 1_000_000


def build_daily_patient_sketches(lab: Lab) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of tested patients for each unit and day."""
    sketch = hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("sketch")
    return get_charges_with_unit(lab).groupBy("unit_cd", RECEIPT_DATE).agg(sketch)


def estimate_patients_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct patients per unit by day, week and overall.

    Weeks start on Monday.
    """
    day = col(RECEIPT_DATE)
    periods = {"day": day, "week": trunc(day, "week"), "all": lit(None).cast("date")}
    return (
        sketches.withColumns(periods)
        .unpivot(["unit_cd", RECEIPT_DATE, "sketch"], list(periods), "grain", "period")
        .groupBy("unit_cd", "grain", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
        .drop("period")
    )


def approx_distinct_patients(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    output: str | None = None,
) -> DataFrame:
    """Write daily patient sketches to ``output`` and estimate distinct patients per period."""
    sketches = build_daily_patient_sketches(Lab(spark, source, study))
    folder = resolve_output_folder(spark, output, "patient_sketches")
    return estimate_patients_by_period(write_table(sketches, folder))


def approx_cohort_overlap(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate patient-days per unit with a CBC order, a microbiology order, and both.

    Units outside the study's allowlist are included because they are candidates for addition.
    """
    lab = Lab(spark, source, study)
    patient_day = xxhash64("patient_id", RECEIPT_DATE)

    def build_sketch(condition: Column) -> Column:
        return theta_sketch_agg(when(condition, patient_day), HLL_LG_CONFIG_K)

    charges = tag_charge_kinds(lab, get_charges_with_unit(lab))
    unit_sketches = charges.groupBy("unit_cd").agg(
        build_sketch(is_cbc()).alias("cbc"), build_sketch(is_micro()).alias("micro")
    )
    cbc_days, micro_days, both_days = map(
        theta_sketch_estimate, ("cbc", "micro", theta_intersection("cbc", "micro"))
    )
    return unit_sketches.select(
        "unit_cd",
        is_in_allowlist("unit_cd", lab.codes("unit")).alias("on_unit_list"),
        cbc_days.alias("cbc_days"),
        micro_days.alias("micro_days"),
        least(both_days, cbc_days, micro_days).alias("both_days"),
    )


def approx_result_quantiles(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the median and central 95% interval of accepted values per assay and instrument.

    Values are scaled to integer millionths for the sketch, so every estimate is an observed value.
    """
    lab = Lab(spark, source, study)
    scaled_value = (col("result_value_numeric") * _VALUE_SCALE).cast("bigint")
    sketches = (
        lookup_assay(lab, measurements(lab))
        .groupBy("task_assay_cd", "service_resource_cd")
        .agg(
            count("*").alias("measurements"),
            kll_sketch_agg_bigint(scaled_value, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_quantile(rank: float) -> Column:
        scaled = kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast(
            "decimal(18,0)"
        )
        return (scaled / _VALUE_SCALE).cast("decimal(18,6)")

    estimates = {name: estimate_quantile(rank) for name, rank in QUANTILES.items()}
    return sketches.withColumns(estimates).drop("sketch")


def approx_heavy_keys(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    columns: Sequence[str] = SKEW_KEY_COLUMNS,
    share: float = 0.01,
) -> DataFrame:
    """Find hot keys that account for at least ``share`` of the charge rows.

    A typical example is the patient ID used for quality control material. A single scan builds a
    frequent-items sketch per column. The frequency error is below ``share / 10``, so every key at
    or above ``share`` is returned, and none below ``share / 2``.
    """
    threshold = 0.75 * share
    k, max_tracked = ceil(2 / share), ceil(40 / share)
    top_k = [
        expr(f"approx_top_k(`{name}`, {k}, {max_tracked})").alias(name)
        for name in columns
    ]
    summary = (
        Lab(spark, source, study)
        .table("charge_event")
        .agg(count("*").alias("rows"), *top_k)
    )
    return (
        summary.unpivot("rows", list(columns), "column_name", "top")
        .select(
            "rows", "column_name", inline("top").alias("key_value", "estimated_rows")
        )
        .filter(
            isnotnull("key_value") & (col("estimated_rows") >= threshold * col("rows"))
        )
        .drop("rows")
    )

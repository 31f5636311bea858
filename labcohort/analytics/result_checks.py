"""Result quality checks: abnormal flags, corrections and patient delta checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from labcohort.functions.results import applicable_bounds
from labcohort.functions.times import seconds_between
from labcohort.operators.joins import null_safe_join
from labcohort.operators.sequences import add_previous_row
from labcohort.operators.sizing import broadcast_if_small
from labcohort.plans.results import (
    RANGE_ID,
    get_accepted_versions,
    get_latest_measurements,
    measurements,
    render_versions,
    lookup_assay,
)
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.study import DEFAULT_STUDY, Study


def abnormal_result_flags(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag each accepted numeric result as low, high or normal against its reference range.

    Missing and inverted ranges are flagged as ``no_range`` and ``bad_range``. Values are compared
    before rounding, and the bounds are inclusive.
    """
    lab = Lab(spark, source, study)
    bounds = applicable_bounds("normal_ind", "normal_low", "normal_high")
    ranges = lab.table("reference_range_factor").select(RANGE_ID, *bounds)
    ranges = broadcast_if_small(ranges.toDF(RANGE_ID, "low_bound", "high_bound"))
    value = col("result_value_numeric")
    low = col("low_bound")
    high = col("high_bound")
    flag = (
        when(low.isNull() & high.isNull(), "no_range")
        .when(low > high, "bad_range")
        .when(value < low, "low")
        .when(value > high, "high")
        .otherwise("normal")
    )
    with_ranges = measurements(lab).join(ranges, RANGE_ID, "left")
    return with_ranges.select("perform_result_id", value, low, high, flag.alias("flag"))


def result_corrections(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return accepted versions whose rendered text differs from the previous accepted version.

    The report includes both versions without indicating which is newer. Changes that disappear
    after rounding are ignored.
    """
    lab = Lab(spark, source, study)
    versions = get_accepted_versions(lab)
    revised_ids = (
        versions.groupBy("result_id").count().filter(col("count") > 1).drop("count")
    )
    rendered = render_versions(
        lab, null_safe_join(versions, lookup_assay(lab, revised_ids), ["result_id"])
    )
    order_cols = ["perform_dt_tm", "perform_result_id"]
    result_texts = rendered.select("result_id", *order_cols, "result_text")
    previous = col("previous")
    return (
        add_previous_row(result_texts, ["result_id"], order_cols, ["result_text"])
        .filter(
            previous.isNotNull() & ~previous.result_text.eqNullSafe(col("result_text"))
        )
        .select(
            "perform_result_id",
            "result_id",
            previous.perform_result_id.alias("previous_version_id"),
            previous.result_text.alias("previous_text"),
            col("result_text").alias("new_text"),
            seconds_between(previous.perform_dt_tm, "perform_dt_tm").alias(
                "seconds_between"
            ),
        )
    )


def result_delta_checks(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each result's change from the previous result for the same patient and assay.

    The value comes from the result's latest measurement. The patient and receipt time come from
    its earliest charge.
    """
    lab = Lab(spark, source, study)
    first_charge = F.min(struct("in_lab_dt_tm", "charge_event_id", "patient_id"))
    first_charges = (
        lab.table("charge_event")
        .filter(isnotnull("patient_id") & isnotnull("in_lab_dt_tm"))
        .groupBy("result_id")
        .agg(first_charge.alias("charge"))
    )
    results = (
        get_latest_measurements(lab)
        .filter(isnotnull("task_assay_cd"))
        .join(first_charges, "result_id")
        .select(
            "result_id",
            "charge.patient_id",
            "task_assay_cd",
            col("charge.in_lab_dt_tm").alias("received_utc"),
            col("latest.value").alias("result_value"),
        )
    )
    partition_cols = ["patient_id", "task_assay_cd"]
    order_cols = ["received_utc", "result_id"]
    previous = col("previous")
    return add_previous_row(
        results, partition_cols, order_cols, ["result_value"]
    ).select(
        *results.columns,
        previous.result_id.alias("previous_result_id"),
        (col("result_value") - previous.result_value).alias("delta"),
        seconds_between(previous.received_utc, "received_utc").alias("seconds_since"),
    )

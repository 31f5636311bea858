"""Filter result versions by status, join them to related tables and format them for display."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit, struct

from labcohort.functions.results import (
    DEFAULT_DECIMALS,
    MAX_DECIMALS,
    NUMERIC_TYPES,
    applicable_bounds,
    format_decimal,
    render_result,
)
from labcohort.functions.text import strip_rich_text
from labcohort.operators.joins import join_sparse_lookup, null_safe_join
from labcohort.operators.sizing import broadcast_if_small, fits_broadcast
from labcohort.plans.charges import join_event_context
from labcohort.plans.dictionary import (
    lookup_code_display,
    lookup_code_meaning,
    filter_accepted_status,
)
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.scratch import resolve_output_folder, write_table
from labcohort.study import DEFAULT_STUDY, Study

RANGE_ID = "reference_range_factor_id"
FORMAT_KEY = ["service_resource_cd", "task_assay_cd"]


def get_accepted_versions(lab: Lab) -> DataFrame:
    """Return all accepted result versions. Later versions do not replace earlier ones."""
    return filter_accepted_status(lab, lab.table("perform_result"))


def get_first_acceptances(lab: Lab) -> DataFrame:
    """Return the time each result was first accepted, as ``result_id`` and ``accepted_utc``."""
    return (
        get_accepted_versions(lab)
        .groupBy("result_id")
        .agg(F.min("perform_dt_tm").alias("accepted_utc"))
    )


def measurements(lab: Lab) -> DataFrame:
    """Return accepted versions with a numeric result type and a non-null numeric value."""
    numeric_types = lab.table(
        "code_value", col("cdf_meaning").isin(*NUMERIC_TYPES)
    ).select(col("code_value").alias("result_type_cd"))
    numeric_versions = get_accepted_versions(lab).filter(
        isnotnull("result_value_numeric")
    )
    return numeric_versions.join(
        broadcast_if_small(numeric_types), "result_type_cd", "left_semi"
    )


def get_latest_measurements(lab: Lab) -> DataFrame:
    """Return the assay and ``latest`` measurement for each measured result in ``lab_result``.

    ``latest`` is a struct of ``perform_dt_tm``, ``perform_result_id`` and ``value``, so it sorts
    chronologically.
    """
    value = col("result_value_numeric").alias("value")
    latest = F.max(struct("perform_dt_tm", "perform_result_id", value)).alias("latest")
    return (
        measurements(lab)
        .groupBy("result_id")
        .agg(latest)
        .join(lab.table("lab_result"), "result_id")
    )


def lookup_assay(lab: Lab, df: DataFrame) -> DataFrame:
    """Add the ``task_assay_cd`` of each row's result; null if the result is missing."""
    return df.join(lab.table("lab_result"), "result_id", "left")


def join_result_chain(
    lab: Lab, charges: DataFrame, reference_ranges: DataFrame
) -> DataFrame:
    """Return one row per charge and accepted result version, with assay and reference range.

    Charges with a missing result or range are dropped. ``reference_ranges`` must contain the range
    ID plus any range columns to include in the output.
    """
    versions = get_accepted_versions(lab).join(
        broadcast_if_small(reference_ranges), RANGE_ID
    )
    # Join the two result tables first. Charges are skewed toward a few IDs, such as 0, so their
    # join is kept separate to let adaptive query execution split the skewed partitions.
    results = versions.join(lab.table("lab_result"), "result_id")
    return null_safe_join(
        charges.filter(isnotnull("result_id")), results, ["result_id"]
    )


def get_plain_text_comments(lab: Lab) -> DataFrame:
    """Return all stored comments as plain text, with columns ``long_text_id`` and ``note``."""
    return lab.table("text_store").select(
        "long_text_id", strip_rich_text("long_text").alias("note")
    )


def lookup_plain_text(lab: Lab, versions: DataFrame) -> DataFrame:
    """Add each version's comment as ``note``; null if it has none.

    Most versions have no comment. If the comments table is too large to broadcast, only versions
    with a non-null, non-zero comment ID are shuffled.
    """
    comments = get_plain_text_comments(lab)
    join_key = "long_text_id"
    if fits_broadcast(comments):
        return join_sparse_lookup(
            versions, comments, join_key, spread_by="perform_result_id"
        )
    is_unset = coalesce(join_key, lit(0)) == 0
    with_comments = join_sparse_lookup(
        versions.filter(~is_unset), comments, join_key, spread_by="perform_result_id"
    )
    zero_id_comment = broadcast(comments.filter(col(join_key) == 0))
    return with_comments.unionByName(
        versions.filter(is_unset).join(zero_id_comment, join_key, "left")
    )


def get_valid_formats(lab: Lab) -> DataFrame:
    """Return the ``result_format`` rows whose ``decimals`` is within the supported range."""
    return lab.table("result_format").filter(col("decimals").between(0, MAX_DECIMALS))


def lookup_decimals(lab: Lab, df: DataFrame) -> DataFrame:
    """Add the ``decimals`` configured for each row's instrument and assay, or the default."""
    joined = df.join(broadcast_if_small(get_valid_formats(lab)), FORMAT_KEY, "left")
    return joined.fillna({"decimals": DEFAULT_DECIMALS})


def format_measurement(lab: Lab, versions: DataFrame) -> DataFrame:
    """Add ``decimals`` and the formatted ``value_text``. Requires ``task_assay_cd``."""
    value_text = format_decimal("result_value_numeric", "decimals")
    return lookup_decimals(lab, versions).withColumn("value_text", value_text)


def render_versions(lab: Lab, versions: DataFrame) -> DataFrame:
    """Add ``type_meaning`` and the display value ``result_text``. Requires ``task_assay_cd``."""
    df = format_measurement(lab, lookup_plain_text(lab, versions))
    df = lookup_code_meaning(lab, df, {"result_type_cd": "type_meaning"})
    df = lookup_code_display(lab, df, {"result_code_set_cd": "finding"})
    result_text = render_result(
        "type_meaning", "note", "value_text", "finding", lab.study.zone
    )
    return df.select(
        *versions.columns, "type_meaning", result_text.alias("result_text")
    )


def format_reference_ranges(lab: Lab) -> DataFrame:
    """Return each range's ID and bounds, formatted to its own instrument and assay precision."""
    low, high = applicable_bounds("normal_ind", "normal_low", "normal_high")
    ranges = lab.table("reference_range_factor").withColumns({"low": low, "high": high})
    return lookup_decimals(lab, ranges).select(
        RANGE_ID,
        format_decimal("low", "decimals").alias("reference_low"),
        format_decimal("high", "decimals").alias("reference_high"),
    )


def plain_text(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return all stored result comments with rich-text markup stripped."""
    return get_plain_text_comments(Lab(spark, source, study))


def reference_bounds(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the formatted low and high bounds of every reference range, where applicable."""
    return format_reference_ranges(Lab(spark, source, study))


def formatted_measurements(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Format every numeric value to its instrument's precision, regardless of status or type."""
    lab = Lab(spark, source, study)
    numeric_versions = lab.table("perform_result").filter(
        isnotnull("result_value_numeric")
    )
    formatted = format_measurement(lab, lookup_assay(lab, numeric_versions))
    return formatted.select("perform_result_id", "decimals", "value_text")


def rendered_results(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Render every result version as report text: a number, word, comment, date or code."""
    lab = Lab(spark, source, study)
    rendered = render_versions(lab, lookup_assay(lab, lab.table("perform_result")))
    return rendered.select("perform_result_id", "type_meaning", "result_text")


def accepted_result_chain(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    output: str | None = None
) -> DataFrame:
    """Write a denormalized table of accepted versions with charge, patient, unit and range data.

    No time window or code list filter is applied, so any study can use it as a base table.
    ``output`` must not already exist.
    """
    lab = Lab(spark, source, study)
    bound_cols = ("normal_ind", "normal_low", "normal_high")
    charges = lab.table("charge_event").select(
        "charge_event_id", "patient_id", "encntr_id", "result_id", "in_lab_dt_tm"
    )
    ranges = lab.table("reference_range_factor").select(RANGE_ID, *bound_cols)
    denormalized = join_result_chain(
        lab, join_event_context(lab, charges.distinct()), ranges
    ).select(
        "charge_event_id",
        "perform_result_id",
        "result_id",
        "person_id",
        "unit_cd",
        "task_assay_cd",
        "service_resource_cd",
        "in_lab_dt_tm",
        "result_value_numeric",
        *bound_cols,
    )
    return write_table(
        denormalized, resolve_output_folder(spark, output, "accepted_result_chain")
    )

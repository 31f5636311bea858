"""Code dictionary lookups. Each code has one entry, so these joins never duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labcohort.operators.filters import filter_code_set
from labcohort.operators.sizing import broadcast_if_small
from labcohort.sources.lab import Lab


def lookup_code_display(
    lab: Lab, df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Add each code column's display text as the mapped output column; null for unknown codes."""
    return _lookup_codes(lab, df, column_map, "display")


def lookup_code_meaning(
    lab: Lab, df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Add each code column's fixed meaning as the mapped output column; null for unknown codes."""
    return _lookup_codes(lab, df, column_map, "cdf_meaning")


def get_accepted_statuses(lab: Lab) -> DataFrame:
    """Return a lookup table of accepted statuses: ``result_status_cd`` and meaning (``status``)."""
    study = lab.study
    codes = filter_code_set(
        lab.table("code_value"), study.status_code_set, study.accepted_meanings
    )
    return broadcast_if_small(
        codes.select(
            col("code_value").alias("result_status_cd"),
            col("cdf_meaning").alias("status"),
        )
    )


def filter_accepted_status(lab: Lab, versions: DataFrame) -> DataFrame:
    """Keep the result versions whose status is accepted."""
    return versions.join(get_accepted_statuses(lab), "result_status_cd", "left_semi")


def _lookup_codes(
    lab: Lab, df: DataFrame, column_map: Mapping[str, str], value_col: str
) -> DataFrame:
    # Every join uses the same two columns, so Spark broadcasts them once.
    dictionary = broadcast_if_small(
        lab.table("code_value").select("code_value", value_col)
    )
    for code_col, output_col in column_map.items():
        lookup_df = dictionary.toDF("_code", output_col)
        df = df.join(lookup_df, col(code_col) == col("_code"), "left").drop("_code")
    return df

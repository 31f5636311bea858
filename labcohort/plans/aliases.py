"""Point-in-time lookups of person identifiers (aliases).

An alias is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Overlaps are resolved
by latest start, then greatest value.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from labcohort.functions.times import now, timestamp
from labcohort.operators.joins import null_safe_join
from labcohort.operators.periods import period_contains
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.study import DEFAULT_STUDY, Study

MRN = "MRN"


def get_aliases_by_type(lab: Lab, alias_type: str = MRN) -> DataFrame:
    """Return the alias records of the given type that have a non-null value."""
    aliases = lab.table("alias_history", col("alias_type") == alias_type)
    return aliases.dropna(subset="alias_value").select(
        "person_id", "alias_value", "valid_from", "valid_to"
    )


def is_placeholder_mrn(mrn: str) -> Column:
    """Return whether an MRN is all zeros, the placeholder registration enters for a missing MRN."""
    return col(mrn).rlike(r"\A0+\z")


def get_aliases_as_of(
    aliases: DataFrame, as_of: Column, name: str = "mrn"
) -> DataFrame:
    """Return one row per person with an alias valid at the constant UTC timestamp ``as_of``.

    ``candidates`` is the number of that person's alias records valid at that time.
    """
    valid_aliases = aliases.filter(_is_valid_at(as_of))
    return valid_aliases.groupBy("person_id").agg(
        _latest_alias_value().alias(name), count("*").alias("candidates")
    )


def lookup_alias_as_of(
    df: DataFrame, aliases: DataFrame, time_col: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Add ``mrn``, the alias of ``person_id`` as of each row's ``time_col``; null if there is none.

    The alias is resolved once per person and timestamp, which suits timestamps shared by many rows,
    such as launch times. For per-row timestamps, use ``operators.periods.lookup_value_as_of``.
    ``keys_df`` can be a cheaper DataFrame that contains every person and timestamp pair in ``df``.
    """
    keys = ["person_id", time_col]
    distinct_keys = (df if keys_df is None else keys_df).select(*keys).distinct()
    valid_aliases = null_safe_join(distinct_keys, aliases, ["person_id"]).filter(
        _is_valid_at(col(time_col))
    )
    return null_safe_join(
        df,
        valid_aliases.groupBy(*keys).agg(_latest_alias_value().alias("mrn")),
        keys,
        "left",
    )


def mrn_in_force(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    at_utc: datetime | None = None,
) -> DataFrame:
    """Return each person's MRN and number of candidate records as of ``at_utc`` (default: now)."""
    lab = Lab(spark, source, study)
    active_mrns = get_aliases_as_of(
        get_aliases_by_type(lab), timestamp(at_utc or now("UTC"))
    )
    persons = lab.table("person").select("person_id")
    return persons.join(active_mrns, "person_id", "left").fillna({"candidates": 0})


def _is_valid_at(as_of: Column) -> Column:
    return period_contains(col("valid_from"), col("valid_to"), as_of)


def _latest_alias_value() -> Column:
    return F.max(struct("valid_from", "alias_value"))["alias_value"]

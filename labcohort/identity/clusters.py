"""Cluster registrations that share an MRN and likely belong to the same patient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, least

from labcohort.operators.components import connected_components
from labcohort.operators.joins import null_safe_join
from labcohort.plans.aliases import get_aliases_by_type, is_placeholder_mrn
from labcohort.plans.charges import is_cbc, is_micro, receipts
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.study import DEFAULT_STUDY, Study


def get_valid_mrns(lab: Lab) -> DataFrame:
    """Return ``person_id`` and ``alias_value`` of all non-placeholder MRNs of known persons.

    Includes both current and historical MRNs.
    """
    mrns = get_aliases_by_type(lab).filter(~is_placeholder_mrn("alias_value"))
    return mrns.select("person_id", "alias_value").join(
        lab.table("person"), "person_id", "left_semi"
    )


def build_identity_links(lab: Lab) -> DataFrame:
    """Return ``person_id`` and ``cluster_id`` for each person linked to one with a smaller id."""
    mrns = get_valid_mrns(lab)
    # Linking each holder of an MRN to the smallest person id connects them without a self-join.
    min_person_ids = mrns.groupBy("alias_value").agg(
        F.min("person_id").alias("first_holder")
    )
    edges = null_safe_join(mrns, min_person_ids, ["alias_value"])
    return connected_components(edges, "person_id", "first_holder").toDF(
        "person_id", "cluster_id"
    )


def add_cluster_id(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``cluster_id``, the smallest person id in the cluster of each row's person."""
    joined = df.join(links, "person_id", "left")
    return joined.withColumn("cluster_id", coalesce("cluster_id", "person_id"))


def patient_identity_clusters(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Assign each person to an identity cluster, linking transitively through shared MRNs."""
    lab = Lab(spark, source, study)
    links = build_identity_links(lab)
    cluster_sizes = links.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    persons = add_cluster_id(lab.table("person").select("person_id"), links)
    return null_safe_join(persons, cluster_sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )


def identity_cohort_days(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find days on which a patient had both specimen types in a unit, across all registrations.

    ``recovered`` flags days that the report misses because no single registration had both.
    """
    lab = Lab(spark, source, study)
    per_person = (
        receipts(lab)
        .groupBy("person_id", "unit_cd", col(RECEIPT_DATE).alias("local_date"))
        .agg(count_if(is_cbc()).alias("cbc"), count_if(is_micro()).alias("micro"))
    )
    return (
        add_cluster_id(per_person, build_identity_links(lab))
        .groupBy("cluster_id", "unit_cd", "local_date")
        .agg(
            F.sum("cbc").alias("cbc_receipts"),
            F.sum("micro").alias("micro_receipts"),
            count("*").alias("persons"),
            bool_and(least("cbc", "micro") == 0).alias("recovered"),
        )
        .filter(least("cbc_receipts", "micro_receipts") > 0)
    )

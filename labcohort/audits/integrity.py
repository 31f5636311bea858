"""Audits of referential integrity and of the study's manually maintained allowlists."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from labcohort.operators.joins import join_sparse_lookup
from labcohort.operators.sizing import broadcast_if_small
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import id_column
from labcohort.sources.tables import Source
from labcohort.study import CBC, DEFAULT_STUDY, MICRO, Study

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "charge_event": {
        "patient_id": "person",
        "encntr_id": "encounter",
        "result_id": "lab_result",
        "catalog_cd": "code_value",
    },
    "perform_result": {
        "result_id": "lab_result",
        "reference_range_factor_id": "reference_range_factor",
        "long_text_id": "text_store",
        "result_status_cd": "code_value",
        "result_type_cd": "code_value",
    },
    "encounter": {"loc_nurse_unit_cd": "code_value"},
    "lab_result": {"task_assay_cd": "code_value"},
}

# Code domain -> (charge column holding the code, allowlists it is checked against).
CODE_DOMAINS = {
    "procedure": ("catalog_cd", (CBC, MICRO)),
    "facility": ("patient_fac_cd", ("facility",)),
    "unit": ("unit_cd", ("unit",)),
    "assay": ("task_assay_cd", ("assay",)),
}


def broken_reference_audit(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the rows with a null, zero or dangling value for each foreign key.

    These rows are either dropped by the report's joins or left blank by its lookups.
    """
    lab = Lab(spark, source, study)
    fk_counts = _union_by_name(
        [_get_foreign_key_values(lab, table) for table in FOREIGN_KEYS]
    )
    fk_counts = fk_counts.groupBy("link", "target", "value").agg(
        F.sum("rows").alias("rows")
    )
    targets = sorted(
        {target for columns in FOREIGN_KEYS.values() for target in columns.values()}
    )
    primary_keys = _union_by_name(
        [
            lab.table(name).select(
                lit(name).alias("target"), col(id_column(name)).alias("value")
            )
            for name in targets
        ]
    ).withColumn("found", lit(True))
    is_dangling = (col("value") != 0) & isnull("found")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        fk_counts.join(primary_keys, ["target", "value"], "left")
        .groupBy("link")
        .agg(
            F.sum("rows").alias("total_rows"),
            count_rows_where(isnull("value")).alias("null_rows"),
            count_rows_where(col("value") == 0).alias("zero_rows"),
            count_rows_where(is_dangling).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_values"),
        )
    )


def allowlist_usage_audit(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count allowlist entries and charges for every code that is allowlisted or in use.

    This reveals unused allowlist entries and frequently used codes missing from the allowlists.
    """
    lab = Lab(spark, source, study)
    charges = lab.table("charge_event").select(
        "charge_event_id",
        "posted_dt_tm",
        "encntr_id",
        "result_id",
        "catalog_cd",
        "patient_fac_cd",
    )
    with_unit = charges.distinct().join(lab.units(), "encntr_id", "left")
    with_assay = join_sparse_lookup(
        with_unit, lab.table("lab_result"), "result_id", "charge_event_id"
    )
    domain_cols = [
        col(column).alias(domain) for domain, (column, _) in CODE_DOMAINS.items()
    ]
    used_codes = with_assay.unpivot("posted_dt_tm", domain_cols, "code_domain", "code")

    list_name = col("list_name")
    code_domain = coalesce(
        *[
            when(list_name.isin(*lists), domain)
            for domain, (_, lists) in CODE_DOMAINS.items()
        ]
    )
    allowlist_codes = lab.table("study_code").select(
        "list_name", code_domain.alias("code_domain"), col("code_value").alias("code")
    )
    codes = (
        used_codes.unionByName(allowlist_codes, allowMissingColumns=True)
        .dropna(subset=["code_domain", "code"])
        .groupBy("code_domain", "code")
        .agg(
            count("list_name").alias("list_entries"),
            count("posted_dt_tm").alias("charges"),
            F.max("posted_dt_tm").alias("last_posted"),
        )
    )
    dictionary = broadcast_if_small(lab.table("code_value").select("code_value"))
    joined = codes.join(dictionary, col("code") == col("code_value"), "left")
    return joined.select(*codes.columns, isnotnull("code_value").alias("in_dictionary"))


def _get_foreign_key_values(lab: Lab, table: str) -> DataFrame:
    """Unpivot the table's foreign keys to one row per source row and key.

    A zero-weight placeholder row per key ensures that it is reported even if the table is empty.
    """

    def unpivot_keys(weight: int) -> Column:
        entries = [
            struct(
                lit(f"{table}.{column}").alias("link"),
                lit(target).alias("target"),
                (col(column) if weight else lit(None).cast("bigint")).alias("value"),
                lit(weight).alias("rows"),
            )
            for column, target in FOREIGN_KEYS[table].items()
        ]
        return inline(array(*entries))

    placeholders = lab.spark.range(1, numPartitions=1).select(unpivot_keys(0))
    return lab.table(table).select(unpivot_keys(1)).unionByName(placeholders)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)

"""Source table schemas. Ids exceed 32 bits; timestamps are UTC, typed as ``timestamp_ntz``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

SCHEMAS: Mapping[str, Columns] = {
    "charge_event": {
        "charge_event_id": "bigint",
        "patient_id": "bigint",
        "encntr_id": "bigint",
        "result_id": "bigint",
        "accession_nbr": "string",
        "in_lab_dt_tm": "timestamp_ntz",
        "catalog_cd": "bigint",
        "activity_type_cd": "bigint",
        "patient_fac_cd": "bigint",
        "posted_dt_tm": "timestamp_ntz",
    },
    "person": {"person_id": "bigint", "name_full_formatted": "string"},
    "encounter": {"encntr_id": "bigint", "loc_nurse_unit_cd": "bigint"},
    "lab_result": {"result_id": "bigint", "task_assay_cd": "bigint"},
    "perform_result": {
        "perform_result_id": "bigint",
        "result_id": "bigint",
        "result_status_cd": "bigint",
        "result_type_cd": "bigint",
        "reference_range_factor_id": "bigint",
        "service_resource_cd": "bigint",
        "long_text_id": "bigint",
        "result_value_alpha": "string",
        "result_value_numeric": "decimal(18,6)",
        "result_value_dt_tm": "timestamp_ntz",
        "ascii_text": "string",
        "result_code_set_cd": "bigint",
        "perform_dt_tm": "timestamp_ntz",
    },
    "alias_history": {
        "alias_id": "bigint",
        "person_id": "bigint",
        "alias_type": "string",
        "alias_value": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    "text_store": {"long_text_id": "bigint", "long_text": "string"},
    "code_value": {
        "code_value": "bigint",
        "code_set": "int",
        "cdf_meaning": "string",
        "display": "string",
    },
    "reference_range_factor": {
        "reference_range_factor_id": "bigint",
        "normal_ind": "int",
        "normal_low": "decimal(18,6)",
        "normal_high": "decimal(18,6)",
        "service_resource_cd": "bigint",
        "task_assay_cd": "bigint",
    },
    "result_format": {
        "service_resource_cd": "bigint",
        "task_assay_cd": "bigint",
        "decimals": "int",
    },
    "study_code": {"list_name": "string", "code_value": "bigint"},
    "report_run": {
        "run_id": "bigint",
        "launched_at": "string",
        "entry_point": "string",
        "recipients": "array<string>",
    },
    "person_birth": {"person_id": "bigint", "birth_date": "date"},
    "person_pair_review": {
        "review_id": "bigint",
        "person_id": "bigint",
        "other_person_id": "bigint",
        "verdict": "string",
        "reviewed_dt_tm": "timestamp_ntz",
    },
}

# The study and the records office own two tables each; the laboratory system exports the rest.
STUDY_TABLES = ("study_code", "report_run")
RECORDS_TABLES = ("person_birth", "person_pair_review")
LABORATORY_TABLES = tuple(
    name for name in SCHEMAS if name not in STUDY_TABLES + RECORDS_TABLES
)

# Local date on which a charge was received. Stored charge tables are partitioned by it.
RECEIPT_DATE = "receipt_date"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has an incompatible type."""


def tag_receipt_date_zone(charges: DataFrame, zone: str | None) -> DataFrame:
    """Record the time zone of ``receipt_date``, if known, in its column metadata."""
    return charges.withMetadata(RECEIPT_DATE, {} if zone is None else {"zone": zone})


def id_column(table: str) -> str:
    """Return the key column that other tables use to reference this table."""
    return next(iter(SCHEMAS[table]))


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the given columns, in order, cast to their declared types."""
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()]
    return spark.range(0).selectExpr(*null_exprs).limit(0)

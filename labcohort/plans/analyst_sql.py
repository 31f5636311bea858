"""Run analyst-written report SQL with UDFs that mirror the laboratory database's functions.

Spark inlines these SQL UDFs, so each lookup is planned as a join:

- ``lab_accession(raw)``: format an accession number as printed on the specimen tube.
- ``lab_alias(type, person_id, utc)``: look up the identifier of that type valid at a timestamp.
- ``lab_display(code)`` and ``lab_meaning(code)``: look up a code's display text and fixed meaning.
- ``lab_plain_text(long_text_id)``: look up a comment with its markup stripped.
- ``lab_number(instrument, assay, value)``: format a number at the instrument's precision.
- ``lab_to_local(utc)`` and ``lab_to_utc(local)``: convert between UTC and the lab's time zone.

Spark does not allow SQL UDFs in ``ORDER BY``: alias the call in ``SELECT`` and sort by the alias.
``VERSIONS_IN_PERIOD_SQL`` shows how to query the growing alias and comment tables efficiently.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from labcohort.functions.results import DEFAULT_DECIMALS, format_decimal_sql
from labcohort.functions.text import ACCESSION_SEGMENTS
from labcohort.plans.results import get_plain_text_comments, get_valid_formats
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import LABORATORY_TABLES, SCHEMAS, to_ddl
from labcohort.sources.tables import Source
from labcohort.study import DEFAULT_STUDY, MICRO, Study

SQL_TABLES = (*LABORATORY_TABLES, "study_code")

# Resolve MRNs once per patient rather than per charge. Most result versions have long_text_id 0,
# so look up that key once, separately, to avoid skew from shuffling them all to one task.
VERSIONS_IN_PERIOD_SQL = """
WITH received AS (
    SELECT DISTINCT charge_event_id, patient_id, result_id, accession_nbr, in_lab_dt_tm, catalog_cd
    FROM charge_event
    WHERE result_id IS NOT NULL
      AND in_lab_dt_tm BETWEEN lab_to_utc(:start_date) AND lab_to_utc(:end_date)
), holder AS (
    SELECT patient_id, lab_alias('MRN', patient_id, lab_to_utc(:end_date)) AS mrn
    FROM (SELECT DISTINCT person_id AS patient_id FROM alias_history)
), charge AS (
    SELECT received.*, mrn
    FROM received LEFT JOIN holder ON received.patient_id <=> holder.patient_id
), comment_0 AS (
    SELECT lab_plain_text(long_text_id) AS note FROM text_store WHERE long_text_id = 0
), annotated AS (
    SELECT *, lab_plain_text(long_text_id) AS note FROM perform_result WHERE long_text_id <> 0
    UNION ALL
    SELECT *, if(long_text_id = 0, (SELECT max(note) FROM comment_0), NULL) AS note
    FROM perform_result WHERE long_text_id = 0 OR long_text_id IS NULL
), version AS (
    SELECT * FROM annotated JOIN lab_result USING (result_id)
)
SELECT charge_event_id,
       perform_result_id,
       lab_accession(accession_nbr) AS accession,
       mrn,
       lab_to_local(in_lab_dt_tm) AS received_local,
       lab_display(catalog_cd) AS order_procedure,
       lab_meaning(result_type_cd) AS type_meaning,
       note,
       lab_number(service_resource_cd, task_assay_cd, result_value_numeric) AS value_text
FROM charge JOIN version USING (result_id)
"""

CHARGES_PER_DAY_SQL = """
SELECT local_date, catalog_cd, lab_display(catalog_cd) AS order_procedure, charges
FROM (
    SELECT CAST(lab_to_local(in_lab_dt_tm) AS DATE) AS local_date, catalog_cd,
           count(DISTINCT charge_event_id) AS charges
    FROM charge_event
    WHERE in_lab_dt_tm BETWEEN lab_to_utc(:start) AND lab_to_utc(:end)
    GROUP BY ALL
)
"""

# At most one row per unit, procedure and day, so a single-partition row_number() window is safe.
ORDER_CENSUS_SQL = """
WITH orders AS (
    SELECT DISTINCT person_id, accession_nbr, lab_to_local(in_lab_dt_tm) AS received_local,
           catalog_cd, loc_nurse_unit_cd, activity_type_cd
    FROM charge_event
    JOIN encounter USING (encntr_id)
    JOIN person ON person_id <=> patient_id
    WHERE in_lab_dt_tm BETWEEN lab_to_utc(:start_date) AND lab_to_utc(:end_date)
      AND catalog_cd IN (SELECT code_value FROM study_code WHERE list_name = :procedure_list)
      AND loc_nurse_unit_cd IN (SELECT code_value FROM study_code WHERE list_name = 'unit')
      AND (patient_fac_cd IS NULL
           OR patient_fac_cd IN (SELECT code_value FROM study_code WHERE list_name = 'facility'))
), census AS (
    SELECT lab_display(loc_nurse_unit_cd) AS pt_location,
           lab_display(catalog_cd) AS order_procedure,
           CAST(received_local AS DATE) AS local_date,
           count(*) AS orders,
           count(DISTINCT person_id) AS patients,
           min(received_local) AS first_received_local
    FROM orders
    GROUP BY pt_location, order_procedure, local_date
)
SELECT row_number() OVER (ORDER BY pt_location, order_procedure, local_date) - 1L AS row_index, *
FROM census
ORDER BY pt_location, order_procedure, local_date
"""


def register_sql_functions(lab: Lab) -> None:
    """Register the SQL UDFs in the session, using this laboratory's tables and time zone."""
    lookup_views = {
        "labcohort_codes": lab.table("code_value"),
        "labcohort_aliases": lab.table("alias_history").dropna(subset="alias_value"),
        "labcohort_notes": get_plain_text_comments(lab),
        "labcohort_formats": get_valid_formats(lab),
    }
    for view_name, df in lookup_views.items():
        df.createOrReplaceTempView(view_name)
    for definition in _build_function_definitions(lab.study.zone):
        lab.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def run_parameterized_query(
    lab: Lab, sql: str, params: Mapping[str, Any], tables: Iterable[str] = SQL_TABLES
) -> DataFrame:
    """Register the SQL UDFs and a same-named temp view for each of ``tables``, then run the query.

    ``params`` are bound to the ``:name`` markers and never interpolated into the SQL. A
    ``datetime`` is bound as a string so that it is not interpreted in the session time zone.
    The ``study_code`` view uses the study's own code lists if it defines any.
    """
    for table_name in tables:
        df = (
            _build_study_codes(lab)
            if table_name == "study_code"
            else lab.table(table_name)
        )
        df.createOrReplaceTempView(table_name)
    register_sql_functions(lab)
    bind_params = {
        name: value.isoformat(" ") if isinstance(value, datetime) else value
        for name, value in params.items()
    }
    try:
        return lab.spark.sql(sql, args=bind_params)
    except AnalysisException as error:
        if error.getCondition() != "UNSUPPORTED_SQL_UDF_USAGE":
            raise
        raise ValueError(
            "Spark cannot call a helper in ORDER BY or a similar clause. Select it under a name and"
            " use that: SELECT lab_display(code) AS shown ... ORDER BY shown"
        ) from error


def report_sql_with_helpers(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    start_date: datetime,
    end_date: datetime,
) -> DataFrame:
    """Return all result versions for charges received in a local time range, decoded with UDFs."""
    return run_parameterized_query(
        Lab(spark, source, study),
        VERSIONS_IN_PERIOD_SQL,
        {"start_date": start_date, "end_date": end_date},
        tables=(
            "charge_event",
            "lab_result",
            "perform_result",
            "alias_history",
            "text_store",
        ),
    )


def study_census_sql(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    start_date: datetime,
    end_date: datetime,
    procedure_list: str = MICRO,
) -> DataFrame:
    """Count the study's orders and patients in a local time range.

    Results are grouped and sorted by location, procedure and local date.
    """
    return run_parameterized_query(
        Lab(spark, source, study),
        ORDER_CENSUS_SQL,
        {
            "start_date": start_date,
            "end_date": end_date,
            "procedure_list": procedure_list,
        },
        tables=("charge_event", "person", "encounter", "study_code"),
    )


def daily_procedure_counts(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Count charges per local date and procedure in a local time range, using parameterized SQL."""
    lab = Lab(spark, source, study)
    return run_parameterized_query(
        lab, CHARGES_PER_DAY_SQL, {"start": start, "end": end}, ["charge_event"]
    )


def _build_study_codes(lab: Lab) -> DataFrame:
    if lab.study.code_lists is None:
        return lab.table("study_code")
    rows = [
        (name, code) for name, codes in lab.study.code_lists.items() for code in codes
    ]
    return lab.spark.createDataFrame(rows, to_ddl(SCHEMAS["study_code"]))


def _build_function_definitions(zone: str) -> list[str]:
    """Return the SQL UDF definitions, which are written to produce specific query plans.

    - Each lookup uses an aggregate, even for a single row. Spark runs a non-aggregated subquery
      as a nested loop join once its table is too large to broadcast.
    - ``<=>`` gives a lookup on a growing table its own shuffle, so that a skewed key can be split.
    - ``person_id + 0`` makes Spark resolve aliases only for the requested (person, timestamp)
      pairs. With the bare column it would compare every alias against every timestamp.
    """
    segments_sql = ", '-', ".join(
        f"substr(raw, {start}, {size})" for start, size in ACCESSION_SEGMENTS
    )
    formatted_amount_sql = format_decimal_sql(
        "amount", f"coalesce(places, {DEFAULT_DECIMALS})"
    )
    return [
        f"lab_accession(raw STRING) RETURNS STRING RETURN concat({segments_sql})",
        """lab_alias(wanted STRING, holder BIGINT, instant TIMESTAMP_NTZ) RETURNS STRING
           RETURN SELECT max(struct(valid_from, alias_value)).alias_value
                  FROM labcohort_aliases
                  WHERE person_id + 0 = holder AND alias_type = wanted AND valid_from <= instant
                    AND (valid_to IS NULL OR valid_to > instant)""",
        """lab_display(code BIGINT) RETURNS STRING
           RETURN SELECT max(display) FROM labcohort_codes WHERE code_value = code""",
        """lab_meaning(code BIGINT) RETURNS STRING
           RETURN SELECT max(cdf_meaning) FROM labcohort_codes WHERE code_value = code""",
        """lab_plain_text(text_id BIGINT) RETURNS STRING
           RETURN SELECT max(note) FROM labcohort_notes WHERE long_text_id <=> text_id""",
        f"labcohort_printed(amount DECIMAL(18,6), places INT) RETURNS STRING RETURN {formatted_amount_sql}",
        """labcohort_decimals(instrument BIGINT, assay BIGINT) RETURNS INT
           RETURN SELECT max(decimals) FROM labcohort_formats
                  WHERE service_resource_cd = instrument AND task_assay_cd = assay""",
        """lab_number(instrument BIGINT, assay BIGINT, amount DECIMAL(18,6)) RETURNS STRING
           RETURN labcohort_printed(amount, labcohort_decimals(instrument, assay))""",
        f"""lab_to_local(instant TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
            RETURN convert_timezone('UTC', '{zone}', instant)""",
        f"""lab_to_utc(clock TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
            RETURN convert_timezone('{zone}', 'UTC', clock)""",
    ]

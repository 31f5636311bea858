"""Ingestion of charges exported as CSV files.

The export has a header, writes ids and codes like ``4000000000001.00`` and nulls as empty fields,
and does not trim text. Files are read line by line, so they can be split across any number of
tasks and a malformed record does not affect other records. The few multiline records (those with
a quoted line break) are reassembled afterwards from the lines that fail to parse on their own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    every,
    expr,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
)

from labcohort.operators.joins import null_safe_join
from labcohort.operators.sequences import add_running_aggregates, max_before
from labcohort.sources.schemas import SCHEMAS, SchemaError
from labcohort.storage.scratch import stage, staging_scope
from labcohort.storage.store import Store, Table

OK = "ok"
# Size limit for a multiline record. Above it, the lines are quarantined individually.
MAX_RECORD_CHARS = 1 << 20

_CHARGE = SCHEMAS["charge_event"]
_POSTED_DATE = "posted_date"
_DESTINATION = "destination"
_POSTING_ORDER = ("posted_dt_tm", "charge_event_id")
_VALIDATED_COLUMNS = {
    **_CHARGE,
    "copies": "bigint",
    "verdict": "string",
    _POSTED_DATE: "date",
}
ACCEPTED = Table(
    "accepted", _VALIDATED_COLUMNS, ("charge_event_id",), partition_by=(_POSTED_DATE,)
)
QUARANTINED = Table(
    "quarantined",
    _VALIDATED_COLUMNS,
    ("charge_event_id",),
    partition_by=(_POSTED_DATE,),
)
UNREADABLE = Table(
    "unreadable", {"raw_text": "string", "copies": "bigint"}, key=("raw_text",)
)

_HEADER = ",".join(_CHARGE)
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
# Matches four ids, then the accession (the only string field) with its quote unclosed at line end.
_UNCLOSED_RECORD_PATTERN = r'\A(?:(?:[^",]*+|"[^"]*+"),){4}"(?:[^"]++|"")*+\z'
_LINE_POSITION = ("block", "number")


def read_charge_files(
    spark: SparkSession, location: str, *, counted: bool = True
) -> DataFrame:
    """Read deduplicated records with the declared charge columns and a count of ``copies``.

    A malformed line has ``raw_text`` set and null charge columns. Blank lines are skipped, and a
    mismatched header raises ``SchemaError``. Records are range-partitioned by posting time, so the
    shuffle that counts duplicates also clusters each date into a few partitions.

    If ``counted`` is false, duplicates are kept and ``destination`` names each row's target table.
    Filtering on that column prunes the other tables' partitions.
    """
    lines = spark.read.text(location, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
    )
    source_line = when(isnotnull("raw_text"), struct(*lines.columns)).alias("line")
    parsed = stage(
        _parse_records(lines).select(*_CHARGE, source_line, _destination_table()),
        _DESTINATION,
    )
    is_parsed = col(_DESTINATION) != UNREADABLE.name
    records = (
        parsed.filter(is_parsed)
        .drop("line")
        .withColumn("raw_text", lit(None).cast("string"))
    )

    unparsed = parsed.filter(~is_parsed).select("line.*")
    normalized_line = lower(translate("value", '"\r', ""))
    unparsed = unparsed.filter(normalized_line != _HEADER)
    if not unparsed.isEmpty():
        for header in unparsed.filter(
            normalized_line.rlike(r"\A(\w+,)*charge_event_id(,\w+)*\z")
        ).take(1):
            raise SchemaError(
                f"{header.file} has the header {header.value!r}, not {_HEADER!r}"
            )
        reparsed = _parse_records(
            _merge_multiline_records(unparsed).filter(~col("value").isin("", "\r"))
        )
        records = records.unionByName(
            stage(reparsed.select(*_CHARGE, "raw_text", _destination_table()))
        )
    return (
        _deduplicate_with_counts(
            records.drop(_DESTINATION), *_POSTING_ORDER, "raw_text"
        )
        if counted
        else records
    )


def verdict() -> Column:
    """Return ``ok`` if a charge can identify a specimen, otherwise its first validation error."""

    def is_null_or_zero(name: str) -> Column:
        return zeroifnull(name) == 0

    return (
        when(is_null_or_zero("patient_id"), "no_patient")
        .when(is_null_or_zero("encntr_id"), "no_encounter")
        .when(is_null_or_zero("catalog_cd"), "no_procedure")
        .when(isnull("in_lab_dt_tm"), "not_received")
        .when(col("in_lab_dt_tm") > col("posted_dt_tm"), "future_receipt")
        .when(col("accession_nbr").rlike(r"\A[0-9]{15}\z"), OK)
        .otherwise("bad_accession")
    )


def ingest_charge_files(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Route the files' records to a store's accepted, quarantined and unreadable tables.

    Ingestion is idempotent: each charge is stored once, with its number of ``copies`` in the batch
    that first contained it. Only the store's partitions for the incoming posting dates are read.
    Returns all accepted and quarantined charges.
    """
    store = Store(spark, output)
    with staging_scope(spark), store.step() as step:
        records = read_charge_files(spark, location, counted=False)
        posted_date = col("posted_dt_tm").cast("date").alias(_POSTED_DATE)
        partitions = ACCEPTED.partitions_of(
            records.filter(isnull("raw_text")).select(posted_date)
        )

        def prepare_write(table: Table) -> tuple:
            charges = records.filter(col(_DESTINATION) == table.name).select(*_CHARGE)
            charges = _deduplicate_with_counts(charges, *_POSTING_ORDER)
            charges = charges.select("*", verdict().alias("verdict"), posted_date)
            # Rows stay clustered by date unless an anti-join with stored charges reshuffles them.
            is_clustered = store.read(table, partitions).isEmpty()
            return table, store.unseen(table, charges, partitions), None, is_clustered

        unreadable = _deduplicate_with_counts(
            records.select("raw_text").filter(isnotnull("raw_text")), "raw_text"
        )
        step.write_all(
            [
                prepare_write(ACCEPTED),
                prepare_write(QUARANTINED),
                (UNREADABLE, store.unseen(UNREADABLE, unreadable)),
            ]
        )
    return store.read(ACCEPTED).unionByName(store.read(QUARANTINED)).drop(_POSTED_DATE)


def _destination_table() -> Column:
    """Return the name of the target table for a parsed record."""
    return (
        when(isnotnull("raw_text"), UNREADABLE.name)
        .when(verdict() == OK, ACCEPTED.name)
        .otherwise(QUARANTINED.name)
        .alias(_DESTINATION)
    )


def _deduplicate_with_counts(df: DataFrame, *range_columns: str) -> DataFrame:
    return (
        df.repartitionByRange(*range_columns)
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``value`` into the charge columns, or set ``raw_text`` if it is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    text = expr(r"trim(TRAILING '\r' FROM value)")
    tokens = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN), 1)
    fields = when(~text.contains('"'), split(text, ",")).when(
        array_join(tokens, ",") == text, transform(tokens, unquote)
    )
    raw_values = {
        name: nullif(get("fields", i), lit("")) for i, name in enumerate(_CHARGE)
    }
    is_well_formed = (size("fields") == len(_CHARGE)) & isnotnull("charge_event_id")
    is_well_formed &= isnotnull("posted_dt_tm")
    for name, field in raw_values.items():
        is_well_formed &= field.isNull() | isnotnull(name)
    return (
        records.withColumn("fields", fields)
        .withColumns(
            {
                name: _parse_field(raw_values[name], dtype)
                for name, dtype in _CHARGE.items()
            }
        )
        .withColumn("raw_text", when(is_well_formed, None).otherwise(text))
        .withColumns({name: when(isnull("raw_text"), col(name)) for name in _CHARGE})
    )


def _parse_field(text: Column, dtype: str) -> Column:
    """Cast a field to its declared type, or null on failure. Ids are never parsed as floats."""
    if dtype == "bigint":
        text = when(text.endswith(".00"), left(text, length(text) - 3)).otherwise(text)
    return text.try_cast(dtype)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Return each line's ``value``, merging lines that together form a well-formed record.

    A multiline record spans from a line with an unclosed quote to the next line with an odd number
    of quotes.
    """
    opens_quote = col("value").rlike(_UNCLOSED_RECORD_PATTERN)
    has_odd_quotes = regexp_count("value", lit('"')) % 2 == 1
    prev_odd_line = {
        "odd": max_before(
            when(has_odd_quotes, struct(*_LINE_POSITION, opens_quote.alias("opens")))
        )
    }
    start_line = when(opens_quote, col("number")).when(
        col("odd.opens"), col("odd.number")
    )
    lines = stage(
        add_running_aggregates(
            lines, ["file"], _LINE_POSITION, prev_odd_line
        ).withColumn("head", start_line)
    )

    # Line numbers are consecutive within each file split that a task reads.
    is_contiguous = F.max("number") - F.min("number") + 1 == count("*")
    candidates = (
        lines.dropna(subset="head")
        .groupBy("head", "block")
        .agg(is_contiguous.alias("unbroken"), F.sum(length("value") + 1).alias("chars"))
        .groupBy("head")
        .agg(
            (every("unbroken") & (F.sum("chars") <= MAX_RECORD_CHARS)).alias(
                "plausible"
            )
        )
        .filter("plausible")
    )
    sorted_values = sort_array(collect_list(struct(*_LINE_POSITION, "value")))["value"]
    grouped_lines = null_safe_join(lines, candidates, ["head"], "left_semi").groupBy(
        "head"
    )
    merged = _parse_records(
        grouped_lines.agg(array_join(sorted_values, "\n").alias("value"))
    )
    records = stage(merged.select("head", "value", "raw_text")).filter(
        isnull("raw_text")
    )
    return (
        lines.join(records, "head", "left_anti")
        .select("value")
        .union(records.select("value"))
    )

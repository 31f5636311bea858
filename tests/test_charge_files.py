"""Tests for malformed and edge-case charge files. Records are synthetic, some deliberately corrupt."""

import gzip
from contextlib import nullcontext

import pytest

from labcohort.sources.charge_files import (
    UNREADABLE,
    ingest_charge_files,
    read_charge_files,
)
from labcohort.sources.schemas import SCHEMAS, SchemaError
from labcohort.storage.store import Store, Table
from tests.support.compare import (
    get_file_mtimes,
    plan_of,
    count_scanned_rows,
    collect_sorted_rows,
    values,
)

CSV_HEADER = ",".join(SCHEMAS["charge_event"])


def record(charge_id, accession="002407000001234", day=10):
    timestamp = f"2024-03-{day} 02:30:00"
    return (
        f"{charge_id}.00,7.00,7.00,,{accession},{timestamp},7.00,7.00,7.00,{timestamp}"
    )


@pytest.fixture
def export(tmp_path):
    def write_csv(lines, name="charges.csv", ending="\n", header=CSV_HEADER):
        (tmp_path / name).write_bytes(ending.join([header, *lines, ""]).encode())
        return str(tmp_path / name)

    return write_csv


def test_unclosed_quote_quarantines_only_the_malformed_record(spark, export, tmp_path):
    lines = [record(charge_id) for charge_id in range(1000)]
    lines[10] = record(10, '"002407000001234')
    charges_df = ingest_charge_files(spark, export(lines), str(tmp_path / "store"))
    assert values(charges_df, "verdict") == ["ok"] * 999
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read(UNREADABLE)
    ) == [(lines[10], 1)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_across_file_splits(
    spark, export, settings, written, ending
):
    settings({"spark.sql.files.maxPartitionBytes": 150})
    texts = [
        "two\nlines",
        'a,"b"\r\n\n3,4\n',
        "bare\rreturn",
        '"',
        "plain",
        "ends\nin,",
    ] * 4
    lines = [
        record(n, '"' + text.replace('"', '""') + '"') for n, text in enumerate(texts)
    ]
    head, tail = record(99, '"torn\napart"').split("\n")
    records_df = read_charge_files(
        spark, export([head, *lines, "", tail], ending=ending)
    )
    assert collect_sorted_rows(
        records_df, "charge_event_id", "accession_nbr", "raw_text"
    ) == [
        (None, None, head),
        (None, None, tail),
        *[(charge_id, text, None) for charge_id, text in enumerate(texts)],
    ]
    assert spark.read.text(written[0].inputFiles()).rdd.getNumPartitions() > 10


def test_incremental_ingest_reads_only_affected_date_partitions(
    spark, export, tmp_path, written
):
    store_path = str(tmp_path / "store")
    ingest_charge_files(
        spark, export([record(day, day=day) for day in (10, 11, 12)]), store_path
    )
    written.clear()
    second_batch = export([record(11, day=11), record(13, day=11)], "again.csv")
    assert values(
        ingest_charge_files(spark, second_batch, store_path), "charge_event_id"
    ) == [10, 11, 12, 13]
    files_read = {
        file for df in written for file in df.inputFiles() if store_path in file
    }
    assert len(files_read) == 1 and "2024-03-11" in files_read.pop()


def test_new_partitions_are_deduplicated_and_written_with_one_shuffle(
    spark, tmp_path, settings, written
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [record(charge_id, day=11 + charge_id % 4) for charge_id in range(400)]
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join([CSV_HEADER, *lines * 2]).encode())
    )
    charges_df = ingest_charge_files(
        spark, str(tmp_path / "a.csv.gz"), str(tmp_path / "store")
    )
    assert collect_sorted_rows(charges_df, "charge_event_id", "copies") == [
        (charge_id, 2) for charge_id in range(400)
    ]
    plans = [plan_of(df) for df in written]
    assert plans[0].count("Exchange") == 0
    assert max(plan.count("Exchange") for plan in plans) == 1
    assert len(get_file_mtimes(tmp_path / "store/accepted")) < 4 + 8


def test_each_table_scans_and_aggregates_only_its_own_records(
    spark, export, tmp_path, settings, written, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    partition_plans = []
    original_partitions_of = Table.partitions_of

    def spy_partitions_of(table, df):
        partition_plans.append(plan_of(df))
        return original_partitions_of(table, df)

    monkeypatch.setattr(Table, "partitions_of", spy_partitions_of)
    monkeypatch.setattr("labcohort.sources.charge_files.staging_scope", nullcontext)
    lines = [*map(record, range(20)), record(20, "short"), record(21, "")]
    ingest_charge_files(spark, export(lines), str(tmp_path / "store"))
    # Range partitioning scans its input twice, first to sample the partition boundaries.
    scanned_counts = [
        count_scanned_rows(df) for df in written if "verdict" in df.columns
    ]
    assert sorted(scanned_counts) == [2 * 2, 2 * 20]
    assert ["Exchange" in plan for plan in partition_plans] == [False]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_duplicate_counts_handle_nulls_and_repeated_ids_in_every_table(
    spark, export, tmp_path
):
    store_path = str(tmp_path / "store")
    missing_id_record = record(3).removeprefix("3.00")
    multiline_record = record(4, '"two\nlines"')
    lines = [
        record(1),
        record(1, ""),
        record(2).replace("7.00", "", 1),
        missing_id_record,
        multiline_record,
    ] * 2
    charges_df = ingest_charge_files(
        spark, export([*lines, "", record(1, day=11)]), store_path
    )
    assert collect_sorted_rows(charges_df, "charge_event_id", "verdict", "copies") == [
        (1, "bad_accession", 2),
        (1, "ok", 1),
        (1, "ok", 2),
        (2, "no_patient", 2),
        (4, "bad_accession", 2),
    ]
    assert collect_sorted_rows(Store(spark, store_path).read(UNREADABLE)) == [
        (missing_id_record, 2)
    ]


@pytest.mark.parametrize("content", ["", CSV_HEADER], ids=["empty", "header"])
def test_file_without_records_ingests_no_rows(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    assert ingest_charge_files(
        spark, str(tmp_path / "a.csv"), str(tmp_path / "store")
    ).isEmpty()


def test_reordered_columns_raise_schema_error(spark, export):
    swapped_header = CSV_HEADER.replace("patient_id,encntr_id", "encntr_id,patient_id")
    with pytest.raises(SchemaError, match="header"):
        read_charge_files(spark, export([record(1)], header=swapped_header))

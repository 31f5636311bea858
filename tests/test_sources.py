"""Test reading source tables from Parquet, snapshots, a database and charge files."""

import json
import re
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labcohort import Lab, Study
from labcohort.cross_check import build_query
from labcohort.plans.charges import study_receipts
from labcohort.plans.windows import Launch
from labcohort.sources.charge_files import ACCEPTED, UNREADABLE, ingest_charge_files
from labcohort.sources.schemas import SCHEMAS, SchemaError
from labcohort.sources.snapshot import Snapshot, source_snapshot_load
from labcohort.sources.tables import scan_relation
from labcohort.storage.store import Store
from labcohort.upkeep.charge_store import ChargeStore
from tests.support.compare import (
    assert_matches_sql,
    get_file_mtimes,
    plan_of,
    count_scanned_rows,
    collect_sorted_rows,
    values,
)
from tests.support.tables import CODE_LISTS, at

DST_TRANSITION_CHARGES_SQL = """
    SELECT * REPLACE (nullif(accession_nbr, '') AS accession_nbr) FROM charge_event
    WHERE in_lab_dt_tm BETWEEN '2024-03-09 09:00:00' AND '2024-03-10 14:30:00'
      AND catalog_cd IN (SELECT code_value FROM study_code WHERE list_name IN ('cbc', 'micro'))
"""


def test_only_empty_strings_become_null(spark, small):
    for name in ("", " ", "0", None):
        small.person(name)
    persons_df = scan_relation(spark, small.write(), "person")
    assert values(persons_df, "name_full_formatted") == [None, None, " ", "0"]


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ({"person_id": [1]}, "name_full_formatted is missing"),
        (
            {"person_id": [1.0], "name_full_formatted": ["A"]},
            "person_id is double, not bigint",
        ),
    ],
)
def test_schema_mismatch_fails_before_loading(
    spark, small, tmp_path, columns, complaint
):
    source_dir = small.write()
    pq.write_table(pa.table(columns), f"{source_dir}/person.parquet")
    with pytest.raises(SchemaError, match=complaint):
        source_snapshot_load(spark, source_dir, output=str(tmp_path / "snapshot"))
    assert not (tmp_path / "snapshot").exists()


def test_int32_ids_and_tz_aware_timestamps_are_read_losslessly(spark, small):
    small.alias(1, "7", at("2024-03-10 02:30"))
    path = f"{small.write()}/alias_history.parquet"
    table = pq.read_table(path)
    schema = table.schema.set(1, pa.field("person_id", pa.int32()))
    pq.write_table(
        table.cast(schema.set(4, pa.field("valid_from", pa.timestamp("us", "UTC")))),
        path,
    )
    aliases_df = scan_relation(spark, path.rpartition("/")[0], "alias_history")
    assert collect_sorted_rows(aliases_df, "person_id", "valid_from") == [
        (1, at("2024-03-10 02:30"))
    ]


def test_window_and_code_list_predicates_are_pushed_down(spark, sample, settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})
    plan = plan_of(study_receipts(spark, sample))
    for pushed_filter in ("In(catalog_cd", "In(patient_fac_cd", "In(loc_nurse_unit_cd"):
        assert pushed_filter in plan
    assert "posted_dt_tm" not in plan
    window_plan = plan_of(Launch(at("10:30")).charges(Lab(spark, sample)))
    assert "GreaterThanOrEqual(in_lab_dt_tm,2024-03-05T09:00)" in window_plan


def test_launch_skips_row_groups_outside_its_window(spark, small):
    for day in range(1, 21):
        for hour in range(4, 24):
            small.micro(1, f"2024-03-{day:02} {hour:02}:30:00.000001")
    source_dir = small.write()
    path = f"{source_dir}/charge_event.parquet"
    table = pq.read_table(path)
    utc_schema = table.schema.set(
        5, pa.field("in_lab_dt_tm", pa.timestamp("us", "UTC"))
    )
    pq.write_table(table.cast(utc_schema), path, row_group_size=20)
    charges_df = Launch(at("2024-03-10 06:30")).charges(Lab(spark, source_dir))
    assert count_scanned_rows(charges_df) == 20
    expected = [at(f"2024-03-10 {hour}:30:00.000001") for hour in ("08", "09")]
    assert values(charges_df, "in_lab_dt_tm") == expected


def test_time_zone_mismatch_rejects_reads_and_writes(spark, small, tmp_path):
    small.micro(1, "08:00")
    source_dir = small.write()
    tokyo_study = Study(zone="Asia/Tokyo")
    store = ChargeStore(spark, str(tmp_path / "store"))
    snapshot = Snapshot(str(tmp_path / "copy"))
    store.merge(Lab(spark, source_dir).table("charge_event"), 1)
    snapshot.load(spark, source_dir, Study().zone)
    operations = [
        lambda: ChargeStore(spark, str(tmp_path / "store"), tokyo_study),
        lambda: snapshot.load(spark, source_dir, tokyo_study.zone),
        Lab(spark, store.as_source(source_dir), tokyo_study).charges,
        Lab(spark, snapshot, tokyo_study).charges,
    ]
    for operation in operations:
        with pytest.raises(
            ValueError, match="stored for America/New_York, not Asia/Tokyo"
        ):
            operation()


def test_code_lists_over_literal_limit_fall_back_to_join(spark, messy, monkeypatch):
    monkeypatch.setattr("labcohort.sources.lab.MAX_LITERAL_CODES", 3)
    assert_matches_sql(
        study_receipts(spark, messy), messy, build_query("study_receipts")
    )


def test_study_requires_all_code_lists():
    with pytest.raises(ValueError, match="micro, assay, facility"):
        Study(code_lists={"unit": [1], "cbc": [2]})


def test_interrupted_snapshot_is_unpublished_until_resumed(
    spark, messy, tmp_path, stop_after_writing, settings
):
    snapshot = Snapshot(str(tmp_path), study_tables=messy)
    stop_after_writing(
        lambda step, table: step.store.folder.location.endswith("charge_event")
    )
    with pytest.raises(InterruptedError):
        source_snapshot_load(spark, messy, output=snapshot.location)
    with pytest.raises(FileNotFoundError, match="no published snapshot"):
        snapshot.read(spark, "person")

    person_mtimes = get_file_mtimes(tmp_path / "person")
    profile_df = source_snapshot_load(spark, messy, output=snapshot.location)
    assert get_file_mtimes(tmp_path / "person") == person_mtimes
    assert_matches_sql(profile_df, messy, build_query("source_snapshot_load"))
    assert_matches_sql(
        study_receipts(spark, snapshot), messy, build_query("study_receipts")
    )

    snapshot_mtimes = get_file_mtimes(tmp_path)
    source_snapshot_load(spark, messy, output=snapshot.location)
    assert get_file_mtimes(tmp_path) == snapshot_mtimes

    settings({"spark.sql.maxMetadataStringLength": 10_000})
    plan = plan_of(Launch(at("2024-03-10 10:30")).charges(Lab(spark, snapshot)))
    assert ">= 2024-03-10" in plan.partition("PartitionFilters")[2]


def test_charge_records_are_classified_as_accepted_quarantined_or_unreadable(
    spark, tmp_path
):
    def make_record(charge_id, **overrides):
        defaults = dict.fromkeys(SCHEMAS["charge_event"], "7.00") | {
            "charge_event_id": f"{charge_id}.00",
            "accession_nbr": "002407000001234",
            "in_lab_dt_tm": "2024-03-10 02:30:00",
            "posted_dt_tm": "2024-03-10 02:30:00",
        }
        return ",".join((defaults | overrides).values())

    # These records are intentionally malformed.
    malformed_records = [
        "not a charge",
        make_record(8, patient_id="7.50"),
        make_record(9, in_lab_dt_tm="noon"),
        make_record(10) + ",extra",
    ]
    verdict_by_record = {
        make_record(2**63 - 1): "ok",
        make_record(2, patient_id="0.00", catalog_cd=""): "no_patient",
        make_record(3, encntr_id=""): "no_encounter",
        make_record(4, catalog_cd="0.00"): "no_procedure",
        make_record(5, in_lab_dt_tm=""): "not_received",
        make_record(6, in_lab_dt_tm="2024-03-10 02:30:01"): "future_receipt",
        make_record(7, accession_nbr=" 02407000001234"): "bad_accession",
    }
    lines = [
        ",".join(SCHEMAS["charge_event"]),
        *malformed_records,
        *verdict_by_record,
        make_record(2**63 - 1),
    ]
    (tmp_path / "charges.csv").write_text("\n".join(lines) + "\n")

    output_dir = str(tmp_path / "store")
    for _ in range(2):
        charges_df = ingest_charge_files(
            spark, str(tmp_path / "charges.csv"), output_dir
        )
    assert values(charges_df, "verdict") == sorted(verdict_by_record.values())
    store = Store(spark, output_dir)
    columns = ("charge_event_id", "accession_nbr", "in_lab_dt_tm", "copies")
    assert collect_sorted_rows(store.read(ACCEPTED), *columns) == [
        (2**63 - 1, "002407000001234", at("2024-03-10 02:30"), 2)
    ]
    assert values(store.read(UNREADABLE), "raw_text") == sorted(malformed_records)

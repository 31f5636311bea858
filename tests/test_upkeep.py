"""Stored tables stay correct under duplicate input, late-arriving data and interrupted writes."""

import pytest

from labcohort import Lab
from labcohort.cross_check import build_query
from labcohort.plans.backfill import REPORT_ROWS, ReportStore, cohort_backfill
from labcohort.plans.windows import Launch
from labcohort.storage.store import IdBlockPartitioner
from labcohort.upkeep.charge_store import ChargeStore
from labcohort.upkeep.current_results import CurrentResults
from labcohort.upkeep.late_refresh import cohort_late_refresh
from labcohort.upkeep.registry import EnrollmentRegistry
from tests.support import tables as t
from tests.support.compare import (
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
    values,
)
from tests.support.tables import at, local_to_utc


@pytest.fixture
def two_days(small):
    """Runs 1 and 2 report one patient each on consecutive days. Run 3 is empty, run 4 invalid."""
    for name, day in (("FIRST", "2024-03-05"), ("SECOND", "2024-03-06")):
        person_id = small.person(name)
        small.cbc(person_id, f"{day} 08:00")
        small.micro(person_id, f"{day} 09:00")
        small.run(f"{day} 10:30:00")
    small.run("2024-03-06 03:00:00")
    small.run("soon")
    return small


def test_backfill_resumes_after_interruption_and_rerun_overwrites_only_requested_run(
    spark, two_days, tmp_path, stop_after_writing
):
    output = str(tmp_path / "reports")
    report_store = ReportStore(spark, output)
    stop_after_writing(lambda step, table: step.number == 2 and table is REPORT_ROWS)
    with pytest.raises(InterruptedError):
        cohort_backfill(spark, two_days.write(), output=output, runs_per_step=2)
    assert collect_sorted_rows(report_store.finished()) == [(1, 1), (3, 0)]

    run_1_mtimes = get_file_mtimes(f"{output}/report_rows/run_id=1")
    report_df = cohort_backfill(spark, two_days.write(), output=output)
    assert collect_sorted_rows(report_df, "run_id", "patient_name") == [
        (1, "FIRST"),
        (2, "SECOND"),
    ]

    two_days.tables["charge_event"].clear()
    report_df = cohort_backfill(spark, two_days.write(), output=output, rerun=[2])
    assert collect_sorted_rows(report_df, "run_id", "patient_name") == [(1, "FIRST")]
    assert collect_sorted_rows(report_store.finished()) == [(1, 1), (2, 0), (3, 0)]
    assert get_file_mtimes(f"{output}/report_rows/run_id=1") == run_1_mtimes


def test_multi_step_backfill_matches_sql_and_scans_sources_once(spark, messy, written):
    report_df = cohort_backfill(spark, messy, runs_per_step=12)
    assert_matches_sql(report_df, messy, build_query("cohort_backfill"))
    input_files = [
        file.rpartition("/")[2] for df in written for file in df.inputFiles()
    ]
    for table in (
        "charge_event",
        "person",
        "encounter",
        "alias_history",
        "perform_result",
    ):
        assert input_files.count(f"{table}.parquet") == 1


def test_refresh_rewrites_only_runs_affected_by_late_data(
    spark, two_days, tmp_path, stop_after_writing
):
    person_id = two_days.tables["person"][0]["person_id"]
    two_days.cbc(person_id, "10:25")
    two_days.micro(person_id, "07:00", posted_dt_tm=local_to_utc("10:30:01"))
    source_dir = two_days.write()
    output = str(tmp_path / "reports")
    report_store = ReportStore(spark, output)

    stop_after_writing(lambda step, table: step.number == 2)
    with pytest.raises(InterruptedError):
        cohort_late_refresh(spark, source_dir, output=output)
    assert values(report_store.rows(), "run_id") == [1, 2]

    run_2_mtimes = get_file_mtimes(f"{output}/report_rows/run_id=2")
    expected = [(1, 1, 4, 1, True), (2, 1, 1, 0, False), (3, 0, 0, 0, False)]
    assert (
        collect_sorted_rows(cohort_late_refresh(spark, source_dir, output=output))
        == expected
    )
    assert collect_sorted_rows(report_store.rows(), "run_id", "row_index") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 0),
    ]
    assert get_file_mtimes(f"{output}/report_rows/run_id=2") == run_2_mtimes

    output_mtimes = get_file_mtimes(output)
    assert (
        collect_sorted_rows(cohort_late_refresh(spark, source_dir, output=output))
        == expected
    )
    assert get_file_mtimes(output) == output_mtimes


def test_charge_store_deduplicates_charges_and_preserves_other_partitions(
    spark, small, tmp_path, stop_after_writing
):
    store = ChargeStore(spark, str(tmp_path / "store"))

    def merge_batch(batch_id):
        store.merge(Lab(spark, small.write()).table("charge_event"), batch_id)

    small.micro(1, "2024-03-05 23:59:59")
    small.add("charge_event", **small.micro(2, "08:00", in_lab_dt_tm=None))
    merge_batch(1)
    partition_mtimes = get_file_mtimes(
        tmp_path / "store/charges/receipt_date=2024-03-05"
    )

    small.micro(3, "2024-03-01 08:00")
    stop_after_writing()
    with pytest.raises(InterruptedError):
        merge_batch(2)
    merge_batch(2)
    merge_batch(3)
    assert collect_sorted_rows(
        store.read(), "patient_id", "delivery", "receipt_date"
    ) == [
        (1, 1, at("00:00").date()),
        (2, 1, None),
        (3, 2, at("2024-03-01 00:00").date()),
    ]
    assert (
        get_file_mtimes(tmp_path / "store/charges/receipt_date=2024-03-05")
        == partition_mtimes
    )
    store_backed_lab = Lab(spark, store.as_source(small.write()))
    assert values(Launch(at("23:59:59")).charges(store_backed_lab), "patient_id") == [1]


def test_out_of_order_version_does_not_revert_withdrawal_or_correction(
    spark, small, tmp_path, stop_after_writing, at_any_size
):
    for result_id, latest_status in ((1, t.CORRECTED), (2, None)):
        small.version(result_id, "1", perform_dt_tm=at("01:00"))
        small.version(
            result_id, "3", perform_dt_tm=at("03:00"), result_status_cd=latest_status
        )
        small.version(result_id, "2", perform_dt_tm=at("02:00"))
    lab = Lab(spark, small.write())
    store = CurrentResults(lab, str(tmp_path / "store"))

    def apply_and_collect(value):
        store.apply(
            lab.table("perform_result").filter(f"result_value_numeric = {value}")
        )
        return collect_sorted_rows(
            store.read(), "result_id", "status", "result_value_numeric", "versions"
        )

    assert apply_and_collect(1) == [(1, "VERIFIED", 1, 1), (2, "VERIFIED", 1, 1)]
    stop_after_writing()
    with pytest.raises(InterruptedError):
        apply_and_collect(3)
    assert apply_and_collect(3) == [(1, "CORRECTED", 3, 2)]
    store.compact_into(str(tmp_path / "compacted"))
    store = CurrentResults(lab, str(tmp_path / "compacted"))
    assert apply_and_collect(2) == apply_and_collect(1) == [(1, "CORRECTED", 3, 3)]


def test_correction_reads_and_writes_only_its_id_block_partition(
    spark, small, tmp_path, written
):
    for result_id in (5, 15, 25):
        small.version(result_id, "1")
    small.version(15, "2", result_status_cd=t.CORRECTED)
    lab = Lab(spark, small.write())
    store_path = str(tmp_path / "store")
    versions_df = lab.table("perform_result")
    store = CurrentResults(lab, store_path, IdBlockPartitioner(size=10))
    store.apply(versions_df.filter("result_value_numeric = 1"))
    mtimes_before = get_file_mtimes(store_path)
    written.clear()

    correction_df = versions_df.filter("result_value_numeric = 2")
    store.apply(correction_df)
    result_df = store.read(correction_df)
    assert collect_sorted_rows(result_df, "result_id", "status", "versions") == [
        (15, "CORRECTED", 2)
    ]
    input_files = {file for df in [*written, result_df] for file in df.inputFiles()}
    accessed_files = {file for file in input_files if store_path in file} | (
        get_file_mtimes(store_path).keys() - mtimes_before
    )
    assert accessed_files and all("id_block=1/" in str(file) for file in accessed_files)
    with pytest.raises(ValueError, match="blocks of 10 ids"):
        CurrentResults(lab, store_path)


def test_registry_orders_by_launch_time_not_arrival_time(
    spark, tmp_path, stop_after_writing
):
    registry = EnrollmentRegistry(spark, str(tmp_path / "store"))

    def merge_rows(*rows):
        schema = "person_id long, run_id long, listed_at timestamp_ntz, mrn string"
        registry.merge(spark.createDataFrame(list(rows), schema))

    earlier_rows = [
        (1, 9, at("10:00"), "0042"),
        (1, 8, at("10:00"), "0042"),
        (2, 9, at("10:00"), "7"),
    ]
    merge_rows((1, 5, at("16:00"), None))
    stop_after_writing()
    with pytest.raises(InterruptedError):
        merge_rows(*earlier_rows)
    merge_rows(*earlier_rows)
    registry.compact_into(str(tmp_path / "compacted"))
    registry = EnrollmentRegistry(spark, str(tmp_path / "compacted"))
    merge_rows(*earlier_rows, *earlier_rows)
    assert collect_sorted_rows(registry.read()) == [
        (1, None, 8, at("10:00"), 5, 3),
        (2, "7", 9, at("10:00"), 9, 1),
    ]

"""Test the streaming jobs one micro-batch at a time."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from labcohort import Lab
from labcohort.operators.sizing import TASK_BYTES
from labcohort.storage.scratch import stage
from labcohort.streaming import cohort
from labcohort.streaming.cohort import CohortStream
from labcohort.streaming.episodes import EpisodeStream
from labcohort.streaming.hourly import HourlyReceiptsStream
from labcohort.streaming.ingest import ChargeIngestStream
from labcohort.streaming.job import Feed, build_incremental_join_sides
from labcohort.streaming.receipts import EligibilityAlertStream, UnmatchedSpecimenStream
from labcohort.streaming.release import ResultReleaseStream
from tests.support import tables as t
from tests.support.compare import get_file_mtimes, plan_of, collect_sorted_rows, values
from tests.support.tables import at, local_to_utc, write_rows


@pytest.fixture
def arrive(spark, small, tmp_path):
    """Append rows to the feed, run a new job instance on the same checkpoint, and return it."""
    feed = Feed(str(tmp_path / "feed"))
    file_ids = count()

    def run_batch(job_cls, charges=(), versions=(), store="store"):
        for table, rows in (("charge_event", charges), ("perform_result", versions)):
            write_rows(f"{feed.location}/{table}/{next(file_ids)}.parquet", table, rows)
        job = job_cls(Lab(spark, small.write()), str(tmp_path / store))
        job.catch_up(feed, str(tmp_path / "checkpoint"))
        return job

    return run_batch


def test_pair_is_stored_once_per_window_after_both_sides_arrive(small, arrive):
    person_id = small.person()
    micro = small.micro(person_id, "10:10")
    cbc = small.cbc(person_id, "10:20")
    future_micro = small.micro(person_id, "2025-03-05 10:10")
    assert arrive(CohortStream, [micro, future_micro]).result().isEmpty()

    rebilled_micro = micro | {"charge_event_id": 1}
    job = arrive(
        CohortStream,
        [
            cbc,
            rebilled_micro,
            small.cbc(person_id, "09:50"),
            small.micro(person_id, "11:00"),
        ],
    )
    time_columns = ("window_start", "cbc_date_time_in_lab", "micro_date_time_in_lab")
    assert collect_sorted_rows(job.result(), *time_columns) == [
        (at("04:00"), at("09:50"), at("10:10")),
        (at("04:00"), at("10:20"), at("10:10")),
        (at("10:00"), at("10:20"), at("10:10")),
        (at("10:00"), at("10:20"), at("11:00")),
    ]


def test_cbcs_are_filtered_out_before_join_until_micro_order_arrives(
    small, arrive, as_if_huge, monkeypatch
):
    patient_counts = []
    original_pair_entries = cohort.pair_entries

    def spy_pair_entries(cbc, micro, key):
        patient_counts.append(cbc.select("person_id").distinct().count())
        return original_pair_entries(cbc, micro, key)

    monkeypatch.setattr(cohort, "pair_entries", spy_pair_entries)
    person_ids = [small.person(mrn=f"{i:04}") for i in range(40)]
    cbc_charges = [small.cbc(person_id, "08:00") for person_id in person_ids]
    job = arrive(CohortStream, [*cbc_charges, small.micro(person_ids[1], "08:30")])
    assert values(job.result(), "mrn") == ["0001"]
    job = arrive(CohortStream, [*cbc_charges, small.micro(person_ids[2], "08:30")])
    assert values(job.result(), "mrn") == ["0001", "0002"]
    assert max(patient_counts) < 5


def test_window_bounds_are_converted_per_day_not_per_charge(
    spark, small, tmp_path, written
):
    person_id = small.person()
    small.cbc(person_id, "08:00")
    small.micro(person_id, "09:00")
    lab = Lab(spark, small.write())
    job = CohortStream(lab, str(tmp_path / "store"))
    job.apply(lab.table("charge_event"))
    assert job.result().count() == 1
    per_charge_plan, _, per_day_plan = plan_of(written[0]).partition(
        "BroadcastExchange"
    )
    assert (
        "convert_timezone" in per_day_plan and "convert_timezone" not in per_charge_plan
    )


def test_entries_are_staged_once_when_state_is_small(small, arrive, settings, written):
    settings({TASK_BYTES: 0})
    person_id = small.person()
    job = arrive(
        CohortStream, [small.cbc(person_id, "08:00"), small.micro(person_id, "09:00")]
    )
    assert job.result().count() == 1
    staged_dfs = [df for df in written if {*df.columns} == {*cohort.ENTRIES.columns}]
    assert sum("FileScan" in plan_of(df) for df in staged_dfs) == 1


def test_stored_rows_are_read_once_for_both_join_sides(spark):
    stored_df = stage(spark.range(2))
    new_df = stage(spark.range(2, 3))
    left_df, right_df = build_incremental_join_sides(
        stored_df.distinct(), new_df, col("id") == 0
    )
    assert (values(left_df, "pairing"), values(right_df, "pairing")) == ([1], [0, 1])
    assert not {*stored_df.inputFiles()} & {
        *left_df.inputFiles(),
        *right_df.inputFiles(),
    }


def test_cohort_stream_handles_nulls_duplicates_and_dst_transition(small, arrive):
    person_id = small.person(name=None, mrn=None)
    cbc = small.cbc(person_id, "2024-03-10 04:00")
    micro = small.micro(person_id, "2024-03-10 09:00")
    undated_micro = micro | {"in_lab_dt_tm": None}
    assert arrive(CohortStream).result().isEmpty()
    assert arrive(CohortStream, [undated_micro]).result().isEmpty()
    unmatched_charges = [
        undated_micro,
        micro | {"patient_id": None},
        micro | {"encntr_id": None},
        small.micro(person_id, "2024-03-10 03:59:59"),
        small.micro(person_id, "2024-03-10 10:36:00"),
        small.micro(person_id, "2024-03-09 09:00"),
    ]
    boundary_micro = micro | {"in_lab_dt_tm": local_to_utc("2024-03-10 10:35:59")}
    job = arrive(
        CohortStream, [cbc, cbc, micro, micro, boundary_micro, *unmatched_charges]
    )
    assert collect_sorted_rows(
        job.result(), "window_start", "patient_name", "micro_date_time_in_lab"
    ) == [
        (at("2024-03-10 04:00"), None, at("2024-03-10 09:00")),
        (at("2024-03-10 04:00"), None, at("2024-03-10 10:35:59")),
    ]


def test_redelivered_charge_keeps_route_after_code_lists_change(small, arrive):
    charges = [
        small.cbc(1, "08:00"),
        small.micro(2, "08:00", unit=t.OTHER_WARD),
        small.charge(3, "08:00", t.OTHER_TEST, encntr_id=None, in_lab_dt_tm=None),
    ]
    arrive(ChargeIngestStream, charges * 2)
    small.add("study_code", list_name="micro", code_value=t.OTHER_TEST)
    stored_df = arrive(ChargeIngestStream, charges).result()
    assert collect_sorted_rows(
        stored_df, "patient_id", "route", "unit_cd", "in_study_unit"
    ) == [
        (1, "cbc", t.WARD_A, True),
        (2, "micro", t.OTHER_WARD, False),
        (3, "other", None, False),
    ]


def test_hourly_counts_recover_from_mid_batch_failure(
    small, arrive, stop_after_writing
):
    first_charge = small.micro(1, "08:00", posted_dt_tm=local_to_utc("22:00"))
    second_batch = [
        first_charge,
        small.micro(2, "08:00", posted_dt_tm=local_to_utc("22:00:01")),
        small.micro(3, "08:59:59", posted_dt_tm=local_to_utc("08:59:58")),
    ]
    arrive(HourlyReceiptsStream, [first_charge])
    stop_after_writing()
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        arrive(HourlyReceiptsStream, second_batch)
    job = arrive(HourlyReceiptsStream, second_batch)
    assert collect_sorted_rows(job.result()) == [
        (local_to_utc("08:00"), t.CULTURE, 1, 2)
    ]
    assert values(job.untimely(), "patient_id") == [2, 3]


def test_charge_and_result_join_regardless_of_arrival_order(small, arrive):
    early_charge, late_charge = (
        small.charge(1, "18:00", t.CBC, result_id=result_id) for result_id in (1, 2)
    )
    versions = [
        small.version(1, perform_dt_tm=local_to_utc("2024-03-06 08:00:00")),
        small.version(1, perform_dt_tm=local_to_utc("2024-03-06 08:00:01")),
        small.version(
            1, perform_dt_tm=local_to_utc("18:30"), result_status_cd=t.PENDING
        ),
    ]
    first_run = arrive(
        ResultReleaseStream,
        [early_charge],
        [small.version(2, perform_dt_tm=local_to_utc("18:00"))],
    )
    assert first_run.result().isEmpty()
    job = arrive(ResultReleaseStream, [early_charge, late_charge], versions)
    assert collect_sorted_rows(job.result(), "result_id", "wait_seconds") == [
        (1, 14 * 3600),
        (2, 0),
    ]


def test_release_stream_handles_nulls_duplicates_and_empty_batch(small, arrive):
    charge = small.charge(1, "08:00", t.CBC, result_id=1)
    version = small.version(1)
    charges = [
        charge,
        charge,
        charge | {"result_id": None},
        charge | {"in_lab_dt_tm": None},
    ]
    versions = [
        version,
        version,
        small.version(None),
        small.version(1, perform_dt_tm=None),
    ]
    assert arrive(ResultReleaseStream).result().isEmpty()
    arrive(ResultReleaseStream, charges, versions)
    job = arrive(
        ResultReleaseStream, [charge | {"result_id": 2}], [*versions, small.version(2)]
    )
    assert collect_sorted_rows(job.result(), "result_id", "wait_seconds") == [(1, 3600)]


def test_late_micro_order_removes_matched_specimens_from_discard_list(small, arrive):
    person_id = small.person()
    cbc_charges = [small.cbc(person_id, time) for time in ("17:59:59", "18:00:00")]
    assert arrive(UnmatchedSpecimenStream, cbc_charges).result().count() == 2
    job = arrive(
        UnmatchedSpecimenStream,
        [*cbc_charges, small.micro(person_id, "2024-03-06 08:00")],
    )
    assert collect_sorted_rows(job.result(), "received_utc", "release_utc") == [
        (local_to_utc("17:59:59"), local_to_utc("2024-03-06 07:59:59"))
    ]


def test_late_charge_updates_daily_alert(small, arrive):
    person_id = small.person()
    charges = [small.cbc(person_id, "08:00"), small.micro(person_id, "23:00")]
    assert values(arrive(EligibilityAlertStream, charges).result(), "eligible_utc") == [
        local_to_utc("23:00")
    ]
    job = arrive(EligibilityAlertStream, [*charges, small.micro(person_id, "07:00")])
    assert collect_sorted_rows(
        job.result(), "eligible_utc", "cbc_receipts", "micro_receipts"
    ) == [(local_to_utc("08:00"), 1, 2)]


def test_late_charge_merges_episodes_after_compaction(small, arrive, tmp_path):
    charges = [
        small.cbc(1, "12:00"),
        small.micro(1, "2024-03-06 00:00"),
        small.micro(1, "05:59:59"),
    ]
    job = arrive(EpisodeStream, charges)
    assert job.result().count() == 3
    job.compact_into(str(tmp_path / "compacted"))
    job = arrive(
        EpisodeStream, [small.charge(1, "18:00", None), charges[0]], store="compacted"
    )
    assert collect_sorted_rows(job.result()) == [
        (1, local_to_utc("05:59:59"), local_to_utc("05:59:59"), 1, False),
        (1, local_to_utc("12:00"), local_to_utc("2024-03-06 00:00"), 3, True),
    ]


def test_extending_long_episode_writes_only_affected_date_partition(
    small, arrive, tmp_path
):
    times = [at("00:00") + timedelta(hours=6 * i) for i in range(240)]
    charges = [small.micro(1, "00:00", in_lab_dt_tm=time) for time in times]
    arrive(EpisodeStream, charges[:-1])
    mtimes_before = get_file_mtimes(tmp_path / "store")
    job = arrive(EpisodeStream, charges[-1:])
    assert collect_sorted_rows(job.result()) == [(1, times[0], times[-1], 240, False)]
    written_partitions = {
        file.parent.parent.name
        for file in get_file_mtimes(tmp_path / "store").keys() - mtimes_before
    }
    assert written_partitions == {"utc_date=2024-05-03"}

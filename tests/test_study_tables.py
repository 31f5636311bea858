"""Test order lists, outcomes and launch yields on small datasets with hand-computed results."""

from labcohort.analytics.launch_times import launch_time_yield
from labcohort.plans.steps import distinct_orders, order_history, same_day_orders
from labcohort.specimens.outcomes import enrollment_micro_outcomes
from tests.support import tables as t
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at


def test_orders_with_null_receipt_time_are_listed_but_not_paired(spark, small):
    person_id = small.person()
    small.cbc(person_id, "08:00", in_lab_dt_tm=None)
    small.micro(person_id, "08:00", in_lab_dt_tm=None)
    source_dir = small.write()
    for job in (order_history, distinct_orders):
        actual = collect_sorted_rows(job(spark, source_dir), "kind", "received_local")
        assert actual == [("cbc", None), ("micro", None)]
    assert same_day_orders(spark, source_dir).isEmpty()


def test_orders_differing_only_in_procedure_code_are_not_deduplicated(spark, small):
    person_id = small.person()
    for procedure in (t.CBC, t.CBC, t.CBC_TWIN):
        small.cbc(
            person_id, "08:00", procedure=procedure, accession_nbr="202406500000001"
        )
    expected_row = (
        "cbc",
        "DOE, JO",
        "24-065-00000001",
        at("08:00"),
        "CBC",
        "Ward A",
        "Bench",
    )
    assert collect_sorted_rows(distinct_orders(spark, small.write())) == [
        expected_row,
        expected_row,
    ]


def test_outcomes_report_state_for_each_result_of_qualifying_order(spark, small):
    person_id = small.person()
    small.cbc(person_id, "08:00", "7.5")
    for accession, result_id in [("A", None), ("A", 1), ("A", 2), ("A", 3), ("B", 0)]:
        small.micro(person_id, "09:00", accession_nbr=accession, result_id=result_id)
    small.micro(person_id, "2024-03-06 09:00", result_id=1)
    small.version(1, "1", perform_dt_tm=at("15:00"))
    small.version(1, "2", perform_dt_tm=at("16:00"), result_status_cd=t.CORRECTED)
    small.version(2, "1", perform_dt_tm=at("15:00"))
    small.version(2, "2", perform_dt_tm=at("15:00"), result_status_cd=None)
    outcomes_df = enrollment_micro_outcomes(spark, small.write())
    assert collect_sorted_rows(
        outcomes_df, "micro_accession_nbr", "wbc", "state", "finding", "reported_utc"
    ) == [
        ("A", 7.5, "accepted", "2.00", at("16:00")),
        ("A", 7.5, "pending", None, None),
        ("A", 7.5, "withdrawn", None, None),
        ("B", 7.5, "no_result", None, None),
    ]


def test_launch_yield_depends_on_receipt_time_readiness_and_cutoff(spark, small):
    person_id = small.person()
    for unit in (t.WARD_A, t.WARD_B):
        small.cbc(person_id, "08:00", unit=unit)
        small.micro(person_id, "10:05:30", unit=unit)
    small.cbc(person_id, "10:30")
    small.cbc(person_id, "10:10", version={"result_status_cd": t.PENDING})
    actual = {
        time: counts
        for time, *counts in launch_time_yield(spark, small.write()).collect()
    }
    expected = {
        "10:05": [0, 0, 0, 0],
        "10:06": [2, 0, 0, 0],
        "10:07": [2, 2, 2, 1],
        "10:35": [3, 2, 2, 1],
        "10:36": [1, 0, 0, 0],
        "10:40": [1, 1, 1, 1],
        "23:59": [1, 1, 1, 1],
    }
    assert len(actual) == 1440 and {time: actual[time] for time in expected} == expected

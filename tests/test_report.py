"""Test the report's business rules. Each fixture patient is named after the case it covers."""

from datetime import datetime

import pytest

from labcohort import Lab
from labcohort.plans.analyst_sql import run_parameterized_query
from labcohort.plans.results import rendered_results
from labcohort.plans.windows import run_windows
from tests.support import tables as t
from tests.support.compare import collect_sorted_rows
from tests.support.tables import LabDataBuilder, at, local_to_utc

LAUNCH_TIME = at("10:30")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    builder = LabDataBuilder(tmp_path_factory.mktemp("rules"))

    def add_patient(
        name, cbc_at="08:00", micro_at="09:00", micro=None, mrn="0042", **cbc
    ):
        person_id = builder.person(name, mrn)
        builder.micro(person_id, micro_at, **(micro or {}))
        return builder.cbc(person_id, cbc_at, **cbc)

    def duplicate_charge(charge, **overrides):
        builder.add(
            "charge_event",
            **(charge | {"charge_event_id": -charge["charge_event_id"]} | overrides),
        )

    add_patient("on both bounds", cbc_at="10:30:00", micro_at="04:00:00")
    add_patient("a second early", micro_at="03:59:59")
    add_patient("a second late", cbc_at="10:30:01")
    add_patient("no facility or assay", patient_fac_cd=None, assay=None)
    add_patient("facility and assay 0", patient_fac_cd=0, assay=0)
    add_patient("unlisted facility", patient_fac_cd=t.OTHER_SITE)
    add_patient("unlisted assay", assay=t.PLATELETS)
    add_patient("no unit", unit=None, micro={"unit": None})
    add_patient("pending", version={"result_status_cd": t.PENDING})
    add_patient("status in lower case", version={"result_status_cd": t.LOWER_CASE})
    add_patient("status of another set", version={"result_status_cd": t.OTHER_SET})
    add_patient("unknown range", version={"reference_range_factor_id": 99})
    add_patient("two locations", unit=t.WARD_B)
    add_patient("two units of one name", unit=t.WARD_A_ANNEX)
    add_patient("unnamed unit", unit=t.UNNAMED_WARD, micro={"unit": t.UNNAMED_WARD})
    add_patient(None, mrn=None)
    duplicate_charge(add_patient("billed twice"))
    duplicate_charge(add_patient("two procedures of one name"), catalog_cd=t.CBC_TWIN)

    first_cbc = add_patient("two assays of one name")
    builder.cbc(
        first_cbc["patient_id"],
        "08:00",
        assay=t.WBC_TWIN,
        accession_nbr=first_cbc["accession_nbr"],
    )

    corrected_cbc = add_patient("corrected", value="9")
    for value in ("10", "9.001", None):
        builder.version(corrected_cbc["result_id"], value, result_status_cd=t.CORRECTED)
    builder.micro(corrected_cbc["patient_id"], "07:00", t.SWAB)

    new_mrn_patient_id = add_patient("new number")["patient_id"]
    builder.alias(new_mrn_patient_id, "0099", local_to_utc("10:00"))
    builder.alias(new_mrn_patient_id, "0100", local_to_utc("10:30:01"))

    builder.cbc(builder.person("namesake", mrn=None), "08:00")
    builder.micro(builder.person("namesake", mrn=None), "09:00")
    return builder.write()


def test_window_start_depends_on_entry_point_and_cutoff(spark, small):
    expected_starts = {
        ("10:35:59", "script"): "04:00",
        ("10:36:00", "script"): "10:00",
        ("10:36:00", None): "10:00",
        ("13:35:59", "notebook"): "04:00",
        ("13:36:00", "notebook"): "10:00",
        ("03:00:00", "script"): "04:00",
    }
    for launch_time, entry_point in expected_starts:
        small.run(f"2024-03-05 {launch_time}", entry_point)
    small.run("2024-02-30 10:00:00")
    actual = collect_sorted_rows(
        run_windows(spark, small.write()), "run_id", "is_valid", "window_start"
    )
    assert [row[1:] for row in actual] == [
        *[(True, at(start)) for start in expected_starts.values()],
        (False, None),
    ]


def test_result_type_determines_rendered_column(spark, small):
    small.add("text_store", long_text_id=5, long_text=r"{\rtf1 {\b note}}")
    for result_type in t.RESULT_TYPE.values():
        small.version(
            1,
            "2.675",
            result_type_cd=result_type,
            long_text_id=5,
            result_value_alpha="word",
            result_value_dt_tm=datetime(2024, 3, 10, 2, 30),
            ascii_text="free",
            result_code_set_cd=t.DETECTED,
        )
    assert dict(
        collect_sorted_rows(
            rendered_results(spark, small.write()), "type_meaning", "result_text"
        )
    ) == {
        "1": "note",
        "2": "word",
        "3": "2.68",
        "4": "word - note",
        "5": None,
        "6": "2024-03-09",
        "7": "free",
        "8": "2.68",
        "9": "Detected",
        "10": None,
        "11": "2024-03-09 21:30:00",
    }


def test_sql_parameters_are_bound_not_interpolated(spark, folder):
    sql = """
        SELECT lab_alias('MRN', person_id, lab_to_utc(:moment)) AS shown_mrn
        FROM person WHERE name_full_formatted = :name
    """

    def query_by_name(name):
        params = {"moment": at("10:30:01"), "name": name}
        return run_parameterized_query(
            Lab(spark, folder), sql, params, ["person"]
        ).collect()

    assert [row.shown_mrn for row in query_by_name("new number")] == ["0100"]
    assert query_by_name("x' OR '1' = '1") == []

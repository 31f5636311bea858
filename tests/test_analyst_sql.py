"""Tests for analyst-written SQL that follows the conventions of the report query."""

import pytest

from labcohort import Lab, Study, pilot
from labcohort.plans.analyst_sql import run_parameterized_query
from tests.support import tables as t
from tests.support.compare import plan_of
from tests.support.tables import at

MICRO_EXTRACT_SQL = """
SELECT name_full_formatted AS patient_name,
       lab_accession(accession_nbr) AS accession,
       lab_alias('MRN', person_id, lab_to_utc(:end)) AS mrn,
       lab_to_local(in_lab_dt_tm) AS received,
       lab_display(catalog_cd) AS order_procedure,
       lab_display(loc_nurse_unit_cd) AS location
FROM charge_event c, person, encounter e
WHERE patient_id = person_id AND c.encntr_id = e.encntr_id
  AND in_lab_dt_tm BETWEEN lab_to_utc(:start) AND lab_to_utc(:end)
  AND catalog_cd IN (SELECT code_value FROM study_code WHERE list_name = 'micro')
  AND loc_nurse_unit_cd IN (SELECT code_value FROM study_code WHERE list_name = 'unit')
GROUP BY person_id, catalog_cd, patient_name, accession, mrn, received, order_procedure, location
ORDER BY patient_name, order_procedure
"""


@pytest.mark.parametrize("study", [Study(), Study(code_lists=t.CODE_LISTS)])
def test_extract_filters_by_code_lists_and_groups_and_sorts_by_helper_columns(
    spark, small, study
):
    named_person = small.person()
    unnamed_person = small.person(None, mrn=None)
    same_accession = {"accession_nbr": "202406500000001"}
    for procedure in (t.SWAB, t.CULTURE, t.CULTURE, t.OTHER_TEST):
        small.micro(named_person, "08:00", procedure, **same_accession)
    small.micro(named_person, "08:00", unit=t.OTHER_WARD)
    small.micro(named_person, "10:30:01")
    small.micro(unnamed_person, "10:30", unit=t.WARD_B, **same_accession)
    params = {"start": at("04:00"), "end": at("10:30")}
    result_df = run_parameterized_query(
        Lab(spark, small.write(), study), MICRO_EXTRACT_SQL, params
    )
    assert result_df.collect() == [
        (None, "24-065-00000001", None, at("10:30"), "Blood culture", "Ward B"),
        ("DOE, JO", "24-065-00000001", "0042", at("08:00"), "Blood culture", "Ward A"),
        ("DOE, JO", "24-065-00000001", "0042", at("08:00"), "Swab", "Ward A"),
    ]


def test_helper_in_order_by_raises_with_suggested_rewrite(spark, small):
    sql = "SELECT catalog_cd FROM charge_event ORDER BY lab_display(catalog_cd)"
    with pytest.raises(ValueError, match="AS shown ... ORDER BY shown"):
        run_parameterized_query(Lab(spark, small.write()), sql, {}, ["charge_event"])


def test_plan_scans_charges_once_and_excludes_long_text_id_0_from_join(
    spark, messy, as_if_huge
):
    plan = plan_of(pilot.report_sql_with_helpers(spark, messy))
    assert plan.count("FileScan parquet [charge_event_id") == 1
    assert "NOT (long_text_id" in plan


def test_census_query_preserves_sort_order(spark, sample):
    rows = pilot.study_census_sql(spark, sample).collect()
    assert [row.row_index for row in rows] == list(range(len(rows))) != []

"""Test that each job with exact results matches its independently written reference SQL."""

import re

import pytest

from labcohort import pilot
from labcohort.catalog import JOBS
from labcohort.cross_check import names, build_query
from tests.support.compare import assert_matches_sql, plan_of

EXACT_JOBS = [name for name in JOBS if name in names()]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)


@pytest.fixture
def check(spark, written):
    """Compare a job with its reference SQL and check all its plans for unscalable operators."""

    def validate_job(job_name, source_dir):
        result_df = getattr(pilot, job_name, JOBS[job_name])(spark, source_dir)
        assert_matches_sql(result_df, source_dir, build_query(job_name))
        unscalable = UNSCALABLE_OPERATOR_PATTERN.findall(
            "".join(map(plan_of, [*written, result_df]))
        )
        assert unscalable == []

    return validate_job


def test_mrn_at_receipt_uses_single_join(spark, small, as_if_huge):
    small.micro(small.person(), "08:00")
    assert plan_of(pilot.mrn_at_receipt(spark, small.write())).count("Join") == 1


@pytest.mark.parametrize(
    "job",
    [
        "broken_reference_audit",
        "cohort_funnel",
        "cohort_late_refresh",
        "cutoff_comparison",
        "launch_time_yield",
        "receipt_volume_rollup",
        "source_snapshot_load",
    ],
)
def test_fixed_output_rows_are_returned_for_empty_tables(check, empty, job):
    check(job, empty)

"""Tests for the error bounds of approximate aggregations and for outlier trimming."""

from bisect import bisect_left, bisect_right
from statistics import mean, stdev

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labcohort.analytics.estimates import (
    QUANTILES,
    approx_cohort_overlap,
    approx_distinct_patients,
    approx_heavy_keys,
    approx_result_quantiles,
)
from labcohort.analytics.usual_ranges import trimmed_reference_intervals
from labcohort.cross_check import prepend_dependencies
from tests.support import tables as t
from tests.support.compare import assert_same_rows, connect_duckdb

FILTERED_CHARGES_SQL = """(
    SELECT *, received_local::DATE AS local_date FROM distinct_charges
    WHERE patient_id IS NOT NULL AND local_date IS NOT NULL AND unit_cd IS NOT NULL
)"""


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a dataset with one unit and one assay whose cardinality far exceeds sketch capacity."""
    builder = t.LabDataBuilder(tmp_path_factory.mktemp("crowded"))
    builder.cbc(1, "08:00")
    source_dir = builder.write()
    num_rows = 300_000
    rng = np.random.default_rng(5)
    result_values = rng.lognormal(2, 1, num_rows).round(3).astype(str)
    column_overrides = {
        "charge_event": {
            "charge_event_id": np.arange(num_rows),
            "patient_id": rng.integers(1, 120_000, num_rows),
            "catalog_cd": rng.choice([t.CBC, t.CBC, t.CULTURE], num_rows),
            "patient_fac_cd": rng.zipf(1.2, num_rows),
        },
        "perform_result": {
            "perform_result_id": np.arange(num_rows),
            "result_value_numeric": result_values,
        },
    }
    for name, columns in column_overrides.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet").take(
            np.zeros(num_rows, int)
        )
        for column, column_values in columns.items():
            field_index = table.schema.get_field_index(column)
            table = table.set_column(
                field_index,
                column,
                pa.array(column_values).cast(table.schema[field_index].type),
            )
        pq.write_table(table, f"{source_dir}/{name}.parquet")
    return source_dir


@pytest.fixture(params=["sample", "messy", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(source_dir, sql):
    return (
        connect_duckdb(source_dir)
        .sql(prepend_dependencies(f"-- uses: distinct_charges, measurements\n{sql}"))
        .fetchall()
    )


def align_by_key(estimates, exact_rows, num_key_cols):
    """Assert both inputs have the same keys and return (estimated, exact) value columns per key."""
    estimates = estimates.collect()
    assert_same_rows(
        [row[:num_key_cols] for row in estimates],
        [row[:num_key_cols] for row in exact_rows],
    )
    exact_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in exact_rows}
    return [(row[num_key_cols:], exact_by_key[row[:num_key_cols]]) for row in estimates]


def test_approx_distinct_patients_within_tolerance(spark, folder):
    count_patients_sql = (
        f"count(DISTINCT patient_id) FROM {FILTERED_CHARGES_SQL} GROUP BY ALL"
    )
    exact_rows = run_exact_query(
        folder,
        f"""SELECT unit_cd, 'day', local_date, {count_patients_sql}
            UNION ALL SELECT unit_cd, 'week', date_trunc('week', local_date)::DATE, {count_patients_sql}
            UNION ALL SELECT unit_cd, 'all', min(local_date), {count_patients_sql}""",
    )
    for estimate, exact in align_by_key(
        approx_distinct_patients(spark, folder), exact_rows, 3
    ):
        assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_cohort_overlap_within_tolerance(spark, folder):
    exact_rows = run_exact_query(
        folder,
        f"""SELECT unit_cd, unit_cd IN (SELECT code_value FROM study_code WHERE list_name = 'unit'),
                   count_if(cbc), count_if(micro), count_if(cbc AND micro), count(*)
            FROM (SELECT unit_cd, bool_or(list_name = 'cbc') cbc, bool_or(list_name = 'micro') micro
                  FROM {FILTERED_CHARGES_SQL} JOIN study_code ON code_value = catalog_cd
                  WHERE list_name IN ('cbc', 'micro') GROUP BY unit_cd, patient_id, local_date)
            GROUP BY unit_cd""",
    )
    for estimate, exact in align_by_key(
        approx_cohort_overlap(spark, folder), exact_rows, 1
    ):
        is_study_unit, cbc_count, micro_count, overlap_count = estimate
        assert is_study_unit == exact[0]
        assert (cbc_count, micro_count) == pytest.approx(exact[1:3], rel=0.05, abs=2)
        assert abs(overlap_count - exact[3]) <= max(2, 0.03 * exact[4])
        assert 0 <= overlap_count <= min(cbc_count, micro_count)


def test_approx_result_quantiles_within_rank_error(spark, folder):
    exact_rows = run_exact_query(
        folder,
        """SELECT task_assay_cd, service_resource_cd, list_sort(list(result_value_numeric))
           FROM measurements GROUP BY ALL""",
    )
    for (count, *quantiles), (sorted_values,) in align_by_key(
        approx_result_quantiles(spark, folder), exact_rows, 2
    ):
        assert count == len(sorted_values)
        assert quantiles == sorted(quantiles)
        for rank, value in zip(QUANTILES.values(), quantiles):
            assert value in sorted_values
            assert bisect_left(sorted_values, value) <= (rank + 0.005) * count + 1
            assert bisect_right(sorted_values, value) >= (rank - 0.005) * count - 1


def test_approx_heavy_keys_within_tolerance(spark, folder):
    estimated_counts = {
        (column, key): count
        for column, key, count in approx_heavy_keys(spark, folder).collect()
    }
    for column in ("patient_id", "encntr_id", "catalog_cd", "patient_fac_cd"):
        exact_counts = run_exact_query(
            folder, f"SELECT {column}, count(*) FROM charge_event GROUP BY ALL"
        )
        total = sum(count for _, count in exact_counts)
        for key, count in exact_counts:
            if (column, key) in estimated_counts:
                assert key is not None and count >= 0.005 * total
                assert abs(estimated_counts[column, key] - count) <= 0.005 * total
            else:
                assert key is None or count < 0.01 * total


def test_trimming_keeps_boundary_values_and_stops_at_max_passes(spark, small):
    boundary_case = [5.3] * 17 + [5.2, 5.4]
    inliers = [5.0, 5.1] * 10
    values_by_assay = {
        t.WBC: boundary_case,
        t.WBC_TWIN: [7.0],
        t.ANC: [*inliers, 1e11],
        t.PLATELETS: [*inliers, 1e2, 1e5, 1e8],
    }
    for assay, result_values in values_by_assay.items():
        for value in result_values:
            small.cbc(1, "08:00", str(value), assay)

    def expected_row(assay, retained_values, num_passes):
        stddev = stdev(retained_values) if len(retained_values) > 1 else None
        return (
            assay,
            len(values_by_assay[assay]),
            len(retained_values),
            num_passes,
            mean(retained_values),
            stddev,
        )

    result_df = trimmed_reference_intervals(spark, small.write(), max_passes=2)
    assert_same_rows(
        result_df.drop("kept_low", "kept_high").collect(),
        [
            expected_row(t.WBC, boundary_case, 0),
            expected_row(t.WBC_TWIN, [7.0], 0),
            expected_row(t.ANC, inliers, 1),
            expected_row(t.PLATELETS, [*inliers, 1e2], 2),
        ],
    )

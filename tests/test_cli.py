"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from labcohort import Lab
from labcohort.catalog import JOBS
from labcohort.cli import main
from labcohort.plans.backfill import ReportStore
from labcohort.upkeep.current_results import CurrentResults
from labcohort.upkeep.registry import EnrollmentRegistry
from tests.support import tables as t
from tests.support.tables import write_rows


@pytest.fixture
def run(spark, small):
    """Return a CLI runner over one patient with CBC and microbiology orders in a non-study unit."""
    person_id = small.person()
    small.cbc(person_id, "08:00", unit=t.OTHER_WARD)
    small.micro(person_id, "11:00", unit=t.OTHER_WARD)
    source_dir = small.write()
    return lambda *args: main([*map(str, args), "--source", source_dir])


@pytest.fixture
def study(tmp_path):
    path = tmp_path / "study.json"
    code_lists = t.CODE_LISTS | {"unit": [t.OTHER_WARD]}
    path.write_text(
        json.dumps(
            {"cutoff": "13:00", "file_prefix": "pilot ", "code_lists": code_lists}
        )
    )
    return path


@pytest.mark.parametrize("hours, pairs", [(3, 1), (2.5, 0)])
def test_run_passes_settings_to_job(run, study, tmp_path, hours, pairs):
    output = tmp_path / "pairs"
    run(
        "run",
        "rolling_window_pairs",
        "--set",
        f"within={hours}",
        "--study",
        study,
        "--output",
        output,
    )
    assert pq.read_table(output).num_rows == pairs


def test_unknown_setting_raises_and_lists_valid_settings(run):
    with pytest.raises(ValueError, match="within"):
        run("run", "rolling_window_pairs", "--set", "hours=3")


def test_sql_command_runs_parameterized_query_file(run, tmp_path, capsys):
    (tmp_path / "query.sql").write_text("SELECT lab_display(:code) AS shown")
    run("sql", tmp_path / "query.sql", "--set", f"code={t.CULTURE}")
    assert "Blood culture" in capsys.readouterr().out


def test_stream_command_processes_all_available_input(run, small, tmp_path):
    write_rows(
        tmp_path / "feed/charge_event/1.parquet",
        "charge_event",
        small.tables["charge_event"],
    )
    run(
        *("stream", "ingest", "--feed", tmp_path / "feed"),
        *("--checkpoint", tmp_path / "checkpoint", "--output", tmp_path / "store"),
    )
    assert sorted(pq.read_table(tmp_path / "store/charges")["route"].to_pylist()) == [
        "cbc",
        "micro",
    ]


def test_jobs_command_lists_every_job_with_summary(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_backfill_and_merge_commands_populate_target_tables(spark, small, tmp_path):
    person_id = small.person()
    small.cbc(person_id, "08:00")
    small.micro(person_id, "09:00")
    small.run("2024-03-05 10:00:00")
    source_dir = small.write()
    for command in ("backfill", "merge-results", "merge-registry"):
        main([command, "--source", source_dir, "--output", str(tmp_path / command)])
    assert ReportStore(spark, str(tmp_path / "backfill")).rows().count() == 1
    assert (
        CurrentResults(Lab(spark, source_dir), str(tmp_path / "merge-results"))
        .read()
        .count()
        == 1
    )
    assert (
        EnrollmentRegistry(spark, str(tmp_path / "merge-registry")).read().count() == 1
    )

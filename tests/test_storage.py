"""Test stores and staged tables."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnull, lit

from labcohort.operators.sizing import BROADCAST_BYTES, TASK_BYTES
from labcohort.storage.scratch import stage, staging_scope, write_table
from labcohort.storage.store import Store, Table
from tests.support.compare import plan_of, collect_sorted_rows, values

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
COLUMNS = {"id": "bigint", "text": "string", "day": "date"}
LOG_TABLE = Table("log", COLUMNS, key=("id",), partition_by=("day",))
STATE_TABLE = Table(
    "state", COLUMNS, key=("id",), partition_by=("day",), updatable=True
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id long, text string, day date"
    )


def test_later_steps_upsert_and_delete_rows(store, rows, tmp_path):
    with store.step() as step:
        step.write(
            STATE_TABLE,
            rows((1, "old", MONDAY), (2, "gone", MONDAY), (3, "kept", None)),
        )
    with store.step() as step:
        step.write(
            STATE_TABLE,
            rows((1, "new", MONDAY), (2, None, MONDAY)),
            remove=isnull("text"),
        )
    expected = [(1, "new", MONDAY), (3, "kept", None)]
    assert collect_sorted_rows(store.read(STATE_TABLE)) == expected

    compacted_store = store.compact_into(str(tmp_path / "compacted"), [STATE_TABLE])
    assert (
        collect_sorted_rows(compacted_store.history(STATE_TABLE), *COLUMNS) == expected
    )


def test_interrupted_step_commits_nothing(store, rows):
    with pytest.raises(InterruptedError), store.step() as step:
        step.write(LOG_TABLE, rows((1, "lost", MONDAY)))
        assert store.read(LOG_TABLE).isEmpty()
        raise InterruptedError
    with store.step() as step:
        step.write(LOG_TABLE, store.unseen(LOG_TABLE, rows((1, "again", MONDAY))))
    assert values(store.read(LOG_TABLE), "text") == ["again"]


def test_concurrent_commit_aborts_stale_writer(store, rows):
    with pytest.raises(RuntimeError, match="another job"), store.step() as stale_step:
        stale_step.write(LOG_TABLE, rows((1, "slow", MONDAY)))
        with store.step() as concurrent_step:
            concurrent_step.write(LOG_TABLE, rows((1, "quick", MONDAY)))
    assert values(store.read(LOG_TABLE), "text") == ["quick"]


def test_read_lists_only_requested_partitions(store, rows):
    with store.step() as step:
        step.write(LOG_TABLE, rows((1, "a", MONDAY), (2, "b", TUESDAY), (3, "c", None)))
    pruned_df = store.read(LOG_TABLE, [(MONDAY,), (None,), (date(1999, 1, 1),)])
    assert values(pruned_df, "id") == [1, 3]
    assert len(pruned_df.inputFiles()) == 2


def test_small_batch_is_deduplicated_without_shuffling_large_table(
    store, rows, settings
):
    with store.step() as step:
        step.write(
            LOG_TABLE, rows((1, "a", MONDAY), (None, "b", MONDAY), (3, "c", MONDAY))
        )
    settings({TASK_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    new_df = store.unseen(
        LOG_TABLE, stage(rows((1, "a", MONDAY), (None, "b", MONDAY), (4, "d", MONDAY)))
    )
    assert values(new_df, "text") == ["d"]
    assert "LeftSemi, BuildRight" in plan_of(new_df)


def test_large_batch_is_matched_exactly_despite_prefilter_false_positives(
    store, rows, settings
):
    with store.step() as step:
        step.write(
            LOG_TABLE, rows(*[(key, "old", MONDAY) for key in [None, *range(300)]])
        )
    settings({BROADCAST_BYTES: 100})
    batch_df = stage(rows(*[(key, "new", MONDAY) for key in [None, *range(250, 600)]]))
    assert values(store.unseen(LOG_TABLE, batch_df, staged=True), "id") == list(
        range(300, 600)
    )
    assert values(store.read_matching(LOG_TABLE, batch_df.select("id")), "id") == [
        None,
        *range(250, 300),
    ]


def test_append_only_table_rejects_deletes(store, rows):
    with pytest.raises(ValueError, match="append-only"), store.step() as step:
        step.write(LOG_TABLE, rows((1, "a", MONDAY)), remove=lit(True))


def test_staging_scope_uses_checkpoint_dir_and_cleans_up_only_own_files(
    spark, settings, tmp_path
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        inner_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert inner_file.is_relative_to(tmp_path) and inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(5), str(tmp_path / "table"))

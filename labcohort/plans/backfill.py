"""Backfill and store the report for every recorded run.

A backfill is not a point-in-time query: it uses current statuses, units and names.
"""

import math
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from labcohort.operators.sequences import row_index
from labcohort.operators.sizing import broadcast_if_small
from labcohort.plans.extracts import build_prefiltered_entries, build_extract_entries
from labcohort.plans.pairing import (
    REPORT_COLUMNS,
    build_numbered_report,
    count_report_rows,
)
from labcohort.plans.windows import join_charges_to_runs, get_valid_runs
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.files import Folder
from labcohort.storage.scratch import (
    resolve_output_folder,
    new_scratch_location,
    stage,
    staging_scope,
)
from labcohort.storage.store import STEP, Store, Table
from labcohort.study import DEFAULT_STUDY, Study

REPORT_ROWS = Table(
    "report_rows",
    {"run_id": "bigint", "row_index": "bigint", **REPORT_COLUMNS},
    partition_by=("run_id",),
)
FINISHED_RUNS = Table(
    "finished_runs",
    {"run_id": "bigint", "report_rows": "bigint", "rows_step": "bigint"},
    key=("run_id",),
    updatable=True,
)


class ReportStore:
    """Report storage partitioned by run. A run's rows come from the last step that completed it."""

    def __init__(self, spark: SparkSession, location: str):
        self._store = Store(spark, location)

    def is_new(self) -> bool:
        """Return True if nothing has been stored yet."""
        return self._store.is_new()

    def finished(self) -> DataFrame:
        """Return ``run_id`` and ``report_rows`` for every stored run, including empty ones."""
        return self._store.read(FINISHED_RUNS).drop("rows_step")

    def unfinished(self, runs: DataFrame) -> DataFrame:
        """Return the ``runs`` that have no stored report."""
        return runs.join(self.finished(), "run_id", "left_anti")

    def rows(self) -> DataFrame:
        """Return the current rows of all stored reports."""
        latest_steps = self._store.read(FINISHED_RUNS).select(
            "run_id", col("rows_step").alias(STEP)
        )
        history = self._store.history(REPORT_ROWS)
        current_rows = history.join(
            broadcast_if_small(latest_steps), ["run_id", STEP], "left_semi"
        )
        return current_rows.select(*REPORT_ROWS.columns)

    def save(self, runs: DataFrame, entries: DataFrame, study: Study) -> None:
        """Pair the staged ``entries`` and atomically save them as the reports for ``runs``."""
        report_rows = build_numbered_report(entries, study)
        row_counts = runs.select("run_id").join(
            count_report_rows(entries, study), "run_id", "left"
        )
        with self._store.step() as step:
            finished_runs = row_counts.fillna({"report_rows": 0}).withColumn(
                "rows_step", lit(step.number)
            )
            step.write_all([(REPORT_ROWS, report_rows), (FINISHED_RUNS, finished_runs)])


def cohort_backfill(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    runs: DataFrame | None = None,
    output: str | None = None,
    rerun: Collection[int] = (),
    runs_per_step: int = 100,
) -> DataFrame:
    """Build and store a report for every run that lacks one, and return all stored rows.

    Args:
        runs: Runs to backfill, with the ``report_run`` schema. Defaults to that table.
        output: Report store directory. An interrupted job resumes from the reports stored there.
        rerun: IDs of runs to recompute. Their rows are replaced; other runs are unchanged.
        runs_per_step: Number of consecutive runs to pair and save per batch. The source is read
            once for all runs, regardless of batch size.
    """
    lab = Lab(spark, source, study)
    valid_runs = get_valid_runs(
        lab if runs is None else lab.with_tables(report_run=runs)
    )
    store = ReportStore(spark, resolve_output_folder(spark, output, "cohort_backfill"))
    runs_to_skip = store.finished().filter(~col("run_id").isin(list(rerun)))
    with staging_scope(spark):
        pending_runs = stage(valid_runs.join(runs_to_skip, "run_id", "left_anti"))
        for batch, entries in _iter_run_batches(
            lab, pending_runs, runs_per_step, from_scratch=store.is_new()
        ):
            with staging_scope(spark):
                store.save(batch, entries, study)
    return store.rows()


def _iter_run_batches(
    lab: Lab, runs: DataFrame, runs_per_step: int, from_scratch: bool
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each batch's runs and staged entries in chronological order, from one source pass."""
    num_batches = math.ceil(runs.count() / runs_per_step)
    if num_batches == 0:
        return
    charges = join_charges_to_runs(lab, runs)
    if from_scratch:
        entries = build_extract_entries(lab, charges, for_pairing=True)
    else:
        entries = build_prefiltered_entries(lab, charges)
    if num_batches == 1:
        yield runs, stage(entries)
        return

    indexed_runs = row_index(
        runs.select("run_id", "window_end"), [], ["window_end", "run_id"]
    )
    batch_col = floor(col("row_index") / runs_per_step).alias("batch")
    run_batches = stage(indexed_runs.select("run_id", batch_col))
    scratch_dir = Folder(lab.spark, new_scratch_location(lab.spark))
    batched_entries = entries.join(broadcast_if_small(run_batches), "run_id").hint(
        "rebalance", "batch"
    )
    batched_entries.write.partitionBy("batch").parquet(scratch_dir.location)
    for batch_id in range(num_batches):
        scratch_dir.make(f"batch={batch_id}")
        partition_df = lab.spark.read.schema(entries.schema).parquet(
            scratch_dir / f"batch={batch_id}"
        )
        yield run_batches.filter(col("batch") == batch_id), partition_df

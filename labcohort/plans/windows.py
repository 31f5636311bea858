"""Reporting windows: the range of receipt times that each report run covers.

A window spans from the study's early or late start on the launch date to the launch time,
inclusive. A launch before the early start is valid but has an empty window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from labcohort.functions.times import (
    at_time_of_day,
    format_datetime,
    local_date,
    local_to_utc,
    parse_timestamp,
    timestamp,
)
from labcohort.operators.sizing import broadcast_if_small, fits_one_task
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.study import DEFAULT_STUDY, Study

SCRIPT = "script"
NOTEBOOK = "notebook"


@dataclass(frozen=True)
class Launch:
    """Parameters of a single report run.

    Attributes:
        at: Local launch time. Fractional seconds are ignored.
        recipients: Recipients of the report message.
        entry_point: ``SCRIPT``, or ``NOTEBOOK`` for the later cutoff and a table with no index.
        cutoff: Overrides the study's cutoff for that entry point.
        run_id: Identifies the run in the output folder. Defaults to the launch's file timestamp.
    """

    at: datetime
    recipients: Sequence[str] = ()
    entry_point: str = SCRIPT
    cutoff: time | None = None
    run_id: int | None = None

    def as_run(self, lab: Lab) -> DataFrame:
        """Return this launch as a single-row DataFrame in the format of ``get_valid_runs``."""
        # A literal id would be constant-folded into join conditions, forcing nested loop joins.
        run = lab.spark.range(self._id, self._id + 1, numPartitions=1).toDF("run_id")
        recipients = lit(list(self.recipients)).cast("array<string>")
        run_columns = {"entry_point": lit(self.entry_point), "recipients": recipients}
        return run.withColumns(run_columns | self._window(lab.study))

    def charges(self, lab: Lab) -> DataFrame:
        """Return the charges in this launch's window, with its ``run_id`` and ``end_utc``."""
        window = self._window(lab.study)
        window_charges = lab.charges_between(
            window["window_start"], window["window_end"]
        )
        run_id = lit(self._id).cast("bigint")
        return window_charges.withColumns(
            {"run_id": run_id, "end_utc": window["end_utc"]}
        )

    @property
    def _id(self) -> int:
        return int(f"{self.at:%Y%m%d%H%M%S}") if self.run_id is None else self.run_id

    def _window(self, study: Study) -> dict[str, Column]:
        launched_at = timestamp(self.at.replace(microsecond=0))
        if self.cutoff is None:
            cutoff = _get_cutoff(launched_at, lit(self.entry_point), study)
        else:
            cutoff = at_time_of_day(launched_at, self.cutoff)
        return compute_report_window(launched_at, cutoff, study)


def compute_report_window(
    launched_at: Column, cutoff: Column, study: Study
) -> dict[str, Column]:
    """Compute the window bounds and file timestamp from a local launch time and that day's cutoff.

    All columns are null if the launch time is null.
    """
    start = when(
        launched_at < cutoff, at_time_of_day(launched_at, study.early_start)
    ).otherwise(at_time_of_day(launched_at, study.late_start))
    return {
        "window_start": start,
        "window_end": launched_at,
        "start_utc": local_to_utc(start, study.zone),
        "end_utc": local_to_utc(launched_at, study.zone),
        "file_stamp": format_datetime(launched_at, "stamp"),
    }


def run_windows(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each recorded run's window and file timestamp, flagging invalid launch times."""
    return _load_recorded_runs(Lab(spark, source, study)).select(
        "run_id",
        "is_valid",
        "window_start",
        "window_end",
        "start_utc",
        "end_utc",
        "file_stamp",
    )


def get_valid_runs(lab: Lab) -> DataFrame:
    """Return the valid runs in ``report_run`` with their windows, entry points and recipients."""
    return _load_recorded_runs(lab).filter("is_valid").drop("is_valid", "launched_at")


def join_windows(
    df: DataFrame, windows: DataFrame, received_col: str, zone: str, how: str = "inner"
) -> DataFrame:
    """Join each row to every window that contains its UTC timestamp ``received_col``.

    ``df`` must have ``receipt_date``, and ``windows`` must have ``start_utc`` and ``end_utc``.
    Using the date as an equi-join key lets Spark run this range join as a hash join.
    """
    dates = sequence(local_date("start_utc", zone), local_date("end_utc", zone))
    is_nonempty = col("start_utc") <= col("end_utc")
    windows_by_date = windows.withColumn("_day", explode(when(is_nonempty, dates)))
    same_date = col(RECEIPT_DATE) == col("_day")
    in_window = col(received_col).between(col("start_utc"), col("end_utc"))
    return df.join(
        broadcast_if_small(windows_by_date), same_date & in_window, how
    ).drop("_day")


def join_charges_to_runs(lab: Lab, runs: DataFrame) -> DataFrame:
    """Return one row per charge and run that covers it, with the ``run_id`` and ``end_utc``."""
    windows = runs.select("run_id", "start_utc", "end_utc")
    charges = lab.charges()
    if not fits_one_task(charges):
        charges = _prune_charges_to_windows(lab, windows)
    return join_windows(charges, windows, "in_lab_dt_tm", lab.study.zone)


def _prune_charges_to_windows(lab: Lab, windows: DataFrame) -> DataFrame:
    """Push the windows' overall time range into the scan so it can skip files and partitions."""
    bounds = windows.agg(F.min("start_utc"), F.max("end_utc")).first()
    if None in tuple(bounds):
        return lab.charges().filter(lit(False))
    return lab.charges_between(*map(timestamp, bounds), zone="UTC")


def _load_recorded_runs(lab: Lab) -> DataFrame:
    launched_at = col("launched_at")
    cutoff = _get_cutoff(launched_at, col("entry_point"), lab.study)
    window = compute_report_window(launched_at, cutoff, lab.study)
    runs = lab.table("report_run").withColumn(
        "launched_at", parse_timestamp("launched_at")
    )
    return runs.withColumns({"is_valid": launched_at.isNotNull(), **window})


def _get_cutoff(launched_at: Column, entry_point: Column, study: Study) -> Column:
    notebook_cutoff = at_time_of_day(launched_at, study.notebook_cutoff)
    script_cutoff = at_time_of_day(launched_at, study.cutoff)
    return when(entry_point == NOTEBOOK, notebook_cutoff).otherwise(script_cutoff)

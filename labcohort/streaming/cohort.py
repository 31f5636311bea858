"""Streaming version of the cohort report, replacing repeated batch runs."""

from datetime import time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, unix_date, when

from labcohort.functions.times import at_time_of_day, interval
from labcohort.operators.prefilter import KeyPrefilter
from labcohort.operators.sizing import fits_broadcast, stage_if_large
from labcohort.plans.charges import is_cbc, is_micro
from labcohort.plans.extracts import ENTRY_COLUMNS, ENTRY_KEY, build_extract_entries
from labcohort.plans.pairing import REPORT_COLUMNS, get_join_key, pair_entries
from labcohort.plans.windows import compute_report_window
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.storage.scratch import stage
from labcohort.storage.store import Partitions, Step, Table
from labcohort.streaming.job import StreamJob, build_incremental_join_sides
from labcohort.study import Study

ENTRIES = Table(
    "entries",
    {**ENTRY_COLUMNS, RECEIPT_DATE: "date"},
    key=ENTRY_KEY,
    partition_by=(RECEIPT_DATE,),
)
PAIRS = Table(
    "pairs",
    {"window_start": "timestamp_ntz", **REPORT_COLUMNS, RECEIPT_DATE: "date"},
    partition_by=(RECEIPT_DATE,),
)

# Synthetic run ids for the two daily windows, which replace report runs.
_EARLY, _LATE = 0, 1


class CohortStream(StreamJob):
    """Store each CBC and micro pair once per window, as soon as both sides have arrived.

    Each day uses the two longest possible report windows: one ending a second before the cutoff,
    the other a second before midnight. A charge is joined to the results in the static tables at
    the time it arrives; redelivering it later adds any versions accepted since.
    """

    tables = (ENTRIES, PAIRS)

    def update(self, batch: Lab, step: Step) -> None:
        study = batch.study
        days = ENTRIES.partitions_of(batch.charges())
        entries = build_extract_entries(
            batch, _assign_daily_windows(batch.charges(), days, study)
        )
        entries = entries.withColumn(RECEIPT_DATE, col("received_local").cast("date"))
        stored_df = self.store.read(ENTRIES, days)
        if not fits_broadcast(stored_df):
            # The batch is scanned more than once only when deduplicating against many stored entries.
            entries = stage_if_large(entries)
        new_df = stage(self.store.unseen(ENTRIES, entries, days, staged=True))

        key = [RECEIPT_DATE, *get_join_key(study)]
        candidates = self._pairable(new_df, stored_df, key)
        stored_matches = self.store.read_matching(
            ENTRIES, candidates.select(*key).distinct(), days
        )
        pairs = pair_entries(
            *build_incremental_join_sides(stored_matches, candidates, is_cbc()),
            [*key, "pairing"]
        )
        start = when(
            col("run_id") == _EARLY, at_time_of_day(RECEIPT_DATE, study.early_start)
        )
        start = start.otherwise(at_time_of_day(RECEIPT_DATE, study.late_start))
        step.write_all(
            [(ENTRIES, new_df), (PAIRS, pairs.withColumn("window_start", start))]
        )

    def result(self) -> DataFrame:
        return self.store.read(PAIRS).drop(RECEIPT_DATE)

    def _pairable(
        self, new_df: DataFrame, stored_df: DataFrame, key: list[str]
    ) -> DataFrame:
        """Prefilter a large batch, dropping most entries whose join key has no micro order yet."""
        if fits_broadcast(new_df):
            return new_df
        micro_entries = stored_df.unionByName(new_df).filter(is_micro())
        return stage(KeyPrefilter(micro_entries.select(*key)).passed(new_df))


def _assign_daily_windows(
    charges: DataFrame, days: Partitions, study: Study
) -> DataFrame:
    """Join each charge to the daily windows that contain it, yielding zero, one or two rows.

    Converting window bounds to UTC is expensive, so it is done once per date in ``days``.
    """
    dates = lit([day.isoformat() for (day,) in days if day is not None]).cast(
        "array<date>"
    )
    cutoff = at_time_of_day(RECEIPT_DATE, study.cutoff)
    run_time = when(col("run_id") == _EARLY, cutoff - interval(timedelta(seconds=1)))
    run_time = run_time.otherwise(at_time_of_day(RECEIPT_DATE, time(23, 59, 59)))
    windows = (
        charges.sparkSession.range(1, numPartitions=1)
        .withColumn(RECEIPT_DATE, explode(dates))
        .withColumn("run_id", explode(lit([_EARLY, _LATE]).cast("array<bigint>")))
        .withColumns(compute_report_window(run_time, cutoff, study))
        .select(unix_date(RECEIPT_DATE).alias("day"), "run_id", "start_utc", "end_utc")
    )
    # A broadcast join uses far less memory with an integer join key than with a date key.
    same_day = unix_date(RECEIPT_DATE) == col("day")
    in_window = col("in_lab_dt_tm").between(col("start_utc"), col("end_utc"))
    return charges.join(broadcast(windows), same_day & in_window)

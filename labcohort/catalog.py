"""Registry of the batch and streaming jobs exposed by the CLI, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from labcohort.analytics import (
    estimates,
    launch_times,
    result_checks,
    turnaround,
    usual_ranges,
    volumes,
)
from labcohort.audits import coverage, funnel, integrity, matching, printing
from labcohort.identity import clusters, mrn
from labcohort.models import (
    duplicates,
    forecast,
    micro_likelihood,
    profiles,
    waiting_time,
)
from labcohort.plans import (
    aliases,
    analyst_sql,
    backfill,
    charges,
    extracts,
    report,
    results,
    steps,
    windows,
)
from labcohort.sources import snapshot
from labcohort.specimens import enrollment, outcomes, panel, partners, pull_list
from labcohort.streaming.cohort import CohortStream
from labcohort.streaming.episodes import EpisodeStream
from labcohort.streaming.hourly import HourlyReceiptsStream
from labcohort.streaming.ingest import ChargeIngestStream
from labcohort.streaming.receipts import EligibilityAlertStream, UnmatchedSpecimenStream
from labcohort.streaming.release import ResultReleaseStream
from labcohort.upkeep import late_refresh

_JOB_MODULES = (
    *(
        report,
        backfill,
        late_refresh,
        extracts,
        windows,
        charges,
        results,
        aliases,
        analyst_sql,
    ),
    *(steps, snapshot, matching, coverage, funnel, integrity, printing, mrn, clusters),
    *(pull_list, panel, partners, enrollment, outcomes),
    *(result_checks, usual_ranges, turnaround, launch_times, volumes, estimates),
    *(micro_likelihood, waiting_time, forecast, profiles, duplicates),
)

# A batch job is any function in these modules whose first parameters are (spark, source, study).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:3] == ["spark", "source", "study"]
}

STREAMS = {
    "cohort": CohortStream,
    "ingest": ChargeIngestStream,
    "hourly": HourlyReceiptsStream,
    "release": ResultReleaseStream,
    "unmatched": UnmatchedSpecimenStream,
    "alerts": EligibilityAlertStream,
    "episodes": EpisodeStream,
}

# String parser for each setting type. Durations are given in hours.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
    timedelta: lambda hours: timedelta(hours=float(hours)),
}


def parse_settings(job: Callable, raw_settings: Mapping[str, str]) -> dict[str, object]:
    """Parse string settings into typed keyword arguments for a job."""
    params = list(inspect.signature(job).parameters.values())[3:]
    parsers = {
        param.name: parse
        for param in params
        for param_type, parse in _PARSERS.items()
        if param.annotation in (param_type, param_type | None)
        and param.name != "output"
    }
    for name in raw_settings:
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has {list(parsers)}"
            )
    required = [param.name for param in params if param.default is param.empty]
    if missing := [name for name in required if name not in raw_settings]:
        raise ValueError(f"{job.__name__} needs the settings {missing}")
    return {name: parsers[name](value) for name, value in raw_settings.items()}


def writes_output(job: Callable) -> bool:
    """Return whether a job writes files, a table or a model to its own ``output`` folder."""
    return "output" in (job.__kwdefaults__ or {})


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]

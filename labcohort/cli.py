"""Cohort reporting over a hospital laboratory's tables, on Spark."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, time, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from labcohort.catalog import (
    JOBS,
    STREAMS,
    parse_settings,
    get_job_summary,
    writes_output,
)
from labcohort.functions.times import now
from labcohort.plans.analyst_sql import run_parameterized_query
from labcohort.plans.backfill import cohort_backfill
from labcohort.plans.report import deliver_report
from labcohort.plans.windows import Launch, get_valid_runs
from labcohort.session import build_session
from labcohort.sinks.csv_reports import consolidate_archive
from labcohort.sources.charge_files import ingest_charge_files
from labcohort.sources.database import Database, extract_charges
from labcohort.sources.lab import Lab
from labcohort.sources.snapshot import Snapshot
from labcohort.streaming.job import Feed
from labcohort.study import DEFAULT_STUDY, Study
from labcohort.upkeep.charge_store import ChargeStore
from labcohort.upkeep.current_results import CurrentResults
from labcohort.upkeep.registry import EnrollmentRegistry, get_listed_persons


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _cmd_report(options: Namespace) -> None:
    """Deliver the report for one launch: CSV, HTML and an outbox message."""
    lab = _lab(options)
    launched_at = options.at or now(lab.study.zone)
    launch = Launch(
        launched_at, options.to, cutoff=options.cutoff, run_id=options.run_id
    )
    report_df = deliver_report(lab, launch, options.output)
    print(
        f"{report_df.count()} rows up to {launched_at:%Y-%m-%d %H:%M:%S} in {options.output}"
    )


def _cmd_backfill(options: Namespace) -> None:
    """Backfill reports for recorded launches that do not have one yet."""
    lab = _lab(options)
    runs = lab.spark.read.parquet(options.runs) if options.runs else None
    report_df = cohort_backfill(
        lab.spark,
        lab.source,
        lab.study,
        runs=runs,
        output=options.output,
        rerun=options.rerun,
    )
    print(f"{report_df.count()} report rows in {options.output}")


def _cmd_run(options: Namespace) -> None:
    """Run one of the batch jobs listed by 'jobs'."""
    lab, job = _lab(options), JOBS[options.job]
    settings = parse_settings(job, dict(options.set))
    if writes_output(job):
        job(lab.spark, lab.source, lab.study, output=options.output, **settings).show()
    else:
        _show_or_write(
            job(lab.spark, lab.source, lab.study, **settings), options.output
        )


def _cmd_sql(options: Namespace) -> None:
    """Run a report SQL file with the laboratory helpers available."""
    sql = options.file.read_text(encoding="utf-8")
    _show_or_write(
        run_parameterized_query(_lab(options), sql, dict(options.set)), options.output
    )


def _cmd_stream(options: Namespace) -> None:
    """Run a streaming job on a feed."""
    job = STREAMS[options.job](_lab(options), options.output)
    trigger_interval = (
        None if options.every is None else timedelta(seconds=options.every)
    )
    job.start(
        Feed(options.feed), options.checkpoint, trigger_interval
    ).awaitTermination()


def _cmd_compact(options: Namespace) -> None:
    """Compact a stopped stream's store into a new folder, from which the stream can resume."""
    STREAMS[options.job](_lab(options), options.store).compact_into(options.output)


def _cmd_merge_charges(options: Namespace) -> None:
    """Merge the source's charges into a charge store as a single delivery."""
    lab = _lab(options)
    store = ChargeStore(lab.spark, options.output, lab.study)
    store.merge(lab.table("charge_event"), options.delivery)


def _cmd_merge_results(options: Namespace) -> None:
    """Merge the source's result versions into the current results table as a single delivery."""
    lab = _lab(options)
    CurrentResults(lab, options.output).apply(lab.table("perform_result"))


def _cmd_merge_registry(options: Namespace) -> None:
    """Merge the persons listed in the source's runs into the enrollment registry."""
    lab = _lab(options)
    EnrollmentRegistry(lab.spark, options.output).merge(
        get_listed_persons(lab, get_valid_runs(lab))
    )


def _cmd_extract_charges(options: Namespace) -> None:
    """Extract charges for the study's procedures from the database for a local time range."""
    lab = _lab(options)
    if not isinstance(lab.source, Database):
        raise SystemExit("extract-charges reads from --database alone")
    _show_or_write(
        extract_charges(lab, lab.source, options.start, options.end), options.output
    )


def _cmd_ingest_files(options: Namespace) -> None:
    """Ingest exported charge files, quarantining records that do not identify a specimen."""
    charges = ingest_charge_files(build_session(), options.files, options.output)
    charges.groupBy("verdict").count().show()


def _cmd_consolidate(options: Namespace) -> None:
    """Consolidate a folder of exported reports into a single history of specimen pairs."""
    history = consolidate_archive(build_session(), options.archive, options.output)
    print(f"{history.count()} specimen pairs in {options.output}")


def _cmd_jobs(options: Namespace) -> None:
    """List the batch jobs."""
    for name, job in JOBS.items():
        print(f"{name:<28} {get_job_summary(job)}")


def _lab(options: Namespace) -> Lab:
    study = (
        Study.from_settings(_read_json(options.study))
        if options.study
        else DEFAULT_STUDY
    )
    if options.zone:
        study = replace(study, zone=options.zone)
    if options.same_person:
        study = replace(study, match_on_person=True)
    source = (
        Database(**_read_json(options.database)) if options.database else options.source
    )
    if options.snapshot:
        source = Snapshot(options.snapshot, study_tables=source)
    spark = build_session()
    if options.charge_store:
        source = ChargeStore(spark, options.charge_store, study).as_source(source)
    return Lab(spark, source, study)


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show()
    else:
        df.write.parquet(output)


def _read_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_source_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of <table>.parquet exports")
    source_group.add_argument(
        "--database", type=Path, help="JSON file of JDBC settings"
    )
    parser.add_argument(
        "--snapshot", help="read the laboratory's tables from this snapshot"
    )
    parser.add_argument(
        "--charge-store", help="read the charges from this charge store"
    )
    parser.add_argument("--study", type=Path, help="JSON file of study settings")
    parser.add_argument("--zone", help="overrides the study's time zone")
    parser.add_argument(
        "--same-person", action="store_true", help="never pair two persons"
    )
    return parser


def _add_command(
    commands,
    name: str,
    action: Callable,
    *,
    reads_source: bool = True,
    needs_output: bool = True,
) -> ArgumentParser:
    parents = [_build_source_parser()] if reads_source else []
    subparser = commands.add_parser(name, help=get_job_summary(action), parents=parents)
    subparser.description = get_job_summary(action)
    subparser.add_argument("--output", required=needs_output, help="folder to write to")
    subparser.set_defaults(command=action)
    return subparser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="labcohort", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    command = partial(_add_command, commands)

    report = command("report", _cmd_report)
    report.add_argument(
        "--at", type=datetime.fromisoformat, help="local launch time; default now"
    )
    report.add_argument(
        "--cutoff", type=time.fromisoformat, help="overrides the study's cutoff"
    )
    report.add_argument(
        "--to", nargs="+", default=[], metavar="ADDRESS", help="recipients"
    )
    report.add_argument(
        "--run-id", type=int, help="names the run's folders; default its stamp"
    )

    backfill = command("backfill", _cmd_backfill)
    backfill.add_argument(
        "--runs", help="Parquet table of launches; default report_run"
    )
    backfill.add_argument("--rerun", nargs="+", type=int, default=[], metavar="RUN_ID")

    run = command("run", _cmd_run, needs_output=False)
    run.add_argument("job", choices=JOBS, metavar="job")
    sql = command("sql", _cmd_sql, needs_output=False)
    sql.add_argument("file", type=Path)
    for subparser in (run, sql):
        subparser.add_argument(
            "--set",
            action="append",
            type=_parse_key_value,
            default=[],
            metavar="NAME=VALUE",
        )

    stream = command("stream", _cmd_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--feed", required=True, help="folder with a subfolder per streamed table"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream.add_argument(
        "--every", type=int, metavar="SECONDS", help="default: drain and stop"
    )

    compact = command("compact", _cmd_compact)
    compact.add_argument("job", choices=STREAMS)
    compact.add_argument("store", help="the stream's present output folder")

    extract = command("extract-charges", _cmd_extract_charges)
    for bound in ("start", "end"):
        extract.add_argument(
            bound, type=datetime.fromisoformat, help="local time, included"
        )

    command("merge-charges", _cmd_merge_charges).add_argument(
        "--delivery", type=int, required=True
    )
    command("merge-results", _cmd_merge_results)
    command("merge-registry", _cmd_merge_registry)
    command("ingest-files", _cmd_ingest_files, reads_source=False).add_argument("files")
    command("consolidate", _cmd_consolidate, reads_source=False).add_argument("archive")
    commands.add_parser("jobs", help=get_job_summary(_cmd_jobs)).set_defaults(
        command=_cmd_jobs
    )
    return parser

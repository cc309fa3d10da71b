"""Command-line interface. See ``python -m starloom --help``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from functools import partial, reduce
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from starloom.jobs.catalog import Job, discover_jobs
from starloom.jobs.model import FEEDS, LOAD_GROUPS
from starloom.plans.runlog import Run, now, open_run
from starloom.plans.runner import DEBUG, WORK, Runner
from starloom.session import build_session
from starloom.sources.mart import Mart
from starloom.streaming.recurring import TRIGGER_INTERVAL, RecurringRuns

PREVIEW = "PREVIEW"

Command = Callable[[Namespace], int]

_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    return options.command(options)


def _list_jobs(options: Namespace) -> int:
    """List the available jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(options: Namespace) -> int:
    """Run one job."""
    job = discover_jobs().get(options.name)
    if job is None:
        raise SystemExit(f"there is no job {options.name}; see 'starloom jobs'")
    job_kwargs = _build_job_arguments(job, options)
    _write_or_show(
        job(build_session(options.master), options.data, **job_kwargs), options
    )
    return 0


def _load(options: Namespace) -> int:
    """Run the registered loads in the given load groups, or resume their interrupted run."""
    mart = _mart(options)
    make_runner = partial(
        Runner,
        mart,
        only_enabled=options.only_enabled,
        log_successes=not options.errors_only,
        numeric_priority=options.numeric_priority,
    )
    if options.mode == DEBUG:
        _write_or_show(
            reduce(
                DataFrame.union,
                (make_runner().run_group(group, DEBUG) for group in options.groups),
            ),
            options,
        )
        return 0
    if options.mode == PREVIEW:
        runner = make_runner(Run(options.run_time))
        report_df = runner.preview(runner.loads(*options.groups))
        failure_condition = "error IS NOT NULL"
    else:
        explicit_run = options.run_id and nullcontext(
            Run(options.run_time, options.run_id)
        )
        with explicit_run or open_run(
            mart, f"load {' '.join(options.groups)}", options.run_time
        ) as run:
            print(f"run {run.id}", flush=True)
            runner = make_runner(run)
            report_df, failure_condition = (
                runner.execute(runner.loads(*options.groups)),
                "NOT succeeded",
            )
    _write_or_show(report_df, options)
    return 0 if report_df.filter(failure_condition).isEmpty() else 1


def _schedule(options: Namespace) -> int:
    """Run the registered loads on new files, once or on a schedule, or suspend or resume the schedule."""
    schedule = RecurringRuns(_mart(options), options.feeds, options.groups)
    actions = {
        "start": lambda: schedule.run_by_the_clock(options.every),
        "once": schedule.run_now,
        "suspend": schedule.suspend,
        "resume": schedule.resume,
    }
    actions[options.action]()
    return 0


def _query(options: Namespace) -> int:
    """Run a SELECT over the mart's tables."""
    _write_or_show(_mart(options).query(options.sql), options)
    return 0


def _compact(options: Namespace) -> int:
    """Compact a table into fewer files without changing its data."""
    _mart(options).table(options.table).compact(options.buckets)
    return 0


def _publish(options: Namespace) -> int:
    """Publish tables as views in the session catalog. Subsequent loads keep the views up to date."""
    for table in options.tables:
        print(_mart(options).publish(table, options.database))
    return 0


def _list_unused(options: Namespace) -> int:
    """List directories that are no longer used by any table. Run this only when no load is in progress."""
    for directory in _mart(options).unused_folders():
        print(directory)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starloom", description="Load and maintain a dimensional mart on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    def add_command(
        name: str, command: Command, needs_mart: bool = True, has_result: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--data", required=True, help="folder of delivered tables"
        )
        subparser.add_argument(
            "--mart", required=needs_mart, help="folder in which the mart is stored"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if has_result:
            subparser.add_argument(
                "--output",
                help="new folder for the result as Parquet, instead of showing it",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                metavar="ROWS",
                help="how many rows to show",
            )
        return subparser

    job_parser = add_command("job", _run_job, needs_mart=False, has_result=True)
    job_parser.add_argument("name")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    load_parser = add_command("load", _load, has_result=True)
    load_parser.add_argument(
        "groups",
        nargs="+",
        metavar="GROUP",
        help="in the order in which they should run",
    )
    load_parser.add_argument(
        "--mode",
        choices=(WORK, DEBUG, PREVIEW),
        default=WORK,
        help="DEBUG only lists steps, PREVIEW only counts rows",
    )
    load_parser.add_argument(
        "--run-id", help="your own id for the run; no load is done twice under one id"
    )
    load_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now(),
        help="stamps inserted rows",
    )
    load_parser.add_argument(
        "--only-enabled", action="store_true", help="skip sources that aren't enabled"
    )
    load_parser.add_argument(
        "--errors-only", action="store_true", help="log only failures"
    )
    load_parser.add_argument(
        "--numeric-priority",
        action="store_true",
        help="order priorities as numbers, not as text",
    )

    schedule_parser = add_command("schedule", _schedule)
    schedule_parser.add_argument(
        "action", choices=("start", "once", "suspend", "resume")
    )
    schedule_parser.add_argument(
        "--every", default=TRIGGER_INTERVAL, help="the interval between runs"
    )
    schedule_parser.add_argument(
        "--feeds",
        nargs="+",
        default=FEEDS,
        help="the delivered tables to watch for new files",
    )
    schedule_parser.add_argument(
        "--groups", nargs="+", default=LOAD_GROUPS, help="the load groups, in order"
    )

    add_command("query", _query, has_result=True).add_argument("sql")
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--buckets",
        type=int,
        help="from now on, spread its keys over this many partitions",
    )
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("tables", nargs="+", metavar="TABLE")
    publish_parser.add_argument("--database", help="instead of the current one")
    add_command("unused", _list_unused)
    return parser


def _build_job_arguments(job: Job, options: Namespace) -> dict[str, Any]:
    """Build the keyword arguments the job accepts from the mart directory, current time and ``--set`` values."""
    type_hints = get_type_hints(job)
    param_names = list(inspect.signature(job).parameters)[2:]
    job_kwargs = {"mart_dir": options.mart, "run_time": now()}
    for setting in options.set:
        name, _, raw_value = setting.partition("=")
        if name not in param_names:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it takes: {', '.join(param_names) or 'none'}"
            )
        param_type, *_ = get_args(type_hints[name]) or [type_hints[name]]
        job_kwargs[name] = _ARGUMENT_PARSERS[param_type](raw_value)
    return {name: value for name, value in job_kwargs.items() if name in param_names}


def _mart(options: Namespace) -> Mart:
    return Mart(build_session(options.master), options.data, options.mart)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=100)

"""Entry points for loads that are configured in the registry rather than in code."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, regexp_extract

from starloom.execution import create_local_dataframe
from starloom.functions.dates import timestamp_sql
from starloom.jobs.model import (
    CONTACT,
    CONTACT_FEED,
    CONTACT_ROLLUPS,
    FEEDS,
    LOAD_GROUPS,
    RUN_TIME,
)
from starloom.operators.joins import lookup_join
from starloom.operators.scd import SCD_STEPS
from starloom.plans.registry import register
from starloom.plans.runlog import now, open_run
from starloom.plans.runner import DEBUG, WORK, Runner
from starloom.sources.layouts import ID, LAYOUTS, STRING, columns
from starloom.sources.mart import Mart
from starloom.streaming.recurring import RecurringRuns


def preview_load_schedule(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """List the steps of every registered load without executing them (``DEBUG`` mode for all groups).

    Returns each step with its inputs, its outputs and its load's execution order within the group.
    """
    return Runner(Mart(spark, data_dir, mart_dir)).run_group(None, DEBUG)


def preview_registered_loads(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Dry-run the mart's registered loads and report what each would change, or why it would fail.

    Each load is evaluated against the tables that earlier loads would produce. Nothing is written to the mart.
    """
    runner = Runner(Mart(spark, data_dir, mart_dir))
    return runner.preview(runner.loads(*LOAD_GROUPS))


def run_dimension_loads(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    mode: str = WORK,
) -> DataFrame:
    """Run and log all loads in the ``DIM`` group in priority order, continuing on failure.

    Returns each load's outcome and target row count. Modes other than ``WORK`` only list the steps.
    """
    return _run(Mart(spark, data_dir, mart_dir), "DIM", mode, run_time)


def run_fact_loads(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    mode: str = WORK,
) -> DataFrame:
    """Run and log all loads in the ``FACT`` group in priority order, continuing on failure.

    Returns each load's outcome and target row count. Modes other than ``WORK`` only list the steps.
    """
    return _run(Mart(spark, data_dir, mart_dir), "FACT", mode, run_time)


def resume_enabled_loads(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Exercise recovery: run the enabled loads, stop after the first, and resume from persisted state.

    Only failures are logged. The open run is persisted in the mart, so calling this again recovers from a real
    interruption at any point. Returns the load counts by status and the row count for each target.
    """
    mart = Mart(spark, data_dir, mart_dir)
    options = {"only_enabled": True, "log_successes": False}
    with open_run(mart, "resume_enabled_loads", run_time) as run:
        Runner(mart, run, **options).run_group(LOAD_GROUPS[0], stop_after=1)

        resumed_runner = Runner(Mart(spark, data_dir, mart.folder), run, **options)
        return _summarize_by_target(
            resumed_runner, resumed_runner.execute(resumed_runner.loads(*LOAD_GROUPS))
        )


def log_load_times(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run all dimension loads, then all fact loads, and read the run's timeline from the persisted log.

    Returns each load's event with its wall-clock completion time (UTC), along with the run's start and end
    times. ``run_time`` is only used to timestamp the loaded rows.
    """
    mart = Mart(spark, data_dir, mart_dir)
    with open_run(mart, "log_load_times", run_time) as run:
        if mart.read_note(run.id, "started") is None:
            mart.write_note(run.id, "started", timestamp_sql(now()))
        runner = Runner(mart, run)
        targets = runner.execute(runner.loads(*LOAD_GROUPS)).select(
            "source_id", "target_data"
        )
    source_id = regexp_extract(
        "event_query", rf"run {run.id}, target -?\d+, source (-?\d+) \*/$", 1
    )
    events = lookup_join(
        runner.log.table().read().withColumn("source_id", source_id.try_cast("long")),
        targets,
        "source_id",
    )
    return events.filter("source_id IS NOT NULL").selectExpr(
        *targets.columns,
        *(f"event_{name}" for name in ("id", "status", "message", "time")),
        f"{mart.read_note(run.id, 'started')} AS run_started_at",
        f"{timestamp_sql(now())} AS run_ended_at",
    )


def run_aggregate_loads(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Register the contact fact table with its daily and monthly rollups, and run the ``FACT`` group.

    Priorities order each rollup after its source table. An empty registry is created unless the mart has
    already persisted its own. Returns the rows of both rollups, labelled by ``target_data``.
    """
    mart = Mart(spark, data_dir, mart_dir)
    for name in ("ctrl_target", "ctrl_source"):
        if not mart.own_table(name).is_stored:
            mart.create(name, LAYOUTS[name])
    register(mart, (CONTACT, CONTACT_FEED), *CONTACT_ROLLUPS)
    rollup_names = [target.name for target, _ in CONTACT_ROLLUPS]
    failures = _run(mart, CONTACT.group, WORK, run_time).filter("NOT succeeded")
    if failure := failures.filter(
        col("target_data").isin(CONTACT.name, *rollup_names)
    ).first():
        raise RuntimeError(
            f"{failure.target_data} could not be loaded: {failure.message}"
        )
    return reduce(
        DataFrame.union,
        (
            mart.read(name).select(lit(name).alias("target_data"), "*")
            for name in rollup_names
        ),
    )


def scheduled_mart_runs(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    every: str | None = None,
) -> DataFrame:
    """Execute the two-hourly run that is due: all dimension and fact loads, each on its unprocessed files.

    With ``every="2 hours"``, runs repeat at even hours until the schedule is suspended, and each uses wall-clock
    time rather than ``run_time``. Nothing runs between ``python -m starloom schedule suspend``
    and ``resume``. Returns the outcomes of all runs so far.
    """
    schedule = RecurringRuns(
        Mart(spark, data_dir, mart_dir), FEEDS, LOAD_GROUPS, run_time
    )
    if every:
        schedule.run_by_the_clock(every)
    else:
        schedule.run_now()
    return schedule.outcomes().read()


def _run(mart: Mart, group: str, mode: str, run_time: datetime) -> DataFrame:
    if mode != WORK:
        return Runner(mart).run_group(group, mode)
    with open_run(mart, f"load {group}", run_time) as run:
        return Runner(mart, run).run_group(group).drop("target_id")


def _summarize_by_target(runner: Runner, outcomes: DataFrame) -> DataFrame:
    mart = runner.mart
    executed = outcomes.selectExpr(
        "target_id", "if(succeeded, 'loads_done', 'loads_failed') AS kind"
    )
    skipped = (
        mart.read("ctrl_source")
        .filter("source_enabled IS NOT TRUE")
        .selectExpr("target_id", "'loads_skipped'")
    )
    logged_target_id = regexp_extract(
        "event_query", rf"run {runner.run.id}, target (-?\d+)", 1
    ).try_cast("long")
    logged = runner.log.table().read().select(logged_target_id, lit("log_rows"))
    metrics = ("loads_done", "loads_failed", "loads_skipped", "log_rows")
    count_exprs = [
        expr(f"count_if(kind = '{metric}') AS {metric}") for metric in metrics
    ]
    metric_counts = (
        executed.union(skipped).union(logged).groupBy("target_id").agg(*count_exprs)
    )
    row_counts = reduce(
        DataFrame.union,
        (
            mart.read(name).select(lit(name), count("*"))
            for name in runner.target_tables(LOAD_GROUPS)
        ),
        create_local_dataframe(
            mart.spark, [], columns(target_data=STRING, target_rows=ID)
        ),
    )
    is_loadable = col("target_type").isin(*LOAD_GROUPS) & col("scd_type").isin(
        *SCD_STEPS
    )
    targets = lookup_join(
        lookup_join(
            mart.read("ctrl_target").filter(is_loadable), metric_counts, "target_id"
        ),
        row_counts,
        "target_data",
    )
    zero_fill_exprs = [f"zeroifnull({metric}) AS {metric}" for metric in metrics]
    return targets.selectExpr(
        "target_id", "target_data", *zero_fill_exprs, "target_rows"
    )

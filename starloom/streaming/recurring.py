"""Run the registered loads on a schedule, processing newly arrived files incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import cache

from pyspark.sql.functions import expr, lit

from starloom.functions.dates import SLOT_HOURS, timestamp_sql
from starloom.plans.load import Load
from starloom.plans.runlog import Run, has_open_run, open_run
from starloom.plans.runner import OUTCOME_SCHEMA, Runner
from starloom.sources.arrivals import ArrivalLog
from starloom.sources.layouts import ID, TIMESTAMP, Layout
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory
from starloom.sources.tables import Table

TRIGGER_INTERVAL = f"{SLOT_HOURS} hours"

_NAME, _SUSPENDED = "recurring runs", "suspended"
_RUNS_LAYOUT = Layout(OUTCOME_SCHEMA).with_columns(
    run_no=ID, run_time=TIMESTAMP, arrival_no=ID
)


class RecurringRuns:
    """On each trigger, runs every load that has not yet successfully processed all arrived files.

    Each load processes all of its pending files in a single batch. Failed loads are therefore retried on every
    trigger, and both failed and newly registered loads catch up automatically. Files are tracked in
    ``ctrl_arrival``, and each load's outcome is appended to ``ctrl_run``. An interrupted run is resumed
    first, with its original files and run time.

    Args:
        run_time: the timestamp for rows inserted by ``run_now``. If omitted, each run uses its own time, as
            runs started by ``run_by_the_clock`` always do.
    """

    def __init__(
        self,
        mart: Mart,
        feeds: Sequence[str],
        groups: Sequence[str],
        run_time: datetime | None = None,
    ):
        self._mart = mart
        self._arrivals = ArrivalLog(mart)
        self._feeds = feeds
        self._groups = groups
        self._run_time = run_time

    def outcomes(self) -> Table:
        return self._mart.own_table("ctrl_run", _RUNS_LAYOUT)

    @property
    def finished_runs(self) -> int:
        return self.outcomes().marks.get(_NAME, {}).get("count", 0)

    @property
    def is_suspended(self) -> bool:
        return self._switch().marks.get(_SUSPENDED, False)

    def suspend(self) -> None:
        """Suspend the schedule in all processes once the current run finishes. New files remain pending."""
        self._switch().set_marks({_SUSPENDED: True})

    def resume(self) -> None:
        """Allow runs to start again. The next run processes all files that arrived while suspended."""
        self._switch().set_marks({_SUSPENDED: False})

    def run_now(self) -> None:
        """Trigger once, unless suspended. Intended for use with an external scheduler."""
        self._tick(self._run_time)

    def run_by_the_clock(
        self, every: str = TRIGGER_INTERVAL, poll_seconds: float = 10
    ) -> None:
        """Trigger immediately, then at every multiple of the interval (UTC), until suspended.

        Scheduling is driven by a Spark processing-time trigger.
        """
        rate_df = (
            self._mart.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = rate_df.writeStream.foreachBatch(lambda *_: self._tick(None)).trigger(
            processingTime=every
        )
        with ScratchDirectory(self._mart.spark) as scratch:
            query = writer.option("checkpointLocation", scratch.new_folder()).start()
            try:
                while not query.awaitTermination(poll_seconds):
                    if self.is_suspended and not query.status["isTriggerActive"]:
                        break
            finally:
                query.stop()

    def _tick(self, run_time: datetime | None) -> None:
        if self.is_suspended:
            return
        latest_arrival = self._arrivals.look(self._feeds)
        if (
            has_open_run(self._mart, _NAME)
            and self._run(latest_arrival, run_time) == latest_arrival
        ):
            return
        if self._pending(Runner(self._mart), latest_arrival):
            self._run(latest_arrival, run_time)

    def _run(self, latest_arrival: int, run_time: datetime | None) -> int:
        """Start a new run or resume the open one, and return the last arrival number it covers."""
        with open_run(self._mart, _NAME, run_time) as run:
            if self._mart.read_note(run.id, "arrival") is None:
                self._mart.write_note(run.id, "arrival", latest_arrival)
            end_arrival = self._mart.read_note(run.id, "arrival")
            if self.outcomes().marks.get(_NAME, {}).get("id") != run.id:
                self._load(run, end_arrival)
        return end_arrival

    def _load(self, run: Run, end_arrival: int) -> None:
        runner = Runner(self._mart, run)
        with ScratchDirectory(self._mart.spark) as scratch:

            @cache
            def get_incremental_mart(offset: int) -> Mart:
                feeds = filter(self._mart.is_whole_feed, self._feeds)
                pending_dfs = {
                    feed: self._arrivals.rows(feed, offset, end_arrival, scratch)
                    for feed in feeds
                }
                return self._mart.with_feeds(pending_dfs)

            pending_loads = self._pending(runner, end_arrival)
            results_df = runner.execute(
                replace(load, mart=get_incremental_mart(offset))
                for load, offset in pending_loads
            )
        run_no = self.finished_runs
        audit_cols = {
            "run_no": lit(run_no),
            "run_time": expr(timestamp_sql(run.time)),
            "arrival_no": lit(end_arrival),
        }
        self.outcomes().append(
            results_df.withColumns(audit_cols).coalesce(1),
            {_NAME: {"id": run.id, "count": run_no + 1}},
        )

    def _pending(self, runner: Runner, end_arrival: int) -> list[tuple[Load, int]]:
        """Return the loads with pending files, each paired with its offset (the last arrival number it processed)."""
        # Safe to collect: there is only one row per load in this mart.
        offsets = dict(
            self.outcomes()
            .read()
            .filter("succeeded")
            .groupBy("source_id")
            .max("arrival_no")
            .collect()
        )
        loads = (
            (load, offsets.get(load.source.id, 0))
            for load in runner.loads(*self._groups)
        )
        return [(load, offset) for load, offset in loads if offset < end_arrival]

    def _switch(self) -> Table:
        return self._mart.own_table("ctrl_schedule")

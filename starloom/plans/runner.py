"""Run the registered loads of a load group."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from itertools import islice
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.execution import run_concurrently, create_local_dataframe
from starloom.functions.text import quoted
from starloom.plans.load import Load
from starloom.plans.runlog import FAILED, SUCCEEDED, Run, RunLog, format_error, now
from starloom.plans.schedule import LOAD_ORDER, expand_load_steps, get_registered_loads
from starloom.plans.sharing import with_shared_results
from starloom.plans.specs import SourceSpec, TargetSpec
from starloom.sources.layouts import BOOLEAN, ID, STRING, columns
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory, SharedResultCache

# Run modes.
WORK, DEBUG = "WORK", "DEBUG"

LoadOutcome = dict[str, Any]

_LOAD_COLUMNS = dict(
    source_id=ID, load_order=ID, target_id=ID, target_data=STRING, scd_type=ID
)
OUTCOME_SCHEMA = columns(
    **_LOAD_COLUMNS, succeeded=BOOLEAN, target_rows=ID, open_rows=ID, message=STRING
)
PREVIEW_SCHEMA = columns(
    **_LOAD_COLUMNS, inserted=ID, overwritten=ID, closed=ID, archived=ID, error=STRING
)


class Runner:
    """Runs and logs loads in priority order, continuing after failures.

    Loads start in order. A load waits for an earlier one if they share a table that either writes, so
    the result always matches sequential execution. When restarted with the same ``run``, such as the
    one from ``open_run``, the runner skips completed loads and does not duplicate log entries.

    Args:
        only_enabled: skip sources whose ``source_enabled`` is not true.
        log_successes: if false, only failures are logged.
        numeric_priority: sort priorities numerically rather than lexicographically.
        concurrency: the maximum number of independent loads to run at once.
    """

    def __init__(
        self,
        mart: Mart,
        run: Run | None = None,
        *,
        only_enabled: bool = False,
        log_successes: bool = True,
        numeric_priority: bool = False,
        concurrency: int = 8,
    ):
        self.mart = mart
        self.run = run or Run()
        self.log = RunLog(mart)
        self._only_enabled = only_enabled
        self._log_successes = log_successes
        self._numeric_priority = numeric_priority
        self._concurrency = concurrency

    def run_group(
        self, group: str | None, mode: str = WORK, stop_after: int | None = None
    ) -> DataFrame:
        """Run the loads of ``group`` (all groups if None) and return one ``OUTCOME_SCHEMA`` row per load.

        In any mode other than ``WORK``, nothing is written and the planned steps are returned instead.
        ``stop_after`` stops the run after that many loads, leaving the rest for a restart.
        """
        if mode != WORK:
            return expand_load_steps(self._registered(group))
        return self.execute(islice(self.loads(group), stop_after))

    def loads(self, *groups: str | None) -> Iterator[Load]:
        """Yield loads in execution order, group by group. Only their specs are fetched to the driver."""
        for group in groups:
            for row in self._registered(group).orderBy(*LOAD_ORDER).toLocalIterator():
                entry = row.asDict()
                yield Load(
                    self.mart,
                    TargetSpec.from_row(entry),
                    SourceSpec.from_row(entry),
                    self.run,
                )

    def execute(self, loads: Iterable[Load]) -> DataFrame:
        """Run and log ``loads``, and return one ``OUTCOME_SCHEMA`` row per load.

        An error outside any load, such as an unreadable registry, is logged and aborts the run.
        """
        try:
            outcomes, _ = run_concurrently(
                self.mart.spark, lambda: self._run_all(loads), self.log.prepare
            )
            return self._report(outcomes, OUTCOME_SCHEMA)
        except Exception as error:
            self.log.add(FAILED, format_error(error), f"RUN {self.run.id}")
            raise

    def preview(self, loads: Iterable[Load]) -> DataFrame:
        """Dry-run the loads and report each one's change counts or error, taking earlier loads into account.

        The mart is not modified. Loads that later ones depend on are applied in a temporary sandbox.
        """
        with ScratchDirectory(self.mart.spark) as scratch:
            sandbox = self.mart.sandbox(scratch.new_folder())
            loads = [replace(load, mart=sandbox) for load in loads]
            last_load_by_table = {
                table: load for load in loads for table in load.reads | load.writes
            }

            def preview_load(load: Load) -> LoadOutcome:
                has_dependents = any(
                    last_load_by_table[table] is not load for table in load.writes
                )
                try:
                    return dict(
                        load.apply().counts
                        if has_dependents or load.has_begun()
                        else load.count_effects()
                    )
                except Exception as error:
                    return {"error": format_error(error)}

            return self._report(self._in_order(loads, preview_load), PREVIEW_SCHEMA)

    def target_tables(self, groups: Sequence[str]) -> list[str]:
        """Return the names of the existing target tables registered in ``groups``."""
        targets_df = self.mart.read("ctrl_target").filter(
            col("target_type").isin(*groups)
        )
        names = targets_df.select("target_data").distinct().toLocalIterator()
        return sorted(name for (name,) in names if self.mart.has(name))

    def _registered(self, group: str | None) -> DataFrame:
        targets_df = self.mart.read("ctrl_target")
        sources_df = self.mart.read("ctrl_source")
        if group is not None:
            targets_df = targets_df.filter(col("target_type") == group)
        if self._only_enabled:
            sources_df = sources_df.filter("source_enabled")
        return get_registered_loads(targets_df, sources_df, self._numeric_priority)

    def _in_order(
        self, loads: Iterable[Load], action: Callable[[Load], LoadOutcome]
    ) -> list[tuple[Load, LoadOutcome]]:
        """Run ``action`` on the loads concurrently, respecting table dependencies.

        Each load waits for the last writer of every table it uses and for earlier readers of the tables it writes.
        """

        def run_when_ready(dependencies: Sequence[Future], load: Load) -> LoadOutcome:
            for dependency in dependencies:
                dependency.result()
            return action(load)

        submitted: list[tuple[Load, Future[LoadOutcome]]] = []
        writers, readers, pool = (
            {},
            defaultdict(list),
            ThreadPoolExecutor(self._concurrency),
        )
        try:
            for load in loads:
                # Facts may reference any dimension, so each group must finish before the next starts.
                if submitted and submitted[-1][0].target.group != load.target.group:
                    for _, future in submitted:
                        future.result()
                dependencies = [
                    writers[table]
                    for table in load.reads | load.writes
                    if table in writers
                ]
                dependencies += [
                    reader for table in load.writes for reader in readers.pop(table, [])
                ]
                future = pool.submit(
                    inheritable_thread_target(self.mart.spark)(run_when_ready),
                    dependencies,
                    load,
                )
                writers |= dict.fromkeys(load.writes, future)
                for table in load.reads:
                    readers[table].append(future)
                submitted.append((load, future))
            return [(load, future.result()) for load, future in submitted]
        finally:
            pool.shutdown(cancel_futures=True)

    def _run_all(self, loads: Iterable[Load]) -> list[tuple[Load, LoadOutcome]]:
        """Run the loads with a shared result cache, since one feed often supplies several targets."""
        with ScratchDirectory(self.mart.spark, self.log.table().data_folder) as scratch:
            return self._in_order(
                with_shared_results(loads, SharedResultCache(scratch)), self._run_once
            )

    def _run_once(self, load: Load) -> LoadOutcome:
        """Run and log a load once per run.

        The outcome is checkpointed before it is logged, so only a restart has to check for an existing log entry.
        """
        outcome = self.mart.read_note(load.run.id, load.name)
        is_restart = outcome is not None
        if not is_restart:
            outcome = {**_try_load(load), "ended": now().isoformat()}
            outcome["for_the_log"] = self._log_successes or not outcome["succeeded"]
            self.mart.write_note(load.run.id, load.name, outcome)
        if outcome["for_the_log"] and not (is_restart and self.log.has(load.statement)):
            status = SUCCEEDED if outcome["succeeded"] else FAILED
            self.log.add(
                status,
                outcome["message"],
                load.statement,
                time=datetime.fromisoformat(outcome["ended"]),
            )
        return outcome

    def _report(
        self, outcomes: Sequence[tuple[Load, LoadOutcome]], schema: StructType
    ) -> DataFrame:
        records = [
            {
                "source_id": load.source.id,
                "load_order": load_order,
                "target_id": load.target.id,
                "target_data": load.target.name,
                "scd_type": load.target.scd_type,
                **outcome,
            }
            for load_order, (load, outcome) in enumerate(outcomes, start=1)
        ]
        return create_local_dataframe(self.mart.spark, records, schema)


def _try_load(load: Load) -> LoadOutcome:
    try:
        result = load.apply()
    except Exception as error:
        return {"succeeded": False, "message": format_error(error)}
    is_open = (
        "true"
        if load.target.group_by
        else f"{quoted(load.target.control.valid_to)} IS NULL"
    )
    counts_df = load.mart.read(load.target.name).selectExpr(
        "count(*) AS target_rows", f"count_if({is_open}) AS open_rows"
    )
    return {"succeeded": True, "message": result.message, **counts_df.first().asDict()}

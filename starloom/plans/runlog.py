"""Track runs and record their loads in the run log."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from starloom.execution import create_local_dataframe
from starloom.sources.mart import Mart
from starloom.sources.tables import CommitMetadata, Table

# Event statuses.
SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"
# Streams and other processes share the log, so appends are retried on commit conflicts.
_MAX_RETRIES = 10
# Each event adds a folder to the log, so it is compacted periodically.
EVENTS_PER_COMPACTION = 200
_OPEN_RUN_KEY = "open run"

_logger = logging.getLogger(__name__)


def now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the mart."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single execution of a set of loads.

    Attributes:
        time: the timestamp written to inserted rows. Log events use their own wall-clock time.
        id: the run ID. Reuse it to resume an interrupted run.
    """

    time: datetime = field(default_factory=now)
    id: str = field(default_factory=lambda: uuid4().hex)


@contextmanager
def open_run(mart: Mart, job: str, time: datetime | None = None) -> Iterator[Run]:
    """Resume the job's interrupted run or start a new one. The run is closed when the block exits without an error.

    The run ID and time are persisted before the block starts, so a restart needs no state outside the mart.
    """
    state_table = _get_open_run_table(mart, job)
    if not has_open_run(mart, job):
        run = Run(time or now())
        state_table.set_marks(
            {_OPEN_RUN_KEY: {"time": run.time.isoformat(), "id": run.id}}
        )
    yield Run(
        datetime.fromisoformat(state_table.marks[_OPEN_RUN_KEY]["time"]),
        state_table.marks[_OPEN_RUN_KEY]["id"],
    )
    state_table.set_marks({_OPEN_RUN_KEY: None})


def has_open_run(mart: Mart, job: str) -> bool:
    return bool(_get_open_run_table(mart, job).marks.get(_OPEN_RUN_KEY))


def _get_open_run_table(mart: Mart, job: str) -> Table:
    return mart.own_table(f"ctrl_open_run {job}")


class RunLog:
    """The ``ctrl_log`` table, which extends an existing log if one is supplied as input."""

    def __init__(self, mart: Mart):
        self._mart = mart
        self._turn = Lock()
        self._prepared: Table | None = None

    def table(self) -> Table:
        return self._mart.table_or_new("ctrl_log")

    def prepare(self) -> None:
        """Prefetch the last event ID while the first load is still running."""
        with self._turn:
            self._prepared = self.table()
            self._prepared.last_id()

    def has(self, statement: str) -> bool:
        return not self.table().read().filter(col("event_query") == statement).isEmpty()

    def add(
        self,
        status: str,
        message: str,
        statement: str,
        *,
        time: datetime | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Append an event atomically with the caller's ``marks``. The statement names its table after ``INTO``."""
        _logger.log(
            logging.ERROR if status == FAILED else logging.INFO,
            "%s %s: %s",
            statement,
            status,
            message,
        )
        event = dict(
            event_time=time or now(),
            event_status=status,
            event_message=message,
            event_query=statement,
        )
        with self._turn:
            for _ in range(_MAX_RETRIES):
                with suppress(FileExistsError):
                    return self._append(event, marks)
            return self._append(event, marks)

    def _append(self, event: dict[str, object], marks: CommitMetadata | None) -> None:
        log, self._prepared = self._prepared or self.table(), None
        event_df = create_local_dataframe(
            log.spark, [{**event, "event_id": log.last_id() + 1}], log.layout.schema
        )
        log.append(event_df.coalesce(1), marks)
        if log.state.number % EVENTS_PER_COMPACTION == 0:
            with suppress(FileExistsError):
                log.compact()


def format_error(error: Exception) -> str:
    """Return the error's type and message, without the stack trace or query plan that Spark appends."""
    text = (
        _get_root_cause_message(error)
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    first_line, _, _ = text.strip().partition("\n")
    return f"{type(error).__name__}: {first_line}"


def _get_root_cause_message(error: Py4JJavaError) -> str:
    """Return the innermost non-empty cause message. Outer exceptions may only report that several stages failed."""
    cause, message = error.java_exception, ""
    while cause is not None:
        cause, message = cause.getCause(), cause.getMessage() or message
    return message

"""Fault injection helpers that interrupt a job just before a table commit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starloom.sources.files import HadoopFileSystem


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses normal exception handling and logging."""


@contextmanager
def refusing(
    is_refused: Callable[[str], bool], error: type[BaseException]
) -> Iterator[None]:
    """Raise ``error`` instead of committing whenever the commit path satisfies ``is_refused``."""
    original_create_text = HadoopFileSystem.create_text

    def create_text_or_fail(
        fs: HadoopFileSystem, path: str, text: str, drafts: str
    ) -> None:
        if is_refused(path):
            raise error("stopped by the test")
        original_create_text(fs, path, text, drafts)

    with patch.object(HadoopFileSystem, "create_text", create_text_or_fail):
        yield


@contextmanager
def killed_before_writing(table: str) -> Iterator[None]:
    """Simulate a crash just before the commit to ``table``, and assert that the block reaches it."""
    with refusing(
        lambda path: f"/tables/{table}/" in path, SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        yield


def run_with_crashes(job: Callable[[], DataFrame]) -> DataFrame:
    """Restart a job until it completes, allowing only one commit to the mart per run."""
    for _ in range(100):
        attempts = count()
        with refusing(
            lambda path, attempts=attempts: next(attempts) > 0, SimulatedCrash
        ), suppress(SimulatedCrash):
            return job()
    raise AssertionError("the job starts over instead of going on")


def run_stream_with_restarts(stream_job: Callable[[], DataFrame]) -> DataFrame:
    """Restart a streaming job until it completes, allowing commits to one more table on each run."""
    written_tables: list[str] = []
    for max_tables in count(1):

        def should_fail(path: str, max_tables: int = max_tables) -> bool:
            table = path.rpartition("/")[0]
            if table not in written_tables and len(written_tables) < max_tables:
                written_tables.append(table)
            return table not in written_tables

        with refusing(should_fail, OSError), suppress(OSError, StreamingQueryException):
            return stream_job()
        assert (
            len(written_tables) == max_tables
        ), "the job failed for a reason of its own"

"""Materialize intermediate results as Parquet in the cluster's shared directory.

Unlike a cached DataFrame, a materialized one has no lineage, survives executor loss, and has a known
size, so Spark broadcasts it only if it really is small.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping
from dataclasses import dataclass, field
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.execution import observe_metrics
from starloom.sources.files import HadoopFileSystem

# Parquet options for tables and batches: mostly hashes, ids and timestamps, which compress poorly by default.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

RowsWithMetrics = tuple[DataFrame, Mapping[str, Any]]

# Prevents concurrent threads from each creating their own temporary directory.
_RESULT_LOOKUP_LOCK = Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the one named in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _RESULT_LOOKUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        return sc.getCheckpointDir()


def new_folder(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, prefixed with ``label``."""
    return f"{parent}/{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files are retained, so a job's lazy result can use them."""
    spark = rows.sparkSession
    folder = folder or new_folder(shared_folder(spark), "starloom-result")
    # Dictionary encoding can shrink long repeated strings 100x, causing Spark to broadcast them by mistake.
    rows.write.option("parquet.enable.dictionary", False).options(
        **options or {}
    ).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def store_measured(
    rows: DataFrame, folder: str, keep: str, /, **metrics: Column
) -> RowsWithMetrics:
    """Materialize the ``rows`` matching the SQL predicate ``keep``, observing ``metrics`` on the unfiltered input."""
    rows, observation = observe_metrics(rows, **metrics)
    return (
        materialize(rows.filter(keep), folder, COMPACT_PARQUET_OPTIONS),
        observation.get,
    )


class ScratchDirectory:
    """A temporary directory for intermediate results, scoped to a ``with`` block.

    The directory is deleted on normal exit and retained after an error, as a restart may need it.
    This is the only place where the library deletes files.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._own_folder = new_folder(
            parent or shared_folder(spark), "starloom-scratch"
        )

    def new_folder(self) -> str:
        return new_folder(self._own_folder, "rows")

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in this directory and read them back."""
        return materialize(rows, self.new_folder())

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            fs, hadoop_path = HadoopFileSystem(self._spark).locate(self._own_folder)
            fs.delete(hadoop_path, True)


@dataclass
class _CacheEntry:
    plan: DataFrame
    turn: Lock = field(default_factory=Lock)
    stored: RowsWithMetrics | None = None


class SharedResultCache:
    """A thread-safe cache that materializes each distinct result once in a ``scratch`` directory.

    Plans are compared with Spark's ``sameSemantics``. Failures are not cached, so the next caller retries.
    """

    def __init__(self, scratch: ScratchDirectory):
        self._scratch, self._entering = scratch, Lock()
        self._results: dict[tuple[str, ...], list[_CacheEntry]] = {}

    def store(
        self, rows: DataFrame, keep: str, /, **metrics: Column
    ) -> RowsWithMetrics:
        """Return the cached result for an equivalent request, calling ``store_measured`` on a cache miss."""
        cache_key = (rows.schema.simpleString(), keep, repr(metrics))
        with self._entering:
            candidates = self._results.setdefault(cache_key, [])
            entry = next(
                (
                    candidate
                    for candidate in candidates
                    if candidate.plan.sameSemantics(rows)
                ),
                None,
            )
            if entry is None:
                candidates.append(entry := _CacheEntry(rows))
        with entry.turn:
            entry.stored = entry.stored or store_measured(
                rows, self._scratch.new_folder(), keep, **metrics
            )
            return entry.stored

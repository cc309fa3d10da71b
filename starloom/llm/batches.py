"""Helpers for running the corpus operators' Python code on Spark's Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Convert results to Arrow arrays in batches of this size to limit the number of Python objects in memory.
_RESULT_BATCH_SIZE = 128


def map_column_chunks(
    column: Column,
    return_type: str,
    mapper_factory: Callable[[], Callable[[list], Iterable]],
    chunk_bytes: int = 2**20,
) -> Column:
    """Apply a Python function to a column in chunks of about ``chunk_bytes`` bytes.

    Each task calls ``mapper_factory`` once to create the function, which maps a list of values to their results.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in filter(len, batches):
            rows_per_chunk = math.ceil(
                len(batch) / math.ceil(batch.nbytes / chunk_bytes)
            )
            for start in range(0, len(batch), rows_per_chunk):
                for results in batched(
                    mapper(batch.slice(start, rows_per_chunk).to_pylist()),
                    _RESULT_BATCH_SIZE,
                ):
                    yield pa.array(results, arrow_type)

    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for each use of its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(column)


def map_column_values(
    column: Column, return_type: str, mapper_factory: Callable[[], Callable[[Any], Any]]
) -> Column:
    """Like ``map_column_chunks``, but for a function that takes a single value."""
    return map_column_chunks(
        column, return_type, lambda: partial(map, mapper_factory())
    )


def columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [table[name].to_numpy() for name in names]


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def get_list_lengths(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Return the length of each list in a list column."""
    return np.asarray(pc.list_value_length(lists))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer. The hash is one-to-one, so distinct integers never collide."""
    # The multiplier is the odd number nearest to 2**64 divided by the golden ratio.
    hashes = values.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    return hashes

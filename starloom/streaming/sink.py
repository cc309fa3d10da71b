"""Shared checkpointing and idempotent writes for streaming sinks that write to a mart."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.joins import lookup_join
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory
from starloom.sources.tables import CommitMetadata, Table


class MartSink(ABC):
    """Base class for sinks that apply micro-batches to mart tables.

    Spark may replay the last micro-batch after a restart. Each table commits the last applied batch id
    atomically with its data, so a replay writes only to tables that have not yet committed that batch.
    """

    def __init__(self, mart: Mart, name: str):
        self.mart, self.name = mart, name

    @abstractmethod
    def write(self, rows: DataFrame, batch_id: int, scratch: ScratchDirectory) -> None:
        """Write one micro-batch."""

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch using a temporary scratch directory. This is the ``foreachBatch`` callback."""
        with ScratchDirectory(self.mart.spark) as scratch:
            self.write(rows, batch_id, scratch)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"2 hours"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.mart.folder}/streams/{self.name}"
        ).start()

    def follow(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Process all data since the last checkpoint, blocking until done. With an interval, run until stopped."""
        self.start(stream_df, every).awaitTermination()

    def has_taken(self, table: Table, batch_id: int) -> bool:
        return table.marks.get(self.name, {}).get("batch", -1) >= batch_id

    def mark(self, batch_id: int, **metadata: object) -> CommitMetadata:
        return {self.name: {"batch": batch_id, **metadata}}

    def append_once(self, table: Table, df: DataFrame, batch_id: int) -> None:
        if not self.has_taken(table, batch_id):
            table.append(df, self.mark(batch_id))


def replace_keys(
    table: Table, keys_df: DataFrame | None, *dfs: DataFrame, marks: CommitMetadata
) -> None:
    """Replace the rows matching ``keys_df`` with ``dfs``, or overwrite the whole table if ``keys_df`` is None."""
    if keys_df is None:
        table.overwrite(*dfs, marks=marks)
    else:
        table_slice = table.part(table.partitions_of(keys_df))
        unmatched_df = lookup_join(
            table_slice.rows, keys_df, keys_df.columns, "left_anti"
        )
        table.overwrite(unmatched_df, *dfs, marks=marks, keeping=table_slice.rest)

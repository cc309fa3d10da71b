"""Mirror a source's current rows from its change data capture (CDC) stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.operators.dedup import get_latest_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.scd import DELETED
from starloom.sources.layouts import Layout
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory
from starloom.sources.tables import Table
from starloom.streaming.sink import MartSink, replace_keys


class MirrorSink(MartSink):
    """Maintains a table with the latest row per key, excluding keys whose latest change is a delete.

    The stream must contain the layout's columns and the boolean ``DELETED`` column. Tombstones are stored
    in a second table so that an older, late-arriving row cannot restore a deleted key. Both tables are
    hash-partitioned by key, and each micro-batch reads only the partitions containing its keys.
    """

    def __init__(
        self, mart: Mart, name: str, layout: Layout, key: str, order: Sequence[str]
    ):
        super().__init__(mart, name)
        self._layout = replace(layout, spread_by=key)
        self._key = key
        self._order = order

    def table(self) -> Table:
        return self.mart.own_table(self.name, self._layout)

    def write(self, rows: DataFrame, batch_id: int, scratch: ScratchDirectory) -> None:
        target = self.table()
        tombstones = self.mart.own_table(f"{self.name}_deletions", self._layout)
        if self.has_taken(target, batch_id):
            return
        latest_df, keys_df = scratch.store(self._latest(rows)), None
        self.append_once(tombstones, latest_df.filter(DELETED), batch_id)
        if target.is_stored:
            keys_df = latest_df.select(self._key)
            active_df, deleted_df = (
                table.part(table.partitions_of(keys_df)).rows
                for table in (target, tombstones)
            )
            existing_df = active_df.withColumn(DELETED, lit(False)).union(
                deleted_df.withColumn(DELETED, lit(True))
            )
            latest_df = self._latest(
                latest_df.unionByName(
                    lookup_join(existing_df, keys_df, self._key, "left_semi")
                )
            )
        replace_keys(
            target,
            keys_df,
            latest_df.filter(f"NOT {DELETED}"),
            marks=self.mark(batch_id),
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, [self._key], self._order)

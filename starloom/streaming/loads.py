"""Streaming SCD loads whose results are independent of arrival order and micro-batch boundaries.

A late-arriving row can invalidate changes made by newer rows, so a micro-batch can't simply be merged
into the target. Instead, source rows are appended to a journal, and the affected keys are rebuilt
from their journal rows and the *baseline*, a snapshot of the target from when the stream started.
Other keys are unchanged, and only the affected partitions of the journal, baseline and target are read.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, row_number, struct

from starloom.functions.dates import slot_start
from starloom.operators.dedup import get_latest_records
from starloom.operators.joins import lookup_join
from starloom.operators.merge import ChangeMerge, MergeResult, has_column
from starloom.operators.replay import REPLACED_BY, ChangeReplay, extract_hash_changes
from starloom.operators.scd import DELIVERY, SCD_STEPS
from starloom.plans.mapping import map_source
from starloom.plans.runlog import FAILED, SUCCEEDED, RunLog, format_error, now
from starloom.plans.specs import SourceSpec, SpecError, TargetSpec
from starloom.sources.layouts import ID, Layout
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory
from starloom.sources.tables import Folders, Table, partition_of
from starloom.streaming.sink import MartSink, replace_keys

# How often, in micro-batches, superseded rows are pruned from the journal.
BATCHES_PER_TRIM = 12

_BATCH = "_batch"


@dataclass(frozen=True)
class IncrementalBatch:
    """The inputs needed to rebuild the keys affected by one micro-batch.

    Attributes:
        keys: the keys to rebuild, or None for the first micro-batch, which rebuilds the whole target.
        baseline: the target rows for those keys before the stream started.
        baseline_id: the highest id assigned before the stream started.
        deliveries: all valid, deduplicated source rows for those keys, plus new rows with a null key.
    """

    batch_id: int
    table: Table
    keys: DataFrame | None
    baseline: DataFrame
    baseline_id: int
    deliveries: DataFrame
    scratch: ScratchDirectory


class StreamLoad(MartSink):
    """Incrementally loads one target table from one streaming feed.

    Args:
        run_time: the timestamp for inserted rows. Defaults to the processing time of each micro-batch.
    """

    # Whether other jobs may write to the target between micro-batches. Their result becomes the new baseline.
    shares_target = False

    def __init__(
        self,
        mart: Mart,
        target: TargetSpec,
        source: SourceSpec,
        run_time: datetime | None = None,
    ):
        super().__init__(
            mart, f"{target.name}_type{target.scd_type}_from_{source.name}"
        )
        self.target = target
        self.source = source
        self.control = target.control
        self._run_time = run_time

    def period(self) -> Column | None:
        """Return the load period that each row belongs to. One row is loaded per key and period."""
        return slot_start(self.control.time)

    @abstractmethod
    def rebuild(self, batch: IncrementalBatch) -> list[DataFrame]:
        """Return the replacement rows for the keys affected by ``batch``."""

    def write(self, rows: DataFrame, batch_id: int, scratch: ScratchDirectory) -> None:
        table = self.mart.table(self.target.name)
        log = RunLog(self.mart)
        statement = f"MERGE INTO {self.target.name} USING STREAM {self.source.name} /* increment {batch_id} */"
        try:
            if not self.has_taken(table, batch_id):
                self._load(table, rows, batch_id, scratch)
        except Exception as error:
            log.add(FAILED, format_error(error), statement)
            raise
        if not self.has_taken(log.table(), batch_id):
            log.add(
                SUCCEEDED,
                f"increment {batch_id} applied",
                statement,
                marks=self.mark(batch_id),
            )

    def baseline_id(self) -> int:
        """Return the baseline's identity high-water mark. Rows with higher ids were inserted by the stream."""
        table = self.mart.table(self.target.name)
        return (
            table.marks[self.name]["baseline_id"]
            if self.name in table.marks
            else table.last_id()
        )

    def inserted_rows(
        self, batch: IncrementalBatch, merge_result: MergeResult
    ) -> DataFrame:
        """Return the inserted rows with ids and defaults populated.

        The n-th inserted row for a key keeps its previously generated values across rebuilds.
        """
        table, key = batch.table, self.control.key
        layout = table.layout
        new_df = merge_result.new_rows(layout, self._time(), table.last_id()).select(
            *layout.schema.names
        )
        if batch.keys is None:
            return new_df
        generated_cols = [
            col
            for col in (layout.identity, *layout.defaults)
            if not has_column(merge_result.inserted, col)
        ]
        existing_df = table.part(table.partitions_of(batch.keys)).rows
        streamed_df = existing_df.filter(F.col(layout.identity) > batch.baseline_id)
        previous_df = self._numbered(
            lookup_join(streamed_df, batch.keys, key, "left_semi")
        )
        previous_df = previous_df.select(
            key, "_number", struct(*generated_cols).alias("_earlier")
        )
        keyed_df = lookup_join(
            self._numbered(new_df.filter(isnotnull(key))), previous_df, [key, "_number"]
        )
        keyed_df = keyed_df.withColumns(
            {col: coalesce(f"_earlier.{col}", col) for col in generated_cols}
        )
        return keyed_df.select(*new_df.columns).union(new_df.filter(isnull(key)))

    def replay(self, batch: IncrementalBatch) -> ChangeReplay:
        return ChangeReplay(
            batch.scratch.store(extract_hash_changes(batch.deliveries, self.control)),
            self.control,
        )

    def spread_like_target(self, rows: DataFrame) -> Layout:
        """Return a layout for a stream-owned table of ``rows``, bucketed by key with the target's bucket count."""
        return replace(
            Layout.of(rows, self.control.key),
            buckets=self.mart.table(self.target.name).layout.buckets,
        )

    def _baseline(self, table: Table) -> tuple[Folders, int]:
        """Return the baseline's folders and last id, copying the data if its partitioning differs from the target's."""
        progress = table.marks.get(self.name)
        if progress and progress["changed"] == table.state.changed:
            folders = progress["baseline"]
            is_aligned = progress["buckets"] == table.layout.buckets and all(
                map(partition_of, folders)
            )
            return (
                folders
                if is_aligned or not table.layout.spread_by
                else table.copy(folders)
            ), progress["baseline_id"]
        if progress and not self.shares_target:
            raise RuntimeError(
                f"{self.target.name} was changed outside its stream, and a rebuild would undo that"
            )
        return table.folders, table.last_id()

    def _load(
        self, table: Table, rows: DataFrame, batch_id: int, scratch: ScratchDirectory
    ) -> None:
        key, (baseline_folders, baseline_id) = self.control.key, self._baseline(table)
        incoming_df = self._counting(
            map_source(rows, self.source, self.target, table.layout.schema)
        )
        incoming_df = incoming_df.withColumn(_BATCH, lit(batch_id).cast(ID))
        journal = self.mart.own_table(
            f"{self.name}_journal", self.spread_like_target(incoming_df)
        )
        self.append_once(journal, incoming_df, batch_id)

        if self.name in table.marks:
            journal_df = journal.part(
                journal.partitions_of(incoming_df.select(key))
            ).rows
            changes_df = scratch.store(self._touched(journal_df, batch_id))
            keys_df = scratch.store(changes_df.select(key).dropna().distinct())
            baseline_df = table.part(
                table.partitions_of(keys_df), baseline_folders
            ).rows
            baseline_df = lookup_join(baseline_df, keys_df, key, "left_semi").select(
                *baseline_df.columns
            )
        else:
            keys_df = None
            baseline_df = table.read(baseline_folders)
            changes_df = journal.read().drop(_BATCH)
        rebuilt_dfs = self.rebuild(
            IncrementalBatch(
                batch_id, table, keys_df, baseline_df, baseline_id, changes_df, scratch
            )
        )
        progress = {
            "baseline": baseline_folders,
            "baseline_id": baseline_id,
            "buckets": table.layout.buckets,
        }
        replace_keys(
            table,
            keys_df,
            *rebuilt_dfs,
            marks=self.mark(batch_id, **progress, changed=table.state.number + 1),
        )
        if (batch_id + 1) % BATCHES_PER_TRIM == 0:
            journal.overwrite(self._counting(journal.read()))

    def _touched(self, journal_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the journal rows for the keys in a micro-batch, plus its previously unseen null-key rows."""
        key = self.control.key
        is_new = F.col(_BATCH) == batch_id
        keyed_df = lookup_join(
            journal_df,
            journal_df.filter(is_new).select(key).distinct(),
            key,
            "left_semi",
        )
        null_key_df = journal_df.filter(isnull(key))
        seen_df = null_key_df.filter(~is_new).select(DELIVERY).distinct()
        unseen_df = lookup_join(
            null_key_df.filter(is_new), seen_df, DELIVERY, "left_anti"
        )
        return self._counting(keyed_df.unionByName(unseen_df).drop(_BATCH))

    def _counting(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key and load period. Period-based loads drop rows with a null key or time."""
        key = self.control.key
        time_col = self.control.time
        period = self.period()
        valid_df = (
            rows
            if period is None
            else rows.filter(isnotnull(key) & isnotnull(time_col))
        )
        return get_latest_records(valid_df, key, time_col, DELIVERY, period)

    def _numbered(self, inserted: DataFrame) -> DataFrame:
        """Number each key's inserted rows in ``valid_from`` order.

        A stream inserts at most one row per key per day, which bounds the window size.
        """
        window = Window.partitionBy(self.control.key).orderBy(self.control.valid_from)
        return inserted.withColumn("_number", row_number().over(window))

    def _time(self) -> datetime:
        return self._run_time or now()


class OverwritingLoad(StreamLoad):
    """SCD Type 1: the target always matches a single batch load of all rows received so far."""

    shares_target = True

    def period(self) -> None:
        return None

    def rebuild(self, batch: IncrementalBatch) -> list[DataFrame]:
        merge_result = ChangeMerge(
            batch.baseline, batch.deliveries, self.control
        ).apply(SCD_STEPS[1])
        return [merge_result.stored, self.inserted_rows(batch, merge_result)]


class VersioningLoad(StreamLoad):
    """SCD Type 2: the target matches one batch load per two-hour slot, with late rows applied in their own slot."""

    def rebuild(self, batch: IncrementalBatch) -> list[DataFrame]:
        merge_result = self.replay(batch).as_versions(batch.baseline)
        return [merge_result.stored, self.inserted_rows(batch, merge_result)]


class ArchivingLoad(StreamLoad):
    """Type 4: target and history table equal one load per two-hour slot.

    The history table belongs to the stream and starts empty. It is written before the target, and
    leaves out the embedded history, which this type never changes.
    """

    def history(self) -> Table:
        history_layout = self.spread_like_target(
            self.mart.read(self.target.name).drop(self.control.history)
        )
        return self.mart.own_table(
            self.target.history_table, history_layout.with_columns(**{REPLACED_BY: ID})
        )

    def rebuild(self, batch: IncrementalBatch) -> list[DataFrame]:
        replay = self.replay(batch)
        history_table = self.history()
        inserted_df = batch.scratch.store(
            self.inserted_rows(batch, replay.first_rows(batch.baseline))
        )
        initial_df = batch.baseline.unionByName(inserted_df)
        if not self.has_taken(history_table, batch.batch_id):
            superseded_df = replay.replaced(initial_df.drop(self.control.history))
            replace_keys(
                history_table,
                batch.keys,
                superseded_df,
                marks=self.mark(batch.batch_id),
            )
        return [replay.overwritten(initial_df)]


def create_stream_load(
    mart: Mart, target: TargetSpec, source: SourceSpec, run_time: datetime | None = None
) -> StreamLoad:
    """Create the streaming sink for the SCD type of ``target``."""
    sink_classes = {
        1: OverwritingLoad,
        2: VersioningLoad,
        4: ArchivingLoad,
        5: ArchivingLoad,
    }
    if (
        target.scd_type not in sink_classes
        or target.control.deleted
        or target.incremental
        or target.strict
    ):
        raise SpecError(
            "a stream loads only types 1, 2, 4 and 5, and is neither strict, incremental nor deleting"
        )
    if not mart.table(target.name).layout.identity:
        raise SpecError(
            f"{target.name} needs an identity column to be loaded from a stream"
        )
    return sink_classes[target.scd_type](mart, target, source, run_time)

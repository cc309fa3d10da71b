"""Merge one source into a target table, with recovery after interruptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from starloom.execution import run_concurrently
from starloom.functions.digests import pack, unpack
from starloom.functions.text import quoted
from starloom.operators.bloom import split_by_keys
from starloom.operators.dedup import get_latest_records, get_latest_keyed_records
from starloom.operators.duplicates import raise_on_conflicts, find_duplicate_keys
from starloom.operators.joins import has_hot_key
from starloom.operators.merge import (
    ChangeMerge,
    get_loaded_fields,
    has_column,
    transform_columns,
)
from starloom.operators.scd import DELIVERY, CHANGE_TYPES, MATCHES, SCD_STEPS
from starloom.plans.mapping import aggregate_source, map_source
from starloom.plans.runlog import FAILED, SUCCEEDED, Run, RunLog, format_error, open_run
from starloom.plans.specs import SourceSpec, SpecError, TargetSpec
from starloom.plans.writes import WriteResult, store
from starloom.sources.arrivals import ArrivalLog
from starloom.sources.layouts import DATE, STRING, Layout
from starloom.sources.mart import Mart, base_name
from starloom.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    RowsWithMetrics,
    ScratchDirectory,
    SharedResultCache,
    materialize,
    new_folder,
    store_measured,
)
from starloom.sources.statements import extract_table_names
from starloom.sources.tables import CommitMetadata, TableSlice, Table

# Spark broadcasts batches up to this row count, so they never require shuffling the target.
SMALL_BATCH_ROWS = 20_000

_ARCHIVED_BATCH = "last archived batch"
# Helper columns: the time field by which a row is the latest, and its date in that field, which determines aging.
_LATEST_BY = "_latest_by"
_LATEST_ON = "_latest_on"


@dataclass(frozen=True)
class ChangeBatch:
    """Source rows that change the target, with their ``MATCHES``, materialized so all steps read the same data.

    Attributes:
        counts: row counts for each of the ``CHANGE_TYPES``.
        part: the target partitions in which existing rows change.
        rewriting: the merge of the batch rows that modify existing rows with their candidate rows in ``part``.
        untouched: the remaining rows of ``part``, or None if it was not split.
        marks: progress metadata to commit to the target with the merge; empty if the source had no rows.
    """

    rows: DataFrame
    counts: Mapping[str, int]
    part: TableSlice
    rewriting: ChangeMerge
    untouched: DataFrame | None
    marks: CommitMetadata


@dataclass(frozen=True)
class Load:
    """The load of one target from one source in one run.

    The source is first compared with the target's control columns, and the changes are materialized as a
    batch, so source errors surface before any table is modified. Replaced rows are archived next, and the
    target is written last. If a load is interrupted between these writes, the next load of that target
    completes it from the materialized batch.

    Loads with the same ``shared`` cache compare identical source and target rows only once. If they use
    different time fields, each load lists all of those fields in ``times``, in lowercase.
    """

    mart: Mart
    target: TargetSpec
    source: SourceSpec
    run: Run
    shared: SharedResultCache | None = None
    times: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The key that identifies this load in progress metadata."""
        return f"{self.target.name} from {self.source.name if self.source.id is None else self.source.id}"

    @property
    def statement(self) -> str:
        """A SQL-style description of the load for the run log."""
        source_sql = f"({self.source.query})" if self.source.query else self.source.name
        details = {
            "type": self.target.scd_type,
            "run": self.run.id,
            "target": self.target.id,
            "source": self.source.id,
        }
        comment = ", ".join(
            f"{name} {value}" for name, value in details.items() if value is not None
        )
        return f"MERGE INTO {self.target.name} USING {source_sql} /* {comment} */"

    @cached_property
    def reads(self) -> set[str]:
        """The tables referenced by the source. Empty for an unparsable query, which fails on execution instead."""
        try:
            return (
                extract_table_names(self.mart.spark, self.source.query)
                if self.source.query
                else {self.source.name.lower()}
            )
        except ParseException:
            return set()

    @property
    def writes(self) -> set[str]:
        return {
            name.lower()
            for name in (self.target.name, self.target.history_table)
            if name
        }

    def apply(self) -> WriteResult:
        """Load the target, unless this run has already loaded it."""
        if self.target.group_by:
            return self._aggregate()
        table = self.mart.table(self.target.name)
        changes_df = None
        with ScratchDirectory(self.mart.spark, table.data_folder) as scratch:
            if pending_metadata := self._unfinished(table):
                pending_df = self.mart.spark.read.parquet(
                    pending_metadata[_ARCHIVED_BATCH]
                ).drop(MATCHES)
                batch, _ = replace(self, times=())._classify(
                    table, pending_df, scratch.new_folder()
                )
                changes_df = self._merge(table, replace(batch, marks=pending_metadata))
            if self._progress(table).get("run") == self.run.id:
                # The run may have been interrupted between the table commit and the view refresh.
                table.refresh_view()
                return WriteResult(self._progress(table)["counts"], changes_df)
            store_batch = partial(
                self._store_batch, table, scratch, scratch.new_folder()
            )
            batch, _ = run_concurrently(
                self.mart.spark, store_batch, partial(self._settle_ids, table)
            )
            if self.target.archives:
                self._archive(table, batch)
            return WriteResult(batch.counts, self._merge(table, batch))

    def apply_and_log(self) -> WriteResult:
        """Call ``apply`` and record the outcome in the run log once. Errors are logged and re-raised."""
        log = RunLog(self.mart)
        try:
            result, _ = run_concurrently(self.mart.spark, self.apply, log.prepare)
        except Exception as error:
            log.add(FAILED, format_error(error), self.statement)
            raise
        if log.table().marks.get(self.name) != self.run.id:
            log.add(
                SUCCEEDED,
                result.message,
                self.statement,
                marks={self.name: self.run.id},
            )
        return result

    def archive(self) -> None:
        """Run only the archive phase of an SCD type 4 or 5 load, if not yet done. ``apply`` completes the load."""
        if not self.has_begun():
            table = self.mart.table(self.target.name)
            with ScratchDirectory(self.mart.spark) as scratch:
                self._archive(
                    table,
                    self._store_batch(
                        table, scratch, new_folder(table.data_folder, "batch")
                    ),
                )

    def tables(self) -> list[Table]:
        """The target and, if its type archives, its history table."""
        table = self.mart.table(self.target.name)
        return [table, self._history(table)] if self.target.archives else [table]

    def has_begun(self) -> bool:
        """Return whether this run has loaded the target or an archived batch is still waiting to be merged."""
        table = self.mart.table_or_new(self.target.name)
        has_history = (
            self.target.history_table or self.target.name
        ).lower() != self.target.name.lower()
        return self._progress(table).get("run") == self.run.id or bool(
            has_history and self._unfinished(table)
        )

    def count_effects(self) -> Mapping[str, int]:
        """Dry-run ``apply``, returning its change counts or raising its error. Writes are planned but not executed."""
        if self.target.group_by:
            return {
                **dict.fromkeys(CHANGE_TYPES, 0),
                "inserted": self._groups().count(),
            }
        table = self.mart.table(self.target.name)
        with ScratchDirectory(self.mart.spark) as scratch:
            batch = self._store_batch(table, scratch, scratch.new_folder())
            merge = self._merging(table, batch.part.rows, batch.rows)
            merge.apply(self.target.steps).new_rows(
                table.layout, self.run.time, last_id=0
            )
            if self.target.archives:
                merge.replaced().select(
                    *map(quoted, self._history(table).layout.schema.names)
                )
            return batch.counts

    def preview(self) -> DataFrame:
        """Preview the changes each of the six SCD types would make for this source, without writing anything."""
        table = self.mart.table(self.target.name)
        control = self.target.control
        source_df = self._deliveries(table, self._source(self.mart))
        batch_df = get_latest_records(source_df, control.key, control.time, DELIVERY)
        return self._merging(table, table.read(), batch_df).preview()

    def source_rows(self) -> DataFrame:
        """Return all source rows mapped to the target schema."""
        schema = self.mart.table(self.target.name).layout.schema
        return map_source(self._source(self.mart), self.source, self.target, schema)

    def high_water_mark(self) -> str | None:
        """Return the time, as a string, up to which an incremental target's source is considered loaded."""
        table = self.mart.table(self.target.name)
        return (
            self._progress(table).get("time")
            or table.read().agg(self._latest_time()).first()[0]
        )

    def log(self, status: str, message: str) -> None:
        RunLog(self.mart).add(status, message, self.statement)

    def _progress(self, table: Table) -> Mapping[str, Any]:
        return table.marks.get(self.name, {})

    def _latest_time(self) -> Column:
        return F.expr(f"CAST(max({quoted(self.target.control.time)}) AS STRING)")

    def _source(self, mart: Mart) -> DataFrame:
        return (
            mart.query(self.source.query)
            if self.source.query
            else mart.read(self.source.name)
        )

    def _groups(self) -> DataFrame:
        """Aggregate the full source, even when other loads read only its new files."""
        return aggregate_source(
            self._source(self.mart.with_feeds({})), self.source, self.target
        )

    def _aggregate(self) -> WriteResult:
        table = self.mart.own_table(self.target.name)
        if self._progress(table).get("run") != self.run.id:
            aggregated_df = self._groups()
            table.recreate(
                Layout.of(aggregated_df),
                aggregated_df,
                {self.name: {"run": self.run.id}},
            )
        return WriteResult(
            {**dict.fromkeys(CHANGE_TYPES, 0), "inserted": table.read().count()}
        )

    def _deliveries(self, table: Table, source_df: DataFrame) -> DataFrame:
        control = self.target.control
        mapped_df = map_source(source_df, self.source, self.target, table.layout.schema)
        if self.target.incremental:
            time_col = col(quoted(control.time))
            watermark = self.high_water_mark()
            mapped_df = mapped_df.filter(
                time_col.isNotNull() if watermark is None else time_col > watermark
            )
        if self.target.strict:
            raise_on_conflicts(find_duplicate_keys(mapped_df, table.read(), control))
        return mapped_df

    def _store_batch(
        self, table: Table, scratch: ScratchDirectory, folder: str
    ) -> ChangeBatch:
        source_df = self._source(self.mart)
        progress = {"run": self.run.id}
        if (
            self.target.incremental
            and not self.source.query
            and self.mart.is_whole_feed(self.source.name)
        ):
            # Skip files processed by earlier incremental loads: they have no rows past the high-water mark.
            arrivals = ArrivalLog(self.mart)
            feed = base_name(self.source.name)
            progress["arrival"] = arrivals.look([feed])
            if last_processed := self._progress(table).get("arrival"):
                source_df = arrivals.rows(
                    feed, last_processed, progress["arrival"], scratch
                )
        batch, metrics = self._classify(
            table, self._deliveries(table, source_df), folder
        )
        progress |= {
            "counts": batch.counts,
            "time": metrics["time"] if self.target.incremental else None,
        }
        metadata = {self.name: progress} | (
            {_ARCHIVED_BATCH: folder} if self.target.archives else {}
        )
        return replace(batch, marks=metadata if metrics["rows"] else {})

    def _classify(
        self, table: Table, rows: DataFrame, folder: str
    ) -> tuple[ChangeBatch, Mapping[str, Any]]:
        """Materialize the latest source records that change the target.

        Also returns metrics that include unchanged records: the count (``rows``) and, unless results are
        shared, the latest ``time``.
        """
        layout = table.layout
        control = self.target.control
        steps = self.target.steps
        open_only = (
            layout.closed_by or ""
        ).lower() == control.valid_to.lower() and steps[0] != "embed"
        is_bucketed_by_key = (layout.spread_by or "").lower() == control.key.lower()
        target_df = table.part(layout.partitions(open_only=open_only)).rows
        batch_df, metrics = self._compare(table, target_df, rows, folder)
        merge = self._merging(table, target_df, batch_df)
        needs_rewrite = F.expr(merge.rewrites(steps))
        totals = batch_df.agg(
            count("*").alias("rows"),
            count_if(needs_rewrite).alias("rewriting"),
            collect_set(
                when(needs_rewrite, layout.bucket() if is_bucketed_by_key else 0)
            ).alias("buckets"),
            *(
                F.expr(f"zeroifnull(sum({count_expr})) AS {name}")
                for name, count_expr in merge.effects(steps).items()
            ),
        ).first()
        target_slice = table.part(
            layout.partitions(
                totals.buckets if is_bucketed_by_key or not totals.buckets else None,
                open_only,
            )
        )
        if target_slice.folders and totals.rows > SMALL_BATCH_ROWS:
            rewrite_merge, untouched_df = self._set_apart(
                table,
                target_slice.rows,
                batch_df.filter(needs_rewrite),
                totals.rewriting,
            )
        else:
            rewrite_merge = self._merging(table, target_slice.rows, batch_df)
            untouched_df = None
        return (
            ChangeBatch(
                batch_df,
                {name: totals[name] for name in CHANGE_TYPES},
                target_slice,
                rewrite_merge,
                untouched_df,
                {},
            ),
            metrics,
        )

    def _compare(
        self, table: Table, stored: DataFrame, rows: DataFrame, folder: str
    ) -> RowsWithMetrics:
        steps = self.target.steps
        merge = self._merging(table, stored, rows)
        classified_df = self._classified(table, stored, rows)

        def build_change_filter(*step_lists: Sequence[str]) -> str:
            return (
                " + ".join(
                    sorted(
                        {
                            expr
                            for scd_steps in step_lists
                            for expr in merge.effects(scd_steps).values()
                        }
                    )
                )
                + " > 0"
            )

        if not self.shared:
            metric_exprs = {"rows": count("*"), "time": self._latest_time()}
            return store_measured(
                classified_df.drop(_LATEST_BY),
                folder,
                build_change_filter(steps),
                **metric_exprs,
            )
        shared_df, metrics = self.shared.store(
            classified_df,
            build_change_filter(steps, *SCD_STEPS.values()),
            rows=count("*"),
        )
        batch_df = shared_df.filter(
            col(_LATEST_BY) == self.target.control.time.lower()
        ).drop(_LATEST_BY)
        if self.target.archives:
            # Keep a separate copy: a later run may need to resume this load after the shared cache is deleted.
            batch_df = materialize(
                batch_df.filter(build_change_filter(steps)),
                folder,
                COMPACT_PARQUET_OPTIONS,
            )
        return batch_df, metrics

    def _classified(
        self, table: Table, stored: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Return the latest records with their ``MATCHES``. Shuffles each side once unless the target has a hot key."""
        control = self.target.control
        steps = self.target.steps
        digest_cols = self._digests(table)
        key = control.key
        time_cols = self.times or [control.time]
        # Only the embed step modifies closed rows. Keep them if it could apply, so all SCD types can share the result.
        if steps[0] != "embed" and not (
            self.shared and has_column(stored, control.history)
        ):
            stored = stored.filter(isnull(quoted(control.valid_to)))
        is_skewed = has_hot_key(stored, key)
        stored, packed_df = (
            transform_columns(df, digest_cols, pack) for df in (stored, rows)
        )

        def classify(batch: DataFrame, time_col: str, *group_cols: str) -> DataFrame:
            merge = ChangeMerge(
                stored, batch, replace(control, time=time_col), table.layout.identity
            )
            return transform_columns(
                merge.classified(steps, split_keys=is_skewed, apart=group_cols),
                digest_cols,
                unpack,
            )

        def deduplicate(df: DataFrame, time_col: str) -> DataFrame:
            return get_latest_records(df, key, time_col, DELIVERY).withColumn(
                _LATEST_BY, lit(time_col.lower())
            )

        if is_skewed:
            return reduce(
                DataFrame.union,
                (
                    classify(deduplicate(packed_df, time_col), time_col)
                    for time_col in time_cols
                ),
            )
        keyed_df = get_latest_keyed_records(
            packed_df, key, time_cols, DELIVERY, _LATEST_BY
        )
        if len(time_cols) == 1:
            keyed_df = classify(keyed_df, time_cols[0])
        else:
            # Rows with the same key are adjacent in the output, so their repeated values compress well.
            date_exprs = (
                when(col(_LATEST_BY) == time_col, col(quoted(time_col)).cast(DATE))
                for time_col in time_cols
            )
            keyed_df = classify(
                keyed_df.withColumn(_LATEST_ON, coalesce(*date_exprs)),
                _LATEST_ON,
                _LATEST_BY,
            ).drop(_LATEST_ON)
        null_key_dfs = (
            deduplicate(rows.filter(isnull(quoted(key))), time_col)
            for time_col in time_cols
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            null_key_dfs,
            keyed_df,
        )

    def _set_apart(
        self, table: Table, rows: DataFrame, batch: DataFrame, size: int
    ) -> tuple[ChangeMerge, DataFrame]:
        """Return a merge over the target ``rows`` the batch may change, and the remaining rows, which skip the shuffle."""
        control = self.target.control
        steps = self.target.steps
        may_change = (
            lit(True) if steps[0] == "embed" else isnull(quoted(control.valid_to))
        )
        candidates_df, untouched_df = split_by_keys(
            rows, batch, control.key, size, may_change
        )
        if steps[0] == "close":
            # Batch rows that only close versions need just the key, hash and time, so null out their other fields.
            is_overwrite = (
                F.expr(self._merging(table, rows, batch).effects(steps)["overwritten"])
                > 0
            )
            control_cols = {
                control.key.lower(),
                control.hash.lower(),
                control.time.lower(),
            }
            payload_cols = [
                name
                for name in get_loaded_fields(batch)
                if name.lower() not in control_cols
            ]
            batch = transform_columns(batch, payload_cols, partial(when, is_overwrite))
        return (
            ChangeMerge(
                candidates_df,
                batch,
                control,
                table.layout.identity,
                self._digests(table),
            ),
            untouched_df,
        )

    def _digests(self, table: Table) -> list[str]:
        """Return the key and hash columns that are plain strings and only compared for equality."""
        control = self.target.control
        ordering_cols = {
            name.lower()
            for name in (control.time, control.valid_from, table.layout.identity or "")
        }
        names = {control.key.lower(), control.hash.lower()} - ordering_cols
        return [
            field.name
            for field in table.layout.schema
            if field.name.lower() in names and field.dataType == STRING
        ]

    def _merging(
        self, table: Table, stored: DataFrame, batch: DataFrame
    ) -> ChangeMerge:
        return ChangeMerge(stored, batch, self.target.control, table.layout.identity)

    def _settle_ids(self, table: Table) -> None:
        """Resolve the target's last assigned ID. IDs that exist only in the history table must not be reused."""
        table.last_id(*([self._history(table)] if self.target.archives else []))

    def _history(self, table: Table) -> Table:
        """The history table, which starts empty unless one is delivered. The delivered target is no such table."""
        name = self.target.history_table
        layout = Layout(table.layout.schema)
        if not name or name.lower() == self.target.name.lower():
            raise SpecError(
                f"{self.target.name} is of type {self.target.scd_type} and needs a separate history table"
            )
        if base_name(name) == base_name(self.target.name):
            return self.mart.own_table(name, layout)
        return self.mart.table_or_new(name, layout)

    def _archive_mark(self, table: Table) -> str:
        """Under this name the history table notes its last batch. A target that starts over gets a new one."""
        return f"batch for {self.target.name.lower()} {table.state.created}"

    def _archive(self, table: Table, batch: ChangeBatch) -> None:
        # The batch is already classified, so skip the target scan when there is nothing to archive.
        replaced_df = (
            batch.rewriting.replaced()
            if batch.counts["archived"]
            else table.read(folders=[])
        )
        self._history(table).append(
            replaced_df, batch.marks and {self._archive_mark(table): batch.marks}
        )

    def _unfinished(self, table: Table) -> CommitMetadata | None:
        """Return the commit metadata of the batch that finished archiving but is not yet merged, if any."""
        metadata = (
            self._history(table).marks.get(self._archive_mark(table))
            if self.target.archives
            else None
        )
        return (
            metadata
            if metadata
            and metadata[_ARCHIVED_BATCH] != table.marks.get(_ARCHIVED_BATCH)
            else None
        )

    def _merge(self, table: Table, batch: ChangeBatch) -> DataFrame:
        """Merge the batch into the target and return the changed rows."""
        merged = self._merging(table, batch.part.rows, batch.rows).apply(
            self.target.steps
        )
        if batch.untouched is not None:
            rewritten_df = batch.rewriting.apply(self.target.steps).stored
            merged = replace(
                merged,
                stored=rewritten_df.unionByName(
                    batch.untouched, allowMissingColumns=True
                ),
            )
        if any(batch.counts.values()):
            self._settle_ids(table)
            return store(table, batch.part, merged, self.run, batch.marks)
        if batch.marks:
            table.set_marks(batch.marks)
        return merged.stored.limit(0)


def load_once(
    mart: Mart,
    target: TargetSpec,
    *sources: SourceSpec,
    run_time: datetime | None = None,
) -> None:
    """Load a target from each source in order and log the outcomes. Repeating the call resumes an interrupted run.

    A run that fails before making any changes is closed, so the next call starts with its own run time.
    """
    with open_run(
        mart, f"{target.name} type {target.scd_type} from {sources[0].name}", run_time
    ) as run:
        loads = [Load(mart, target, source, run) for source in sources]
        try:
            for load in loads:
                load.apply_and_log()
            return
        except Exception as error:
            if loads[0].has_begun():
                raise
            deferred_error = error
    raise deferred_error

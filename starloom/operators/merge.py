"""Merge a batch into a target as a slowly changing dimension (SCD) or with a plain upsert.

The steps of an SCD type (see ``starloom.operators.scd``) aren't run sequentially. Their combined effect on a
target row depends only on that row and the batch row with the same key. The batch is therefore *classified*
once, against only the target's control columns, to determine what each batch row inserts and updates. The full
target rows then go through a single left join, which lets Spark broadcast a small batch or split a skewed
partition; a full outer join would allow neither.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    first,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starloom.functions.dates import day_before
from starloom.functions.digests import pack, recode_columns, unpack
from starloom.functions.text import quoted
from starloom.operators.identity import with_defaults, with_ids
from starloom.operators.joins import lookup_join, allow_skew_split
from starloom.operators.scd import (
    ACTION,
    DELETED,
    DELIVERY,
    CHANGE_TYPES,
    MATCHES,
    OLD_HASH,
    SCD_STEPS,
    VERSIONED_STEPS,
    ControlColumns,
)
from starloom.sources.layouts import Layout

# SQL for the number of target rows in each state that match a classified batch row.
_OPEN, _CHANGED, _CHANGED_OPEN, _AGED = (
    f"coalesce({MATCHES}.{state}, 0L)"
    for state in ("open", "changed", "changed_open", "aged")
)


@dataclass(frozen=True)
class MergeResult:
    """The lazily evaluated result of a merge.

    Attributes:
        stored: all existing target rows, with the merge's changes applied.
        inserted: the rows to insert, before ids and defaults are assigned.
        unique_by: columns that uniquely identify an inserted row.
        packed: string columns, such as the key and hash, to pack during the shuffle that assigns ids.
    """

    stored: DataFrame
    inserted: DataFrame
    unique_by: Sequence[str]
    packed: Sequence[str] = ()

    def new_rows(self, layout: Layout, run_time: datetime, last_id: int) -> DataFrame:
        """Return the inserted rows with defaults, assigning ids above ``last_id`` unless they have an id column."""
        df = self.inserted.withColumns({ACTION: lit("insert"), OLD_HASH: lit(None)})
        if layout.identity and not has_column(df, layout.identity):
            df = with_ids(df, layout.identity, last_id, self.unique_by, self.packed)
        return with_defaults(df, layout, run_time)

    def all_rows(self, layout: Layout, run_time: datetime, last_id: int) -> DataFrame:
        """Return the full target after the merge, for callers that write it themselves."""
        return self.stored.unionByName(
            self.new_rows(layout, run_time, last_id), allowMissingColumns=True
        )


def old(name: str) -> Column:
    """Reference a column of the target row."""
    return expr(f"old.{quoted(name)}")


def new(name: str) -> Column:
    """Reference a column of the batch row."""
    return expr(f"new.{quoted(name)}")


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return ifnull(condition, lit(False))


def has_column(df: DataFrame, name: str) -> bool:
    return name.lower() in map(str.lower, df.columns)


def transform_columns(
    df: DataFrame, names: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to the named columns, preserving column order and name casing."""
    selected = {name.lower() for name in names}
    return df.withColumns(
        {
            name: transform(col(quoted(name)))
            for name in df.columns
            if name.lower() in selected
        }
    )


def get_loaded_fields(batch: DataFrame) -> list[str]:
    """Return the batch columns to load into the target, excluding merge metadata."""
    return [name for name in batch.columns if name not in (DELIVERY, DELETED, MATCHES)]


def apply_updates(
    joined: DataFrame,
    columns: Sequence[str],
    fields: Sequence[str],
    is_update: Column,
    overrides: Mapping[str, Column] | None = None,
    **notes: Column,
) -> DataFrame:
    """Select the target ``columns`` from ``joined``, taking ``fields`` from the batch where ``is_update`` is true.

    Non-null values in ``overrides`` take precedence. ``notes`` are appended as metadata columns.
    """
    update_fields = {name.lower() for name in fields}
    overrides = {name.lower(): value for name, value in (overrides or {}).items()}

    def merge_column(name: str) -> Column:
        column = quoted(name)
        sql = (
            f"if(_updates, new.{column}, old.{column})"
            if name.lower() in update_fields
            else f"old.{column}"
        )
        if name.lower() in overrides:
            return coalesce(overrides[name.lower()], expr(sql)).alias(name)
        return expr(f"{sql} AS {column}")

    flagged = joined.withColumn("_updates", is_update)
    return flagged.select(
        *map(merge_column, columns),
        *(value.alias(name) for name, value in notes.items()),
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    valid_to: str | None = None,
) -> MergeResult:
    """Overwrite every target row that matches on ``keys``, changed or not, and insert the unmatched batch rows.

    The batch must have one row per key. If ``valid_to`` is given, only open rows are matched.
    """
    target_rows = target.alias("old")
    is_open = isnull(old(valid_to)) if valid_to else lit(True)
    is_update = is_open & isnotnull(new(keys[0]))
    joined = target_rows.join(
        batch.alias("new"), [old(key) == new(key) for key in keys], "left"
    )
    merged = apply_updates(
        joined,
        target.columns,
        get_loaded_fields(batch),
        is_update,
        **{ACTION: when(is_update, "update")},
    )
    return MergeResult(
        merged, _exclude_matching_keys(batch, target_rows.filter(is_open), keys), keys
    )


class ChangeMerge:
    """Merge a batch into a target, matching rows by key and detecting changes by hash.

    The batch must have at most one row per non-null key, and a ``DELIVERY`` column. A row whose optional
    ``DELETED`` column is true only closes the open rows for its key, regardless of their hash or age.
    If the batch is already ``classified``, the target only needs to contain the rows that it changes.

    Args:
        identity: the target's id column, used as a tiebreaker when a key has multiple open rows.
        packed: string columns, such as the key and hash, to pack during full-row joins, including in history arrays.
    """

    def __init__(
        self,
        target: DataFrame,
        batch: DataFrame,
        control: ControlColumns,
        identity: str | None = None,
        packed: Sequence[str] = (),
    ):
        self._target = target.alias("old")
        self._batch = batch.alias("new")
        self._packed = packed
        self._control, self._identity = control, identity
        self._same_key = old(control.key) == new(control.key)

        self._is_delete = (
            f"({DELETED} IS TRUE)" if DELETED in batch.columns else "false"
        )
        self._last_day = day_before(new(control.time))
        self._open = isnull(old(control.valid_to))
        self._deleted = expr(self._is_delete) & self._open
        self._changed = holds(old(control.hash) != new(control.hash)) & ~expr(
            self._is_delete
        )
        self._aged = (
            self._changed & self._open & holds(old(control.valid_from) < self._last_day)
        )

    def classified(
        self,
        steps: Sequence[str] = (),
        split_keys: bool = True,
        apart: Sequence[str] = (),
    ) -> DataFrame:
        """Return the batch with ``MATCHES``: per-key counts of target rows that are open, changed, aged and so on.

        If ``split_keys`` is false, each side is shuffled and fetched only once, but all rows for a key go to one task.
        The batch may then have multiple rows per key, distinguished by the ``apart`` columns, but no null keys.
        """
        if MATCHES in self._batch.columns:
            return self._batch
        control = self._control
        flags = {"open": self._open, "changed": self._changed, "aged": self._aged}
        flags["changed_open"] = self._changed & self._open
        aggregates = {name: count_if(flag) for name, flag in flags.items()}
        if tuple(steps) == VERSIONED_STEPS:
            sort_key = when(self._aged, old(self._identity or control.valid_from))
            aggregates["history"] = max_by(
                when(self._aged, old(control.history)), sort_key
            )
        summary = struct(*(value.alias(name) for name, value in aggregates.items()))
        if not split_keys:
            return self._with_matches(summary, apart)
        # Grouping directly by the join key would reuse the join's shuffle and stop AQE from splitting skewed partitions.
        key = greatest(old(control.key), new(control.key)).alias(control.key)
        matches_by_key = (
            self._target.join(self._batch, self._same_key)
            .groupBy(key)
            .agg(summary.alias(MATCHES))
        )
        return lookup_join(self._batch, matches_by_key, control.key)

    def effects(self, steps: Sequence[str]) -> dict[str, str]:
        """Map each of the ``CHANGE_TYPES`` to SQL for the number of rows that ``steps`` affect per ``classified`` row."""
        expired = _AGED if steps[0] == "close" else "0L"
        inserted = " + ".join(
            f"bigint({condition})" for condition in self._inserts(steps).values()
        )
        overwritten = (
            _CHANGED if steps[0] == "embed" else f"{_CHANGED_OPEN} - {expired}"
        )
        closed = f"if({self._is_delete}, {_OPEN}, {expired})"
        return dict(
            zip(
                CHANGE_TYPES,
                (inserted, overwritten, closed, _AGED if "archive" in steps else "0L"),
            )
        )

    def rewrites(self, steps: Sequence[str]) -> str:
        """Return a SQL predicate for whether ``steps`` overwrite or close a target row matching a ``classified`` row."""
        return f"{_CHANGED if steps[0] == 'embed' else _CHANGED_OPEN} > 0 OR {self._is_delete} AND {_OPEN} > 0"

    def apply(self, steps: Sequence[str]) -> MergeResult:
        """Apply ``steps`` to the target. They must be one of the sequences in ``SCD_STEPS``, or ``VERSIONED_STEPS``."""
        close_aged = steps[0] == "close"
        embed_history = "embed" in steps or "extend" in steps
        is_update = self._changed if steps[0] == "embed" else self._changed & self._open
        merged = self._stored(
            is_update & ~self._aged if close_aged else is_update,
            close_aged,
            embed_history,
        )

        insert_steps_sql = ", ".join(
            f"if({condition}, '{step}', NULL)"
            for step, condition in self._inserts(steps).items()
        )
        df = self.classified(steps).selectExpr(
            "*", f"explode(array({insert_steps_sql})) AS _step"
        )
        df = df.filter("_step IS NOT NULL").alias("new")
        if embed_history:
            prior_history = col(f"{MATCHES}.history") if close_aged else None
            df = df.withColumn(
                self._control.history,
                when(expr("_step != 'upsert'"), self._extended(prior_history)),
            )
        # Only SCD type 6 can insert a batch row twice.
        extra_keys = ["_step"] if tuple(steps) == SCD_STEPS[6] else []
        inserted = df.drop(*{MATCHES, DELETED, "_step"}.difference(extra_keys))
        return MergeResult(
            merged,
            inserted,
            [self._control.key, DELIVERY, *extra_keys],
            [self._control.key, self._control.hash],
        )

    def replaced(self) -> DataFrame:
        """Return the superseded target rows that the ``archive`` step copies."""
        if self._packed:
            return self._joined().filter(self._aged).select("old.*")
        return allow_skew_split(
            self._target.join(self._batch, self._same_key & self._aged, "left_semi"),
            [self._control.key],
        )

    def preview(self) -> DataFrame:
        """Count the rows that each of the six SCD types would insert, overwrite, close and archive, in one pass."""

        def build_totals_sql(scd_type: int) -> str:
            sums = (
                f"zeroifnull(sum({sql})) AS {name}"
                for name, sql in self.effects(SCD_STEPS[scd_type]).items()
            )
            return f"({scd_type} AS scd_type, {', '.join(sums)})"

        totals_by_type = self.classified().selectExpr(
            f"array({', '.join(map(build_totals_sql, SCD_STEPS))}) AS types"
        )
        return totals_by_type.selectExpr("inline(types)")

    def _with_matches(self, summary: Column, apart: Sequence[str]) -> DataFrame:
        """Add the ``summary`` of matching target rows, keeping batch columns in the aggregation to avoid a second join."""
        group_names = {name.lower() for name in (self._control.key, *apart)}
        group_columns = [
            new(name) for name in self._batch.columns if name.lower() in group_names
        ]
        other_columns = struct(
            *(
                new(name)
                for name in self._batch.columns
                if name.lower() not in group_names
            )
        )
        matches = when(count(old(self._control.key)) > 0, summary)
        joined = self._batch.join(self._target, self._same_key, "left")
        aggregated = joined.groupBy(*group_columns).agg(
            first(other_columns).alias("_others"), matches.alias(MATCHES)
        )
        return aggregated.select(*group_columns, "_others.*", MATCHES)

    def _inserts(self, steps: Sequence[str]) -> dict[str, str]:
        """Map each step that can insert a ``classified`` row to its SQL insert condition."""
        if steps[0] == "embed":
            # No changed rows remain after the embed step, so a later upsert only inserts for keys left without an open row.
            control = self._control
            is_unmatched = f"{MATCHES} IS NULL"
            is_new_key = f"{is_unmatched} AND {quoted(control.key)} IS NOT NULL"
            has_open = f"{is_new_key} OR {_OPEN} > 0"
            if has_column(self._batch, control.valid_to):
                writes_open_row = f"({is_new_key} OR {_CHANGED} > 0) AND {quoted(control.valid_to)} IS NULL"
                has_open = f"{writes_open_row} OR {_OPEN} > {_CHANGED_OPEN}"
            conditions = {"embed": is_unmatched, "upsert": f"NOT ({has_open})"}
        else:
            conditions = {steps[-1]: f"{_OPEN} = {_AGED if steps[0] == 'close' else 0}"}
        return {
            step: f"NOT {self._is_delete} AND {sql}"
            for step, sql in conditions.items()
            if step in steps
        }

    def _stored(
        self, is_update: Column, close_aged: bool = False, embed_history: bool = False
    ) -> DataFrame:
        """Return all target rows, overwritten where ``is_update`` is true and closed if deleted or, optionally, aged."""
        control = self._control
        should_close = self._deleted | self._aged if close_aged else self._deleted
        overrides = {control.valid_to: when(should_close, self._last_day)}
        if embed_history:
            overrides[control.history] = when(
                is_update, self._extended(old(control.history))
            )
        metadata = {
            ACTION: when(should_close, "close").when(is_update, "update"),
            DELIVERY: when(should_close | is_update, new(DELIVERY)),
            OLD_HASH: when(is_update, old(control.hash)),
        }
        return apply_updates(
            self._joined(),
            self._target.columns,
            get_loaded_fields(self._batch),
            is_update,
            overrides,
            **metadata,
        )

    def _joined(self) -> DataFrame:
        """Left join the target (as ``old``) to the batch (as ``new``) on the key."""
        if not self._packed:
            return self._target.join(self._batch, self._same_key, "left")
        sides = {"old": self._target, "new": self._batch}
        target, batch = (
            df.select(recode_columns(df.schema, self._packed, pack)).alias(side)
            for side, df in sides.items()
        )

        def unpack_side(side: str) -> Column:
            return struct(
                recode_columns(sides[side].schema, self._packed, unpack, side)
            ).alias(side)

        return target.join(batch, self._same_key, "left").select(
            *map(unpack_side, sides), *{DELETED} & {*batch.columns}
        )

    def _extended(self, history: Column | None = None) -> Column:
        """Append the batch row to a history array, cast to the target's history entry type."""
        entry_type = (
            self._target.select(quoted(self._control.history))
            .schema[0]
            .dataType.elementType
        )
        values = [
            new(name) if has_column(self._batch, name) else lit(None)
            for name in entry_type.names
        ]
        entry = array(struct(*values).cast(entry_type))
        return entry if history is None else coalesce(concat(history, entry), entry)


def _exclude_matching_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows that have no matching key in ``existing``."""
    return lookup_join(
        batch, existing.select(*map(quoted, keys)).distinct(), keys, "left_anti"
    )

"""Compute the result of a sequence of loads in a single merge.

Backfilling a week of two-hourly loads would take 84 merges, each rewriting the target. However, the
outcome for a row depends only on when its key's hash changes. ``extract_hash_changes`` finds those
changes, and ``ChangeReplay`` resolves every row with one join, regardless of the number of loads.

The input has one row per key and load, so the number of loads bounds each window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    to_date,
    when,
)

from starloom.functions.dates import day_before
from starloom.functions.text import quoted
from starloom.operators.dedup import null_key_discriminator
from starloom.operators.joins import lookup_join, allow_skew_split
from starloom.operators.merge import (
    MergeResult,
    get_loaded_fields,
    holds,
    new,
    old,
    apply_updates,
)
from starloom.operators.scd import DELIVERY, ControlColumns

REPLACED_BY = "replaced_by"

_HELPER_COLUMNS = (
    "_keyless",
    "_is_opening",
    "_opens_hashed",
    "_is_first",
    "_next_time",
)


def extract_hash_changes(deliveries: DataFrame, control: ControlColumns) -> DataFrame:
    """Filter a sequence of loads to each key's first row and the rows that change its hash.

    ``deliveries`` has one timestamped row per key and load; the load date is derived from those timestamps.
    The result includes helper columns for ``ChangeReplay``:

    * ``_keyless``: discriminator for rows with a null key.
    * ``_is_opening``: whether this is the key's first row.
    * ``_opens_hashed``: whether the key's first row has a non-null hash.
    * ``_is_first``: true if no earlier row of the key has a non-null hash.
    * ``_next_time``: timestamp of the key's next hash change.
    """
    hash_col = quoted(control.hash)
    key_window = _build_key_time_window(control)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    flagged = deliveries.withColumn(
        "_keyless", null_key_discriminator(control.key, DELIVERY)
    ).withColumns(
        {
            "_earlier_hash": last(hash_col, ignorenulls=True).over(preceding_window),
            "_is_opening": row_number().over(key_window) == 1,
            "_opens_hashed": isnotnull(first(hash_col).over(key_window)),
        }
    )
    changes = flagged.filter(
        f"_is_opening OR ({hash_col} IS NOT NULL AND NOT {hash_col} <=> _earlier_hash)"
    )
    next_time = lead(quoted(control.time)).over(key_window)
    return changes.withColumns(
        {"_is_first": isnull("_earlier_hash"), "_next_time": next_time}
    ).drop("_earlier_hash")


class ChangeReplay:
    """Apply the output of ``extract_hash_changes`` to a target.

    The changes are read several times, so they should be materialized first.
    """

    def __init__(self, changes: DataFrame, control: ControlColumns):
        deliveries = changes.drop(*_HELPER_COLUMNS)
        self._changes, self._control = changes, control
        self._columns = deliveries.columns
        self._fields = get_loaded_fields(deliveries)
        self._key, self._hash, self._time = map(
            quoted, (control.key, control.hash, control.time)
        )

    def as_versions(self, target: DataFrame) -> MergeResult:
        """Replay the changes as SCD type 2 loads, where each new version starts on its load date."""
        control = self._control
        joined, should_update, closed_at = self._settle(target)
        stored = apply_updates(
            joined,
            target.columns,
            self._fields,
            should_update,
            {control.valid_to: day_before(closed_at)},
        )
        open_rows = joined.filter(isnull(old(control.valid_to))).select(
            old(control.key), closed_at.alias("_closed_at")
        )
        close_status = (
            allow_skew_split(open_rows, [control.key])
            .groupBy(self._key)
            .agg(
                expr("bool_and(_closed_at IS NOT NULL) AS _vacated"),
                F.max("_closed_at").alias("_closed_at"),
            )
        )
        # A key gets new versions immediately if it has no open row, otherwise once all its open rows are closed.
        # A row inserted with a null hash never counts as changed, so it is never superseded.
        changes_to_insert = lookup_join(
            self._changes, close_status, control.key
        ).filter(
            f"if(_vacated IS NULL, _is_opening OR _opens_hashed, _vacated AND {self._time} >= _closed_at)"
        )
        return self._merged(stored, self._chain(changes_to_insert))

    def first_rows(self, target: DataFrame) -> MergeResult:
        """Return the unchanged target and the initial state of the rows that overwriting loads insert."""
        control = self._control
        open_keys = (
            target.filter(isnull(quoted(control.valid_to))).select(self._key).distinct()
        )
        initial_rows = lookup_join(
            self._changes.filter("_is_opening"), open_keys, control.key, "left_anti"
        )
        inserted = initial_rows.select(
            *map(quoted, self._columns), to_date(self._time).alias(control.valid_from)
        )
        return self._merged(target, inserted)

    def overwritten(self, df: DataFrame) -> DataFrame:
        """Apply all SCD type 1, 4 or 5 loads to ``df``, which must include the ``first_rows`` inserts."""
        joined = self._pair(df, self._changes.filter("_next_time IS NULL"), "left")
        return apply_updates(joined, df.columns, self._fields, self._is_news())

    def replaced(self, df: DataFrame) -> DataFrame:
        """Return every row state of ``df`` that SCD type 4 or 5 loads archive, with the delivery that replaced it.

        Each change archives the state left by the previous change, so each joined row yields one output row.
        """
        control = self._control
        previous_change = lag(struct("_is_first", *map(quoted, self._fields))).over(
            _build_key_time_window(control)
        )
        changes = self._changes.filter(isnotnull(self._hash)).withColumn(
            "_before", previous_change
        )
        archived = self._pair(
            df, changes, "inner", self._is_news(), self._aged_at(new(control.time))
        )
        previous_states = archived.select(
            struct("old.*").alias("old"), new("_before").alias("new"), new(DELIVERY)
        )
        return apply_updates(
            previous_states,
            df.columns,
            self._fields,
            self._is_news(),
            **{REPLACED_BY: col(DELIVERY)},
        )

    def _settle(self, target: DataFrame) -> tuple[DataFrame, Column, Column]:
        """Join each open row to the last change that is too early to close it, falling back to the first change.

        Returns the joined rows, the condition for updating a row from that change, and the row's close timestamp.
        """
        change_time = new(self._control.time)
        next_time = new("_next_time")
        is_aged = self._aged_at(change_time)
        candidates = self._changes.filter(
            f"_is_first OR NOT to_date(_next_time) <=> to_date({self._time})"
        )
        join_condition = (new("_is_first") | ~is_aged) & (
            isnull(next_time) | self._aged_at(next_time)
        )
        closed_at = when(self._is_news() & is_aged, change_time).otherwise(next_time)
        return (
            self._pair(target, candidates, "left", join_condition),
            self._is_news() & ~is_aged,
            closed_at,
        )

    def _chain(self, changes: DataFrame) -> DataFrame:
        """Build versions from ``changes`` for keys without an open row.

        A version is overwritten on its first two days and closed by any later change, so within a
        run of consecutive days with changes, a new version starts every other day.
        """
        control = self._control
        key_window = _build_key_time_window(self._control)
        change_date = to_date(self._time)
        is_consecutive = holds(
            datediff(change_date, lag(change_date).over(key_window)) <= 1
        )
        streaks = changes.withColumn("_streak", when(~is_consecutive, change_date))
        streak_offset = datediff(change_date, F.max("_streak").over(key_window))
        with_start = streaks.withColumn(
            "_from", date_sub(change_date, pmod(streak_offset, lit(2)))
        )
        final_states = with_start.withColumn(
            "_next_from", lead("_from").over(key_window)
        ).filter("NOT _next_from <=> _from")
        return final_states.select(
            *map(quoted, self._columns),
            col("_from").alias(control.valid_from),
            day_before("_next_from").alias(control.valid_to),
        )

    def _pair(
        self, df: DataFrame, changes: DataFrame, how: str, *conditions: Column
    ) -> DataFrame:
        """Join ``df`` to ``changes`` by key, matching only open rows and non-null hashes."""
        control = self._control
        is_updatable = isnull(old(control.valid_to)) & isnotnull(old(control.hash))
        on = [old(control.key) == new(control.key), is_updatable, *conditions]
        return df.alias("old").join(
            changes.filter(isnotnull(self._hash)).alias("new"), on, how
        )

    def _is_news(self) -> Column:
        """Return a predicate for whether a change alters the row's hash.

        Each change differs from the previous one, so only the first is compared with the stored hash.
        """
        return ~new("_is_first") | (new(self._control.hash) != old(self._control.hash))

    def _aged_at(self, change_time: Column) -> Column:
        return holds(old(self._control.valid_from) < day_before(change_time))

    def _merged(self, stored: DataFrame, inserted: DataFrame) -> MergeResult:
        return MergeResult(stored, inserted, [self._control.key, DELIVERY])


def _build_key_time_window(control: ControlColumns) -> WindowSpec:
    return Window.partitionBy(quoted(control.key), "_keyless").orderBy(
        quoted(control.time)
    )

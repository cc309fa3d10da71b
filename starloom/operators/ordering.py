"""Window functions that scale to groups of any size.

A standard window processes each group in a single task, which is cheapest and is used here when all
groups are small. If any group is large, the rows are range-partitioned by the sort order instead.
Each range is scanned by its own task, and partial aggregates are carried over between ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starloom.sources.scratch import materialize

GROUP_ROWS_PER_TASK = 50_000

_RANGE = "_range"


@dataclass(frozen=True)
class WindowScan:
    """A running aggregate over the rows preceding or following each row in its group.

    Attributes:
        fold: aggregates ``value`` over ordered rows.
        summarise: computes the same aggregate over unordered rows, given the value and its sort key.
        combine: merges the result from a row's own range with the result carried over from other ranges.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def sum_before(value: Column) -> WindowScan:
    """Build a scan that sums ``value`` over the preceding rows, or gives 0 if there are none."""
    return WindowScan(
        value,
        fold=F.sum,
        summarise=lambda column, _: F.sum(column),
        combine=lambda local_sum, carry_sum: zeroifnull(local_sum)
        + zeroifnull(carry_sum),
    )


def last_before(value: Column) -> WindowScan:
    """Build a scan for the last non-null ``value`` in the preceding rows. Wrap the value in a struct to keep nulls."""
    return _nearest_non_null(value, backward=False)


def first_after(value: Column) -> WindowScan:
    """Build a scan for the first non-null ``value`` in the following rows. Wrap the value in a struct to keep nulls."""
    return _nearest_non_null(value, backward=True)


def _nearest_non_null(value: Column, backward: bool) -> WindowScan:
    agg_func = min_by if backward else max_by
    return WindowScan(
        value,
        fold=lambda column: last(column, ignorenulls=True),
        summarise=lambda column, sort_key: agg_func(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=coalesce,
        backward=backward,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by the ``order`` columns (nulls first). The ordering must have no ties."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Check the group sizes, and range-partition the rows if any group is too large for one task."""
        if (
            rows.groupBy(*keys)
            .count()
            .filter(col("count") > GROUP_ROWS_PER_TASK)
            .isEmpty()
        ):
            return cls(rows, keys, order)
        # Range boundaries are sampled, so materialize the result to give every reader the same partitioning.
        partitioned = rows.repartitionByRange(*keys, *order).withColumn(
            _RANGE, spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order)

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add one column per scan. Chained calls can reference columns added by earlier calls."""
        if _RANGE in self.rows.columns:
            rows, partition_by = self._with_carried(scans), [_RANGE, *self.keys]
            carry = {name: col(f"_carried.{name}") for name in scans}
        else:
            rows, partition_by = self.rows, self.keys
            carry = dict.fromkeys(scans, lit(None))
        results = [
            scan.combine(
                scan.fold(scan.value).over(
                    _build_scan_window(partition_by, self.order, scan)
                ),
                carry[name],
            ).alias(name)
            for name, scan in scans.items()
        ]
        return OrderedGroups(
            rows.select(*self.rows.columns, *results), self.keys, self.order
        )

    def _with_carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Join each row to the aggregates carried over from the other ranges of its group."""
        sort_key = struct(*self.order)
        partial_aggs = self.rows.groupBy(_RANGE, *self.keys).agg(
            *(
                scan.summarise(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        carry = [
            scan.fold(col(name))
            .over(_build_scan_window(self.keys, [_RANGE], scan))
            .alias(name)
            for name, scan in scans.items()
        ]
        join_key = struct(_RANGE, *self.keys).alias("_place")
        range_count = count("*").over(Window.partitionBy(*self.keys)).alias("_ranges")
        # Only a range's first and last groups can span other ranges, so at most two rows per range are broadcast.
        boundary_groups = partial_aggs.select(
            join_key, range_count, struct(*carry).alias("_carried")
        ).filter("_ranges > 1")
        return self.rows.select("*", join_key).join(
            broadcast(boundary_groups), "_place", "left"
        )


def _build_scan_window(
    partition_by: Sequence[str], order: Sequence[str], scan: WindowScan
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(
        *(map(desc, order) if scan.backward else order)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)

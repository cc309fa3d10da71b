"""Streaming sinks that process each row exactly once, however late its duplicates arrive.

Each row has a ``feed_id``, shared by its duplicates, and a ``load_time``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from starloom.execution import create_local_dataframe
from starloom.operators.joins import add_membership_flag
from starloom.sources.layouts import ID, TIMESTAMP, Layout, columns
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory
from starloom.sources.tables import Table
from starloom.streaming.sink import MartSink

PARKED = "parked"


def flag_duplicates(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add a boolean ``seen`` column indicating whether each row's ``feed_id`` is in ``existing_df``.

    Duplicates share the same id and load time, so only existing rows within the incoming id and time
    ranges can match. Filtering on those ranges lets Spark skip other days' files using Parquet statistics.
    """
    range_exprs = (
        "min(feed_id)",
        "max(feed_id)",
        "string(min(load_time))",
        "string(max(load_time))",
    )
    min_id, max_id, min_time, max_time = incoming_df.selectExpr(*range_exprs).first()
    time_filter = isnull("load_time") | col("load_time").between(min_time, max_time)
    candidates_df = existing_df.filter(
        col("feed_id").between(min_id, max_id) & time_filter
    )
    return add_membership_flag(
        incoming_df, "feed_id", candidates_df.select("feed_id"), "seen"
    )


class DeduplicatingRouter(MartSink):
    """Deduplicates rows and routes each one to one of several tables.

    Rows already present in any of the tables are skipped, which also makes micro-batch retries idempotent.

    Args:
        feed: the layout of the input stream.
        enrich: adds columns to new rows, including ``route``.
        tables: maps each ``route`` value to a table name. Rows routed to ``PARKED`` are retried later.
    """

    def __init__(
        self,
        mart: Mart,
        name: str,
        feed: Layout,
        enrich: Callable[[DataFrame], DataFrame],
        tables: Mapping[str, str],
    ):
        super().__init__(mart, name)
        self._feed = feed
        self._resolve = enrich
        self._names = tables
        self._layout = Layout.of(
            enrich(create_local_dataframe(mart.spark, [], feed.schema))
        )

    def table(self, route: str) -> Table:
        return self.mart.own_table(self._names[route], self._layout)

    def read(self, *routes: str) -> DataFrame:
        """Return the union of the tables for the given routes, or for all routes by default."""
        return reduce(
            DataFrame.union,
            (self.table(route).read() for route in routes or self._names),
        )

    def write(self, rows: DataFrame, batch_id: int, scratch: ScratchDirectory) -> None:
        self.release_parked()
        rows = rows.distinct()
        if any(self.table(route).is_stored for route in self._names):
            rows = _drop_seen_rows(scratch.store(rows), self.read())
        self._append(self._resolve(rows), list(self._names))

    def release_parked(self) -> None:
        """Retry the parked rows and move those that now route to another table.

        Rows are appended to their destination first, so a failure loses no data and the next call finishes the cleanup.
        """
        parked_table = self.table(PARKED)
        other_routes = [route for route in self._names if route != PARKED]
        if not parked_table.folders:
            return
        with ScratchDirectory(self.mart.spark) as scratch:
            routed_df = scratch.store(
                self._resolve(parked_table.read().select(*self._feed.schema.names))
            )
            released_df = routed_df.filter(col("route") != PARKED)
            if not released_df.isEmpty():
                self._append(
                    _drop_seen_rows(released_df, self.read(*other_routes)), other_routes
                )
                parked_table.overwrite(routed_df.filter(col("route") == PARKED))

    def _append(self, routed_df: DataFrame, routes: Sequence[str]) -> None:
        destination = coalesce(
            *(when(col("route") == route, self._names[route]) for route in routes)
        )
        output_df = routed_df.select(*self._layout.schema.names)
        self.mart.save_apart(
            [self._names[route] for route in routes],
            output_df,
            destination,
            append=True,
        )


class DeliveryCountSink(MartSink):
    """Maintains running aggregates per group: distinct ``deliveries``, ``resent`` duplicates and ``last_load_time``.

    The stream must contain ``feed_id``, ``load_time``, the ``groups`` columns and the boolean ``flag_cols``.
    For each flag, the table counts the distinct rows where it is true.
    """

    def __init__(self, mart: Mart, name: str, groups: Layout, flag_cols: Sequence[str]):
        super().__init__(mart, name)
        self._groups = groups.schema.names
        self._flags = flag_cols
        self._layout = groups.with_columns(
            deliveries=ID,
            resent=ID,
            **dict.fromkeys(flag_cols, ID),
            last_load_time=TIMESTAMP,
        )

    def table(self) -> Table:
        return self.mart.own_table(self.name, self._layout)

    def write(self, rows: DataFrame, batch_id: int, scratch: ScratchDirectory) -> None:
        counts_table = self.table()
        seen_table = self.mart.own_table(
            f"{self.name}_seen", Layout(columns(feed_id=ID, load_time=TIMESTAMP))
        )
        incoming_df = scratch.store(
            rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
        )
        if seen_table.is_stored:
            incoming_df = scratch.store(flag_duplicates(incoming_df, seen_table.read()))
        else:
            incoming_df = incoming_df.withColumn("seen", lit(False))
        # Write the seen ids last: a retry must treat these rows as unseen until their counts are committed.
        if not self.has_taken(counts_table, batch_id):
            counts_table.overwrite(
                self._added(counts_table.read(), incoming_df), marks=self.mark(batch_id)
            )
        self.append_once(seen_table, incoming_df.filter("NOT seen"), batch_id)

    def _added(self, counts_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        increments_df = incoming_df.selectExpr(
            *self._groups,
            "bigint(NOT seen) AS deliveries",
            "copies - bigint(NOT seen) AS resent",
            *(f"bigint({flag} AND NOT seen) AS {flag}" for flag in self._flags),
            "load_time AS last_load_time",
        )
        sums = [
            F.sum(name).alias(name) for name in ("deliveries", "resent", *self._flags)
        ]
        last_load_time = F.max("last_load_time").alias("last_load_time")
        return (
            counts_df.unionByName(increments_df)
            .groupBy(*self._groups)
            .agg(*sums, last_load_time)
        )


def _drop_seen_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return flag_duplicates(incoming_df, existing_df).filter("NOT seen").drop("seen")

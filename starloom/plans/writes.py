"""Write changes to a table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws, expr, isnotnull

from starloom.execution import observe_metrics
from starloom.functions.text import quoted
from starloom.operators.merge import MergeResult, new, old, apply_updates, upsert
from starloom.operators.scd import ACTION, DELIVERY, OLD_HASH
from starloom.plans.runlog import Run
from starloom.plans.specs import SummarySpec
from starloom.sources.layouts import Layout
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory
from starloom.sources.tables import CommitMetadata, TableSlice, Table


@dataclass(frozen=True)
class WriteResult:
    """The changes that a load made to a table.

    Attributes:
        counts: the number of rows inserted, overwritten, closed and archived.
        changes: the updated and inserted rows as written, each with its ``ACTION``. None after a restart.
    """

    counts: Mapping[str, int] = field(default_factory=dict)
    changes: DataFrame | None = None

    @property
    def message(self) -> str:
        return ", ".join(
            f"{self.counts[action]} {action}"
            for action in ("inserted", "overwritten", "closed")
        )


def store(
    table: Table,
    table_slice: TableSlice,
    merged: MergeResult,
    run: Run,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Overwrite ``table_slice`` with the merge result computed from it and return the changed rows.

    If the slice is empty, the write is append-only.
    """
    audit_columns = [
        name for name in (ACTION, DELIVERY, OLD_HASH) if name in merged.stored.columns
    ]
    inserts_df = merged.new_rows(table.layout, run.time, table.last_id())
    inserts_df = inserts_df.withColumns(
        {
            name: col(name).cast(merged.stored.schema[name].dataType)
            for name in audit_columns
        }
    )
    output_dfs = [merged.stored, inserts_df] if table_slice.folders else [inserts_df]
    return table.overwrite(
        *output_dfs, marks=metadata, keeping=table_slice.rest, notes=audit_columns
    ).filter(f"{ACTION} IS NOT NULL")


def upsert_into(
    table: Table, batch_df: DataFrame, keys: Sequence[str], run: Run
) -> None:
    """Upsert ``batch_df`` into the table's open rows on ``keys``, without comparing hashes.

    Unless the table is empty, the batch is read more than once, so materialize it first if it is expensive.
    """
    table_slice = table.part(
        table.partitions_of(batch_df.select(*keys), open_only=True)
    )
    store(
        table,
        table_slice,
        upsert(table_slice.rows, batch_df, keys, table.layout.closed_by),
        run,
    )


def update_rows(
    table: Table,
    updates_df: DataFrame,
    fields: Sequence[str],
    metadata: CommitMetadata | None = None,
) -> None:
    """Update ``fields`` of existing rows from ``updates_df``, matching on the identity column.

    The updates are pruned to the required columns before the join. If there are none, no table data is rewritten.
    """
    id_column = table.layout.identity
    with ScratchDirectory(table.spark) as scratch:
        updates_df = updates_df.select(
            *map(quoted, (id_column, *fields)),
            table.layout.partition().alias("_partition"),
        )
        updates_df, observation = observe_metrics(
            updates_df, partitions=concat_ws(" ", collect_set("_partition"))
        )
        updates_df = scratch.store(updates_df).alias("new")
        table_slice = table.part(observation.get["partitions"].split())
        if table_slice.folders:
            joined_df = table_slice.rows.alias("old").join(
                updates_df, old(id_column) == new(id_column), "left"
            )
            merged_df = apply_updates(
                joined_df, table_slice.rows.columns, fields, isnotnull(new(id_column))
            )
            table.overwrite(merged_df, marks=metadata, keeping=table_slice.rest)
        elif metadata:
            table.set_marks(metadata)


def load_aggregate_fact(
    mart: Mart, spec: SummarySpec, df: DataFrame, run: Run
) -> DataFrame:
    """Aggregate ``df`` and upsert the result into a fact table. Rows with a null in any grouping column are dropped."""
    aggregates = [expr(sql).alias(name) for name, sql in spec.aggregates.items()]
    aggregated_df = (
        df.dropna(subset=list(spec.group_by)).groupBy(*spec.group_by).agg(*aggregates)
    )
    table = mart.own_table(spec.name, Layout.of(aggregated_df))
    with ScratchDirectory(mart.spark) as scratch:
        upsert_into(
            table,
            scratch.store(aggregated_df) if table.folders else aggregated_df,
            spec.group_by,
            run,
        )
    return table.read()

"""Parquet tables with atomic commits.

Overwriting a Parquet folder is unsafe because a failure mid-write loses the existing rows. Instead,
each write goes to a new folder and then commits a small JSON manifest listing the table's current
folders. The manifest also stores the writers' progress as commit metadata (``marks``). Data and
progress are committed together, so a restarted job knows exactly what has been applied.

Each write uses ``partitionBy`` according to the table's layout. A writer can therefore rewrite only
the affected partitions and reuse the folders of all others.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, greatest, lit
from pyspark.sql.types import DataType, StructType

from starloom.execution import run_concurrently, create_local_dataframe, observe_metrics
from starloom.functions.text import quoted
from starloom.sources.files import HadoopFileSystem
from starloom.sources.layouts import Layout
from starloom.sources.scratch import COMPACT_PARQUET_OPTIONS, new_folder
from starloom.sources.views import create_or_update_view

CommitMetadata = Mapping[str, Any]
Folders = Sequence[str]

_PARTITION = "_partition"


@dataclass(frozen=True)
class TableState:
    """The table state recorded in a manifest.

    Attributes:
        number: the manifest version; 0 before the mart first writes to the table.
        changed: the version of the last data change. Compaction and metadata-only commits do not advance it.
        created: the version at which the table was last recreated.
        last_id: the high-water mark of the identity column, if known.
        view: the name of the table's view in the session catalog, if published.
    """

    layout: Layout
    folders: Folders = ()
    number: int = 0
    changed: int = 0
    created: int = 0
    last_id: int | None = None
    marks: CommitMetadata = field(default_factory=dict)
    view: str | None = None

    def to_json(self) -> str:
        return json.dumps({**vars(self), "layout": self.layout.to_document()})

    @classmethod
    def from_json(cls, text: str) -> TableState:
        manifest = json.loads(text)
        if not isinstance(manifest["folders"], list):
            raise ValueError(
                "this table was stored by Starloom 0.1; export it with that version and deliver it anew"
            )
        return cls(Layout.from_document(manifest.pop("layout")), **manifest)


@dataclass(frozen=True)
class TableSlice:
    """A subset of a table: the ``rows`` read from ``folders``, with the remaining folders listed in ``rest``."""

    rows: DataFrame
    folders: Folders
    rest: Folders


class Table:
    """A snapshot of a stored table, as of when it was opened or last written through this instance.

    Writes use optimistic concurrency and raise ``FileExistsError`` if another writer committed first.
    """

    def __init__(
        self,
        spark: SparkSession,
        fs: HadoopFileSystem,
        folder: str,
        initial_state: TableState,
    ):
        self.spark = spark
        self.data_folder = f"{folder}/data"
        self._documents = f"{folder}/states"
        self._files = fs
        latest = fs.greatest(self._documents, "[0-9]" * 10 + ".json")
        self.state = (
            TableState.from_json(fs.read_text(f"{self._documents}/{latest}"))
            if latest
            else initial_state
        )

    @property
    def layout(self) -> Layout:
        return self.state.layout

    @property
    def folders(self) -> Folders:
        return self.state.folders

    @property
    def marks(self) -> CommitMetadata:
        return self.state.marks

    @property
    def is_stored(self) -> bool:
        return self.state.number > 0

    def read(self, folders: Folders | None = None) -> DataFrame:
        """Read the table, or only the given ``folders``. Later writes don't affect the result."""
        return self._scan(
            self.folders if folders is None else folders, self.layout.schema
        )

    def last_id(self, *archives: Table) -> int:
        """Return the highest value the identity column has ever held, or 0 if there is none.

        The value is computed once from this table and its ``archives``, then cached in the table state.
        """
        if self.state.last_id is None:
            id_col = self.layout.identity
            tables_with_id = [
                table
                for table in (self, *archives)
                if id_col in table.layout.schema.names
            ]
            id_dfs = [
                table.read().select(quoted(id_col))
                for table in tables_with_id
                if table.folders
            ]
            max_id = (
                reduce(DataFrame.union, id_dfs).agg(F.max(quoted(id_col))).first()[0]
                if id_dfs
                else None
            )
            self.state = replace(self.state, last_id=max_id or 0)
        return self.state.last_id

    def part(
        self, partitions: Collection[str], folders: Folders | None = None
    ) -> TableSlice:
        """Read the given partitions from the table, or from the ``folders`` of an earlier snapshot.

        An unpartitioned folder, such as an externally delivered one, matches every partition. The slice may
        therefore include rows from other partitions, which the caller must pass back to ``overwrite`` unchanged.
        """
        folders, requested = self.folders if folders is None else folders, (
            {None, *partitions} if partitions else ()
        )
        matched = [folder for folder in folders if partition_of(folder) in requested]
        return TableSlice(
            self.read(matched),
            matched,
            [folder for folder in folders if partition_of(folder) not in requested],
        )

    def partitions_of(self, keys_df: DataFrame, open_only: bool = False) -> set[str]:
        """Return the partitions that may contain rows matching ``keys_df`` on all of its columns."""
        layout = self.layout
        if (layout.spread_by or "").lower() not in map(str.lower, keys_df.columns):
            return layout.partitions(open_only=open_only)
        return layout.partitions(
            keys_df.agg(collect_set(layout.bucket())).first()[0], open_only
        )

    def overwrite(
        self,
        *dfs: DataFrame,
        marks: CommitMetadata | None = None,
        keeping: Folders = (),
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``dfs`` plus the folders in ``keeping``, and return the written rows.

        The DataFrames are written concurrently so that one without a shuffle doesn't wait for one with a shuffle.
        ``notes`` lists extra audit columns that are written to the files but not added to the table schema.
        """
        schema = StructType(
            [*self.layout.schema, *(dfs[0].schema[name] for name in notes)]
        ).toNullable()
        results = run_concurrently(
            self.spark, *(partial(self._write, df, schema) for df in dfs)
        )
        new_folders = [folder for folders, _ in results for folder in folders]
        last_id = (
            None
            if self.state.last_id is None
            else max(last_id for _, last_id in results)
        )
        self._swap(
            marks,
            folders=[*keeping, *new_folders],
            last_id=last_id,
            changed=self.state.number + 1,
        )
        return self._scan(new_folders, schema)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        self.overwrite(df, marks=marks, keeping=self.folders)

    def adopt(self, folder: str, keeping: Folders = ()) -> None:
        """Like ``overwrite``, but commit data already written to ``folder``. A missing folder is treated as empty."""
        self._swap(
            folders=[*keeping, *filter(self._files.exists, [folder])],
            changed=self.state.number + 1,
        )

    def compact(self, num_buckets: int | None = None) -> None:
        """Compact the table into fewer files, optionally changing the number of buckets."""
        self.state = replace(
            self.state,
            layout=replace(self.layout, buckets=num_buckets or self.layout.buckets),
        )
        self._swap(folders=self.copy(self.folders))

    def copy(self, folders: Folders) -> Folders:
        """Copy the rows in ``folders`` to new partitioned, rebalanced files without committing them to the table."""
        df = self.read(folders).withColumn(_PARTITION, self.layout.partition())
        return self._write_files(df.hint("rebalance", _PARTITION).drop(_PARTITION))

    def recreate(
        self,
        layout: Layout,
        df: DataFrame | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Recreate the table with a new layout, discarding all existing rows, ids and commit metadata."""
        version = self.state.number
        self.state = TableState(
            layout,
            (),
            version,
            version + 1,
            version + 1,
            last_id=0,
            view=self.state.view,
        )
        if df is None:
            self._swap(marks)
        else:
            self.overwrite(df, marks=marks)

    def set_marks(self, marks: CommitMetadata) -> None:
        self._swap(marks)

    def add_columns(self, **column_types: DataType) -> None:
        """Add any missing columns to the schema. Existing rows are not rewritten and read them as null."""
        layout = self.layout.with_columns(**column_types)
        if layout != self.layout:
            self._swap(layout=layout)

    def publish(self, view_name: str) -> None:
        """Publish the table as a view in the session catalog. Every later write refreshes the view."""
        create_or_update_view(self.spark, view_name, self.layout.schema, self.folders)
        if view_name != self.state.view:
            self._swap(view=view_name)

    def refresh_view(self) -> None:
        if self.state.view:
            create_or_update_view(
                self.spark, self.state.view, self.layout.schema, self.folders
            )

    def _swap(self, marks: CommitMetadata | None = None, **changes: Any) -> None:
        state = replace(
            self.state,
            number=self.state.number + 1,
            marks={**self.marks, **(marks or {})},
            **changes,
        )
        self._files.create_text(
            f"{self._documents}/{state.number:010d}.json",
            state.to_json(),
            self.data_folder,
        )
        self.state = state
        self.refresh_view()

    def _write(self, df: DataFrame, schema: StructType) -> tuple[Folders, int | None]:
        """Write ``df`` to a new folder and return the output folders and the updated identity high-water mark."""
        df = df.select(*map(quoted, schema.names)).to(schema)
        id_col = self.layout.identity
        last_id = self.state.last_id
        if not id_col or last_id is None:
            return self._write_files(df), last_id
        df, observation = observe_metrics(
            df, last=greatest(F.max(quoted(id_col)), lit(last_id))
        )
        return self._write_files(df), observation.get["last"]

    def _write_files(self, df: DataFrame) -> Folders:
        folder = new_folder(self.data_folder, "rows")
        if not (self.layout.closed_by or self.layout.spread_by):
            df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(folder)
            return [folder]
        writer = df.withColumn(_PARTITION, self.layout.partition()).write.partitionBy(
            _PARTITION
        )
        writer.options(**COMPACT_PARQUET_OPTIONS).parquet(folder)
        return list(filter(partition_of, self._files.entries(folder)))

    def _scan(self, folders: Folders, schema: StructType) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)


def partition_of(folder: str) -> str | None:
    """Return the partition value in a folder's path, or None if the folder is unpartitioned."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return value if column == _PARTITION else None

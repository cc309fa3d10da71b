"""A mart: a folder of stored tables, next to the folder of delivered tables that feeds it."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from copy import copy
from dataclasses import replace
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.functions.text import quoted
from starloom.sources.files import HadoopFileSystem
from starloom.sources.landing import read_table, table_path
from starloom.sources.layouts import LAYOUTS, Layout, columns
from starloom.sources.scratch import new_folder, shared_folder
from starloom.sources.statements import run_select, extract_table_names
from starloom.sources.tables import TableState, Table


class MissingTable(LookupError):
    """Raised when a table name cannot be resolved."""


def base_name(name: str) -> str:
    """Return the landing table name for a qualified name, e.g. ``dim_person`` for ``audit.dim_person``."""
    return name.rpartition(".")[2].lower()


def _sanitize_file_name(name: str) -> str:
    """Return a safe file name. Names come from the registry, so guard against invalid paths and path traversal."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_.-]{0,199}", name):
        return name
    return sha256(name.encode()).hexdigest()[:32] + re.sub(
        r"[^A-Za-z0-9_.]+", "-", f" {name[:100]}"
    )


class Mart:
    """Resolves table names for jobs. As in SQL, names are case-insensitive.

    A name resolves to the stored table if the mart has written one, and otherwise to the landing
    table with the same unqualified name. For example, ``mart.dim_person`` and ``audit.dim_person``
    both start as zero-copy clones of the landing table ``dim_person`` and then change independently.

    Args:
        data_dir: the directory of landing tables.
        folder: where the mart is stored; defaults to a new path in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.data_dir = self._files.absolute(str(data_dir))
        self._folder = folder and self._files.absolute(str(folder))
        self._spare_name = f"starloom-mart-{uuid4().hex}"
        self._feeds: Mapping[str, DataFrame] = {}
        self._beneath: Mart | None = None

    @property
    def folder(self) -> str:
        """The mart's root directory, resolved lazily so that read-only use needs no shared directory."""
        self._folder = self._folder or self._files.absolute(
            f"{shared_folder(self.spark)}/{self._spare_name}"
        )
        return self._folder

    def with_feeds(self, feeds: Mapping[str, DataFrame]) -> Mart:
        """The same mart, in which the named delivered tables read as the given rows, such as the new ones."""
        mart_view = copy(self)
        mart_view._folder, mart_view._feeds = self.folder, feeds
        return mart_view

    def sandbox(self, folder: str) -> Mart:
        """Return a zero-copy clone of this mart that writes only to ``folder``."""
        sandbox = Mart(self.spark, self.data_dir, folder)
        sandbox._beneath = self
        return sandbox

    def has(self, name: str) -> bool:
        """Return whether ``name`` resolves to a stored table or a landing table."""
        return self._is_delivered(name) or self._is_stored(name)

    def is_whole_feed(self, name: str) -> bool:
        """Return whether ``name`` resolves directly to a landing table, with no stored table or feed override."""
        return (
            self._is_delivered(name)
            and not self._is_stored(name)
            and base_name(name) not in self._feeds
        )

    def table(self, name: str) -> Table:
        """Open an existing table, initialized from the landing table if the mart has not written it yet."""
        table = self.table_or_new(name)
        if not table.is_stored and not self._is_delivered(name):
            raise MissingTable(f"table {name} does not exist")
        return table

    def table_or_new(self, name: str, layout: Layout | None = None) -> Table:
        """Open a table as ``table`` does, falling back to ``own_table`` if it doesn't exist."""
        if not self._is_delivered(name):
            return self.own_table(name, layout)
        landing_name = base_name(name)
        layout = LAYOUTS.get(landing_name) or Layout(
            read_table(self.spark, self.data_dir, landing_name).schema
        )
        return self._open(
            name, TableState(layout, [table_path(self.data_dir, landing_name)])
        )

    def own_table(self, name: str, layout: Layout | None = None) -> Table:
        """Open a table that starts empty, with the given or declared layout, if the mart has not written it yet."""
        return self._open(
            name,
            TableState(layout or LAYOUTS.get(base_name(name)) or Layout(columns())),
        )

    def create(self, name: str, layout: Layout, rows: DataFrame | None = None) -> Table:
        """Create or replace a table, optionally populating it with ``rows``."""
        table = self.own_table(name)
        table.recreate(layout, rows)
        return table

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, using its declared layout if it has one, and read it back."""
        return self.create(
            name, LAYOUTS.get(base_name(name)) or Layout.of(rows), rows
        ).read()

    def save_apart(
        self,
        names: Iterable[str],
        rows: DataFrame,
        destination: Column,
        append: bool = False,
    ) -> None:
        """Write to the tables in ``names`` in a single pass, routing each row by its ``destination`` value."""
        tables = {name: self.own_table(name, Layout.of(rows)) for name in names}
        output_dir = new_folder(tables[min(tables)].data_folder, "rows")
        rows.withColumn("_table", destination).write.partitionBy("_table").parquet(
            output_dir
        )
        for name, table in tables.items():
            table.adopt(
                f"{output_dir}/_table={name}", keeping=table.folders if append else ()
            )

    def publish(self, name: str, database: str | None = None) -> str:
        """Publish a table as a SQL view in ``database`` (default: current) and return the view's qualified name.

        The view uses the table's unqualified name and is updated by every later write to the table.
        """
        catalog = self.spark.catalog
        namespace = f"{quoted(catalog.currentCatalog())}.{quoted(database or catalog.currentDatabase())}"
        view = f"{namespace}.{quoted(base_name(name))}"
        self.table(name).publish(view)
        return view

    def read(self, name: str) -> DataFrame:
        """Read a table from the mart, falling back to the session catalog."""
        if self._folder and (table := self.own_table(name)).is_stored:
            return table.read()
        if base_name(name) in self._feeds:
            return self._feeds[base_name(name)]
        if self._is_delivered(name):
            return read_table(self.spark, self.data_dir, base_name(name))
        if not self.spark.catalog.tableExists(name):
            raise MissingTable(f"table {name} does not exist")
        return self.spark.table(name)

    def query(self, text: str) -> DataFrame:
        """Run a SELECT over the mart's tables and the session catalog, without leaving any views behind."""
        names = sorted(filter(self.has, extract_table_names(self.spark, text)))
        return run_select(self.spark, text, {name: self.read(name) for name in names})

    def read_note(self, run_id: str, key: str) -> Any:
        """Return the value that a run saved under ``key``, or None."""
        path = self._note_path(run_id, key)
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def write_note(self, run_id: str, key: str, note: Any) -> None:
        """Persist a small JSON value for use when the run restarts. Each key can be written only once per run."""
        self._files.create_text(
            self._note_path(run_id, key), json.dumps(note), drafts=f"{self.folder}/runs"
        )

    def unused_folders(self) -> list[str]:
        """List orphaned data directories: those left by earlier table states and no longer referenced.

        Call this only while no load is running, because uncommitted directories also appear orphaned.
        """
        table_dirs = self._files.entries(f"{self.folder}/tables")
        tables = [
            Table(self.spark, self._files, table_dir, TableState(Layout(columns())))
            for table_dir in table_dirs
        ]
        referenced_names = {
            name
            for table in tables
            for name in re.findall(r"[\w-]+", table.state.to_json())
        }
        data_paths = (
            path for table in tables for path in self._files.entries(table.data_folder)
        )
        return [
            path
            for path in data_paths
            if path.rpartition("/")[2] not in referenced_names
        ]

    def _open(self, name: str, initial_state: TableState) -> Table:
        if self._beneath:
            initial_state = replace(
                self._beneath._open(name, initial_state).state, view=None
            )
        return Table(
            self.spark,
            self._files,
            f"{self.folder}/tables/{_sanitize_file_name(name.lower())}",
            initial_state,
        )

    def _note_path(self, run_id: str, key: str) -> str:
        return f"{self.folder}/runs/{_sanitize_file_name(run_id)}/{_sanitize_file_name(key)}.json"

    def _is_stored(self, name: str) -> bool:
        return bool(self._folder) and self.own_table(name).is_stored

    def _is_delivered(self, name: str) -> bool:
        landing_name = base_name(name)
        return bool(re.fullmatch(r"[\w-]+", landing_name)) and self._files.exists(
            table_path(self.data_dir, landing_name)
        )

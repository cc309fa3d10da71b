"""Catalog views over Parquet folders that make stored tables queryable with plain SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.functions.text import quoted


def create_or_update_view(
    spark: SparkSession, view_name: str, schema: StructType, folders: Sequence[str]
) -> None:
    """Point a view at the data in ``folders``, projected to ``schema``, in a single catalog update.

    ``view_name`` must be qualified. The view and its database are created if missing from the session catalog.
    """
    null_exprs = {
        column.name: f"CAST(NULL AS {column.dataType.simpleString()})"
        for column in schema
    }
    selects = [f"SELECT {_build_select_list(null_exprs, ())} WHERE false"]
    for pattern in _build_path_patterns(folders):
        file_columns = spark.read.parquet(pattern).columns
        selects.append(
            f"SELECT {_build_select_list(null_exprs, file_columns)} FROM parquet.{quoted(pattern)}"
        )
    if not spark.catalog.databaseExists(database := view_name.rpartition(".")[0]):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {selects[0]}")
    spark.sql(f"ALTER VIEW {view_name} AS {' UNION ALL '.join(selects)}")


def _build_path_patterns(folders: Sequence[str]) -> list[str]:
    """Build one glob pattern per write, since only folders from the same write are guaranteed to share a schema."""
    partitions = defaultdict(list)
    for folder in folders:
        if "=" in folder.rpartition("/")[2]:
            prefix, _, partition = folder.rpartition("=")
            partitions[prefix].append(partition)
        else:
            partitions[folder] = []
    return [
        f"{prefix}={{{','.join(values)}}}" if values else prefix
        for prefix, values in partitions.items()
    ]


def _build_select_list(null_exprs: dict[str, str], file_columns: Sequence[str]) -> str:
    """Build a SELECT list that fills in typed nulls for columns added after the files were written."""
    present = {col.lower() for col in file_columns}
    return ", ".join(
        quoted(col) if col.lower() in present else f"{null_exprs[col]} AS {quoted(col)}"
        for col in null_exprs
    )

"""Helpers for writing small test tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from starloom import SourceSpec, TargetSpec
from starloom.jobs.catalog import Job, get_expected_sql
from starloom.sources.layouts import LAYOUTS

Record = dict[str, Any]

INPUT_TABLES = (
    "person_feed",
    "contact_feed",
    "crm_feed",
    "dim_person",
    "hist_person",
    "fact_contact",
    "ref_platform",
    "ref_organization",
    "ctrl_target",
    "ctrl_source",
    "ctrl_request",
    "ctrl_log",
)


def write_tables(data_dir: Path | str, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Append one Parquet file to each named table. Columns missing from a record are written as null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(LAYOUTS[name].schema))
        temp_path = table_dir / f"_{uuid4().hex}.parquet"
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name[1:]))
    return str(data_dir)


def write_registry(data_dir: str, *loads: tuple[TargetSpec, SourceSpec]) -> None:
    """Write the registry control tables for the given loads. Source IDs start at 1."""
    targets = list(dict.fromkeys(target for target, _ in loads))
    write_tables(
        data_dir,
        ctrl_target=[
            {**target.to_request(), "target_id": target_id}
            for target_id, target in enumerate(targets)
        ],
        ctrl_source=[
            {
                **source.to_request(target),
                "source_id": source_id,
                "target_id": targets.index(target),
            }
            for source_id, (target, source) in enumerate(loads, start=1)
        ],
    )


def read_records(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list[Any]:
    """Return the sorted values of a column, with nulls first."""
    return [value for (value,) in df.select(name).orderBy(name).collect()]


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = INPUT_TABLES) -> pa.Table:
    """Run DuckDB SQL over the delivered tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in tables:
            if Path(f"{data_dir}/{name}.parquet").exists():
                connection.from_arrow(
                    pq.read_table(f"{data_dir}/{name}.parquet")
                ).create(name)
        return connection.sql(sql).to_arrow_table()


def expected_rows(job: Job, data_dir: str) -> list[Record]:
    return run_sql(data_dir, get_expected_sql(job)).to_pylist()


def assert_matches_sql(df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of the job's reference SQL."""
    expected = run_sql(data_dir, get_expected_sql(job))
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(df, expected.to_pylist(), f"{job.__name__} on {data_dir}")


def assert_same_rows(
    actual: DataFrame | list[Record],
    expected: DataFrame | list[Record],
    label: str = "",
) -> None:
    actual_sorted, expected_sorted = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        assert _alike(
            actual_row, expected_row
        ), f"{label}\ngot {actual_row}\nexpected {expected_row}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{label}\ngot {len(actual_sorted)} rows, expected {len(expected_sorted)}"


def mask_generated_ids(
    rows: DataFrame | list[Record], id_column: str, max_existing_id: int
) -> list[Record]:
    """Assert that IDs are unique and null out those above ``max_existing_id``, whose values are arbitrary."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    assert len({row[id_column] for row in rows}) == len(rows)
    return [
        {**row, id_column: None} if row[id_column] > max_existing_id else row
        for row in rows
    ]


def _flatten_values(value: Any) -> list[Any]:
    if isinstance(value, dict):
        return [leaf for name in sorted(value) for leaf in _flatten_values(value[name])]
    if isinstance(value, list):
        return [
            len(value),
            *(leaf for element in value for leaf in _flatten_values(element)),
        ]
    return [value]


def _sort_key(record: Record) -> tuple[str, str]:
    """Build a sort key that uses floats only as tiebreakers, since their last digits may differ."""
    values = _flatten_values(record)
    exact_values = [None if isinstance(value, float) else value for value in values]
    return repr(exact_values), repr(
        [f"{value + 0.0:.9g}" if isinstance(value, float) else None for value in values]
    )


def _alike(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(
            _alike(one[name], other[name]) for name in one
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_alike, one, other))
    return one == other

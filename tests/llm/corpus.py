"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import Record

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\v\f",
    "one",
    "a\x00b",
    "  ",
    "﻿é漢字 🙂 x",
    "é \x1c\x85 z",
]
_SYLLABLES = "ba ne ri so tu ka le mi don vel".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[Record | str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows. ``doc_id`` defaults to the row index."""
    partial_rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
    full_rows = [
        {"doc_id": i, "lang": "xx", "source": "web", **row}
        for i, row in enumerate(partial_rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(full_rows, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus others likely to collide with an operator's internal column names."""
    common_names = ("key", "row", "size", "count", "col", "id", "x", "name", "a.b")
    return df.withColumns({name: lit("clash") for name in (*common_names, *names)})


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, Record]:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def assert_native_plan(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|InArrow", plan)
    assert "Exchange hashpartitioning" not in plan


def run_sql(data_dir: str, table: str, sql: str) -> list[Record]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()

"""Column expressions shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def row_key(*content_columns: str) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    digest = xxhash64(
        *(expr for name in content_columns for expr in (isnull(name), col(name)))
    )
    # Cast to the type that the key has once persisted. Joining on mismatched types would add a shuffle.
    return struct(isnull("doc_id"), "doc_id", digest).cast(
        "struct<unnamed: boolean, doc_id: long, digest: long>"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_column)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside lambdas, Spark would evaluate it per reference."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative integers.

    Each pass doubles the stride, so the scan takes O(n log n). Appending one element at a time would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)

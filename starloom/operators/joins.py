"""Many-to-one joins that tolerate skewed keys.

None of them forces a broadcast. Spark broadcasts a side if it is small enough; otherwise it
shuffles both sides and splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, isnotnull, lit, pmod, xxhash64

from starloom.functions.text import quoted

HOT_KEY_ROWS = 500_000
_NUM_HASH_BUCKETS = 1024


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Estimate whether any non-null key has over ``HOT_KEY_ROWS`` rows. Only counts per hash bucket are shuffled."""
    counts = (
        rows.filter(isnotnull(quoted(key)))
        .groupBy(pmod(xxhash64(quoted(key)), lit(_NUM_HASH_BUCKETS)))
        .count()
    )
    return bool(
        counts.agg(
            F.max("count") - F.sum("count") / _NUM_HASH_BUCKETS > HOT_KEY_ROWS
        ).first()[0]
    )


def allow_skew_split(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning by ``keys`` hidden from the optimizer.

    Adaptive query execution (AQE) splits a skewed join partition only if the join doesn't share its shuffles
    with an upstream or downstream aggregation, so call this between a join and an aggregation on the same keys.
    It wraps each key in a no-op expression that the optimizer doesn't remove.
    """
    return rows.withColumns(
        {key: expr(f"greatest({quoted(key)}, {quoted(key)})") for key in keys}
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key. Null keys never match."""
    keys = [on] if isinstance(on, str) else list(on)
    return allow_skew_split(rows.join(allow_skew_split(table, keys), keys, how), keys)


def add_membership_flag(
    rows: DataFrame, column: str, values: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the value of ``column`` is in the single-column ``values``."""
    lookup = values.toDF(column).distinct().withColumn(flag_column, lit(True))
    return lookup_join(rows, lookup, column).withColumn(
        flag_column, isnotnull(flag_column)
    )


def find_orphan_keys(
    rows: DataFrame, columns: Sequence[str], parent: DataFrame
) -> DataFrame:
    """Return the distinct non-null values of ``columns`` that are missing from the single-column ``parent``.

    The result is usually small, so wide rows can be checked against it without being shuffled.
    """
    foreign_keys = (
        rows.select(explode(array(*columns)).alias("value")).dropna().distinct()
    )
    return foreign_keys.join(parent.toDF("value").distinct(), "value", "left_anti")


def aggregate_min_per_key(table: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Deduplicate a table for use as a lookup by taking the minimum non-null value of each column per key."""
    return table.groupBy(key).agg(
        *(F.min(column).alias(column) for column in value_columns)
    )

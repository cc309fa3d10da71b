"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    posexplode_outer,
    struct,
)

from starloom.functions.text import quoted


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the latest row by ``order`` (nulls rank lowest) for each value of ``keys``, plus any ``extra_aggs``.

    Uses an aggregation rather than a ranking window: partial aggregation shuffles only one row per key
    from each task, so hot keys don't cause skew.
    """
    latest_row = max_by(struct("*"), struct(*map(quoted, order))).alias("_winner")
    aggregates = [agg.alias(name) for name, agg in extra_aggs.items()]
    group_cols = [quoted(key) if isinstance(key, str) else key for key in keys]
    return (
        rows.groupBy(*group_cols)
        .agg(latest_row, *aggregates)
        .select("_winner.*", *extra_aggs)
    )


def null_key_discriminator(key_col: str, record_id_col: str) -> Column:
    """Return a grouping expression to use alongside ``key_col`` so each null-key record forms its own group."""
    return expr(f"CASE WHEN {quoted(key_col)} IS NULL THEN {quoted(record_id_col)} END")


def get_latest_records(
    rows: DataFrame,
    key_col: str,
    time_col: str,
    record_id_col: str,
    period: Column | None = None,
) -> DataFrame:
    """Deduplicate a feed for loading, keeping the latest record per key and one copy of each null-key record.

    Args:
        record_id_col: the column that breaks ties in ``time_col``; rows with the same value are duplicates.
        period: if given, keep one record per key for each value of this expression, such as per day.
    """
    group_cols = [key_col, null_key_discriminator(key_col, record_id_col)]
    return get_latest_per_key(
        rows,
        group_cols if period is None else [*group_cols, period],
        [time_col, record_id_col],
    )


def get_latest_keyed_records(
    rows: DataFrame,
    key_col: str,
    time_cols: Sequence[str],
    record_id_col: str,
    label_col: str,
) -> DataFrame:
    """Return the latest record per non-null key for each of ``time_cols``, as in ``get_latest_records``.

    ``label_col`` holds the lowercase name of the time column used. The input is shuffled once. Spark knows
    the result is partitioned by the key, which avoids another shuffle downstream.
    """
    non_key_struct = struct(
        *(quoted(name) for name in rows.columns if name.lower() != key_col.lower())
    )
    latest_rows = [
        max_by(non_key_struct, struct(quoted(time_col), quoted(record_id_col)))
        for time_col in time_cols
    ]
    per_key = (
        rows.filter(isnotnull(quoted(key_col)))
        .groupBy(quoted(key_col))
        .agg(array(*latest_rows).alias("_winners"))
    )
    exploded = per_key.select(
        quoted(key_col), posexplode_outer("_winners").alias("_place", "_winner")
    )
    time_label = lit([time_col.lower() for time_col in time_cols])[col("_place")].alias(
        label_col
    )
    return exploded.select(quoted(key_col), "_winner.*", time_label).select(
        *map(quoted, rows.columns), label_col
    )

"""Find keys that a source delivers more than once, and what merging them all would do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull

from starloom.functions.text import quoted
from starloom.operators.scd import DELIVERY, ControlColumns


class MergeConflictError(ValueError):
    """Raised when multiple source rows would update the same target row."""


def raise_on_conflicts(report: DataFrame) -> None:
    """Raise ``MergeConflictError`` if a ``find_duplicate_keys`` report contains a conflict."""
    if conflicts := report.filter("effect = 'conflict'").count():
        raise MergeConflictError(
            f"{conflicts} keys have several source rows that would change one stored row"
        )


def find_duplicate_keys(
    source: DataFrame, target: DataFrame, control: ControlColumns
) -> DataFrame:
    """Return one row for each non-null key that occurs more than once in the source.

    ``effect`` is ``double_insert`` if the target has no open row for the key, ``conflict`` if two
    source rows would both update the same open row, and otherwise ``harmless``.

    Both sides are counted by key and hash instead of being joined. The number of source rows that would
    update an open row is the number with a non-null hash, minus the number matching that row's hash.
    """
    key = quoted(control.key)
    change_hash = quoted(control.hash)
    source_counts = source.groupBy(key, change_hash, DELIVERY).count()
    open_rows = target.filter(isnull(quoted(control.valid_to)))
    hash_counts = (
        source_counts.selectExpr(
            key, change_hash, "count AS copies", "1 AS deliveries", "0 AS stored"
        )
        .union(open_rows.selectExpr(key, change_hash, "0", "0", "1"))
        .filter(isnotnull(key))
        .groupBy(key, change_hash)
        .agg(*(F.sum(name).alias(name) for name in ("copies", "deliveries", "stored")))
    )
    key_counts = hash_counts.groupBy(key).agg(
        F.sum("copies").alias("feed_rows"),
        F.sum("deliveries").alias("distinct_rows"),
        expr(f"count({change_hash}) FILTER (WHERE copies > 0) AS hashes"),
        F.sum("stored").alias("open_rows"),
        expr(f"sum(copies) FILTER (WHERE {change_hash} IS NOT NULL) AS _hashed"),
        expr(
            f"min(copies) FILTER (WHERE {change_hash} IS NOT NULL AND stored > 0) AS _agreeing"
        ),
    )
    effect_sql = """CASE WHEN open_rows = 0 THEN 'double_insert'
                     WHEN _hashed - _agreeing >= 2 THEN 'conflict'
                     ELSE 'harmless' END"""
    return (
        key_counts.filter("feed_rows > 1")
        .withColumn("effect", expr(effect_sql))
        .drop("_hashed", "_agreeing")
    )

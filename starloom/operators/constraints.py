"""Validate primary key, not-null and foreign key constraints, which Parquet tables don't enforce.

Each check returns its violations with the columns ``table_name``, ``rule``, ``row_id`` and ``bad_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from starloom.operators.joins import add_membership_flag


@dataclass(frozen=True)
class ForeignKey:
    """A constraint requiring ``column`` to be null or match a value in the single-column ``parent`` DataFrame."""

    column: str
    parent: DataFrame


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a column that explodes to one row for each label whose condition is true."""
    return explode(
        array_compact(
            array(*(when(condition, label) for label, condition in conditions.items()))
        )
    )


def find_row_violations(
    df: DataFrame, table_name: str, id_col: str, **rules: Column | ForeignKey
) -> DataFrame:
    """Check all rules in one pass. Each rule is a ``ForeignKey`` or a condition that is true for invalid rows."""
    violation_conditions = {}
    for name, rule in rules.items():
        if isinstance(rule, ForeignKey):
            df = add_membership_flag(df, rule.column, rule.parent, f"_{name}")
            violation_conditions[name] = expr(
                f"{rule.column} IS NOT NULL AND NOT _{name}"
            )
        else:
            violation_conditions[name] = rule
    return _report(
        df,
        table_name,
        explode_matching_labels(violation_conditions),
        id_col,
        lit(1).cast("long"),
    )


def find_primary_key_violations(
    df: DataFrame, table_name: str, key_col: str
) -> DataFrame:
    """Check that ``key_col`` is a primary key, reporting nulls as ``null_id`` and duplicates as ``repeated_id``."""
    violations = df.groupBy(key_col).count().filter(f"count > 1 OR {key_col} IS NULL")
    return _report(
        violations,
        table_name,
        expr(f"nvl2({key_col}, 'repeated_id', 'null_id')"),
        key_col,
        col("count"),
    )


def _report(
    df: DataFrame, table_name: str, rule: Column, id_col: str, bad_row_count: Column
) -> DataFrame:
    return df.select(lit(table_name), rule, id_col, bad_row_count).toDF(
        "table_name", "rule", "row_id", "bad_rows"
    )

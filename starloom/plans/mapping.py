"""Map source data to the target schema."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from starloom.functions.digests import digest
from starloom.functions.text import quoted
from starloom.operators.merge import has_column
from starloom.operators.scd import DELETED, DELIVERY
from starloom.plans.specs import (
    SELF_PLACEHOLDER,
    Field,
    SourceColumn,
    SourceSpec,
    SpecError,
    TargetSpec,
)

# Delivery ID column added to each row at ingestion. A redelivered row keeps the same value.
DELIVERY_COLUMN = "feed_id"


def map_source(
    df: DataFrame, source: SourceSpec, target: TargetSpec, schema: StructType
) -> DataFrame:
    """Map source rows to the loaded fields of ``target``, using the names and types in ``schema``.

    The source's field map first produces the data fields. The target's field list is then evaluated against
    only those to produce the data and meta fields. Both stages are projections, so no shuffle is needed.

    Each row also gets a ``DELIVERY`` column. If the source has no delivery IDs, a row digest is used
    instead, so identical rows count as duplicates and ties are broken deterministically.
    """
    control = target.control
    declared_columns = _resolve_declared_columns(target, schema)
    derived_names = (
        {control.key.lower(), control.hash.lower()} if target.derives_digests else set()
    )
    fields = [
        field
        for field in target.loaded_fields
        if field.name.lower() not in derived_names
    ]
    data_fields = [field for field in fields if field in target.data_fields]
    source_exprs = {
        field.name: _build_field_expression(source.field_map.get(field.name), field)
        for field in data_fields
    }
    target_exprs = {
        field.name: _build_field_expression(field, field) for field in fields
    }
    has_delivery_id = has_column(df, DELIVERY_COLUMN)
    if has_delivery_id:
        source_exprs[DELIVERY], target_exprs[DELIVERY] = F.expr(
            DELIVERY_COLUMN
        ), F.expr(DELIVERY)

    df = _conform_to_schema(
        _project(_project(df, source_exprs), target_exprs), declared_columns
    )
    if target.derives_digests:
        df = with_digests(df, target, control.key, control.hash)
    return df if has_delivery_id else df.withColumn(DELIVERY, digest(df.columns))


def aggregate_source(
    df: DataFrame, source: SourceSpec, target: TargetSpec
) -> DataFrame:
    """Compute the rows of an aggregate ``target``, using the two stages of ``map_source`` but grouping in the second."""
    fields = target.loaded_fields
    group_keys = {name.lower() for name in target.group_by}
    if unknown := sorted(group_keys - {field.name.lower() for field in fields}):
        raise SpecError(
            f"{target.name} is grouped by {', '.join(unknown)}, which it doesn't load"
        )
    data_fields = [field for field in fields if field in target.data_fields]
    source_exprs = {
        field.name: _build_field_expression(source.field_map.get(field.name), field)
        for field in data_fields
    }
    group_fields = [field for field in fields if field.name.lower() in group_keys]
    agg_fields = [field for field in fields if field not in group_fields]
    if not agg_fields:
        raise SpecError(f"{target.name} has no aggregate field")
    grouped = _project(df, source_exprs).groupBy(
        *(_build_field_expression(field, field) for field in group_fields)
    )
    return grouped.agg(
        *(_build_field_expression(field, field) for field in agg_fields)
    ).toDF(*(field.name for field in group_fields + agg_fields))


def with_digests(
    df: DataFrame, target: TargetSpec, key_column: str, hash_column: str
) -> DataFrame:
    """Add business key and change hash columns by hashing the fields that ``target`` flags for each."""
    key_fields = [field.name for field in target.loaded_fields if field.for_key]
    hash_fields = [field.name for field in target.loaded_fields if field.for_hash]
    if not key_fields or not hash_fields:
        raise SpecError(
            f"{target.name} flags no field for its key or none for its hash"
        )
    return df.withColumns(
        {key_column: digest(key_fields), hash_column: digest(hash_fields)}
    )


def _resolve_declared_columns(
    target: TargetSpec, schema: StructType
) -> dict[str, StructField]:
    """Map lowercase field names to column definitions. Raise ``SpecError`` if the field list is invalid for the table."""
    declared_columns = {column.name.lower(): column for column in schema}
    if target.control.deleted:
        declared_columns[target.control.deleted.lower()] = StructField(
            DELETED, BooleanType()
        )
    name_counts = Counter(field.name.lower() for field in target.loaded_fields)
    if not name_counts:
        raise SpecError(f"{target.name} lists no field to load")
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise SpecError(f"{target.name} lists {', '.join(duplicates)} more than once")
    if unknown := sorted(name_counts.keys() - declared_columns.keys()):
        raise SpecError(f"{target.name} has no column {', '.join(unknown)}")
    return declared_columns


def _build_field_expression(rule: Field | SourceColumn | None, field: Field) -> Column:
    """Return the expression for ``rule``, falling back to the field's own column if the rule is missing or empty."""
    sql = rule.expression.replace(SELF_PLACEHOLDER, rule.name) if rule else ""
    return F.expr(sql or quoted(field.name))


def _project(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Select the expressions and name them afterwards, to prevent lateral column alias references."""
    return df.select(*exprs.values()).toDF(*exprs)


def _conform_to_schema(
    df: DataFrame, declared_columns: dict[str, StructField]
) -> DataFrame:
    exprs = {}
    for column in df.schema:
        expected = declared_columns.get(column.name.lower(), column)
        expr = F.expr(quoted(column.name))
        exprs[expected.name] = (
            expr
            if expected.dataType == column.dataType
            else expr.cast(expected.dataType)
        )
    return _project(df, exprs)

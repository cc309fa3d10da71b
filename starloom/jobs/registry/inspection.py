"""Inspect and validate registered specs, and trace table lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    expr,
    isnull,
    lit,
    map_values,
    nullif,
    replace,
    size,
    struct,
    transform,
    when,
)

from starloom.functions.documents import (
    get_boolean,
    get_array,
    get_object,
    parse,
    parses_json,
    get_string,
)
from starloom.functions.text import ascii_lower
from starloom.operators.constraints import explode_matching_labels
from starloom.operators.graphs import shortest_paths
from starloom.operators.joins import add_membership_flag, lookup_join
from starloom.operators.scd import SCD_STEPS, ControlColumns
from starloom.plans.schedule import assign_load_order, get_registered_loads
from starloom.plans.specs import (
    CONTROL_ATTRIBUTES,
    EXPRESSION_ATTRIBUTE,
    FLAG_ATTRIBUTES,
    GENERATED_KEYWORDS,
    NAME_ATTRIBUTE,
    SELF_PLACEHOLDER,
)
from starloom.sources.mart import Mart

_NAME = f"$.{NAME_ATTRIBUTE}"
_EXPRESSION = f"$.{EXPRESSION_ATTRIBUTE}"
_CONTROL_ROLES = {
    "key_field": "key",
    "hash_field": "hash",
    "time_field": "time",
    "from_field": "valid_from",
    "to_field": "valid_to",
}


@parses_json
def resolve_field_plan(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Resolve the source-to-target mapping expressions for each source and loaded field.

    ``source_expr`` reads a data field from the source, and ``target_expr`` computes the target value from the
    mapped fields. Use this to trace column lineage without reading the JSON specs.
    """
    targets, sources = _read_registry(spark, data_dir, mart_dir)
    loads = _with_field_maps(
        sources, _with_loaded_fields(targets).select("target_id", "fields")
    )
    fields = loads.selectExpr("*", "inline_outer(fields)").filter(
        "field_no IS NOT NULL"
    )
    entry = expr("entries[name]")
    source_expr = _substitute_column(
        get_string(entry, _EXPRESSION), get_string(entry, _NAME)
    )
    return fields.select(
        "source_id",
        "field_no",
        "target_id",
        col("name").alias("field_name"),
        "is_meta",
        when(~col("is_meta"), source_expr).alias("source_expr"),
        _substitute_column("expression", "name").alias("target_expr"),
    )


@parses_json
def target_field_lists(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Flatten each registered target's JSON specs into one summary row.

    Returns the control column names, using defaults where unspecified, and the loaded, key and hash
    fields in spec order.
    """
    targets, _ = _read_registry(spark, data_dir, mart_dir)
    control_columns = [
        _control_column(role).alias(name) for name, role in _CONTROL_ROLES.items()
    ]
    return (
        _with_loaded_fields(targets)
        .withColumn("control", parse("ctrl_field"))
        .select("target_id", *control_columns, "fields")
        .selectExpr(
            "* EXCEPT (fields)",
            "size(fields) AS field_count",
            "array_join(fields.name, ',') AS loaded_fields",
            "array_join(filter(fields, field -> field.for_key).name, ',') AS key_fields",
            "array_join(filter(fields, field -> field.for_hash).name, ',') AS hash_fields",
        )
    )


@parses_json
def validate_registry(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find registry entries whose loads would fail, never run, or silently ignore part of their field map.

    Returns one row per entry and ``problem``. ``lost_rename`` flags a field map entry with no expression.
    Such entries are ignored, so even a plain rename needs the expression ``?``.
    """
    targets, sources = _read_registry(spark, data_dir, mart_dir)
    field_names = array_compact(
        transform(
            _parse_spec_array("data_field"),
            lambda field_spec: get_string(field_spec, _NAME),
        )
    )
    targets = targets.withColumn("names", field_names)

    duplicate_names = (
        targets.groupBy("target_data").count().filter("count > 1").select("target_data")
    )
    flagged_targets = add_membership_flag(
        targets, "target_data", duplicate_names, "has_namesake"
    )
    flagged_targets = add_membership_flag(
        flagged_targets, "target_id", sources.select("target_id"), "has_source"
    )
    archiving_scd_types = [
        scd_type for scd_type, steps in SCD_STEPS.items() if "archive" in steps
    ]
    target_checks = {
        "repeated_name": col("has_namesake"),
        "bad_scd_type": isnull("scd_type") | ~col("scd_type").isin(*SCD_STEPS),
        "no_source": ~col("has_source"),
        "no_history_table": col("scd_type").isin(archiving_scd_types)
        & isnull("history_data"),
        "no_fields": size("names") == 0,
        "repeated_field": size(array_distinct(transform("names", ascii_lower)))
        < size("names"),
    }

    source_mappings = _with_field_maps(sources, targets.select("target_id", "names"))
    source_checks = {
        "unknown_target": isnull("names"),
        "lost_rename": exists(map_values("entries"), _lacks_expression),
        "unknown_field": expr("array_size(array_except(map_keys(entries), names)) > 0"),
    }
    return (
        flagged_targets.select(
            lit("ctrl_target"), "target_id", explode_matching_labels(target_checks)
        )
        .union(
            source_mappings.select(
                lit("ctrl_source"), "source_id", explode_matching_labels(source_checks)
            )
        )
        .toDF("table_name", "entry_id", "problem")
    )


def compare_priority_orders(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """List the loads whose order would change if priorities were sorted numerically instead of lexicographically.

    As strings, ``10`` sorts before ``2``, which is rarely intended. Check this before enabling ``numeric_priority``.
    """
    targets, sources = _read_registry(spark, data_dir, mart_dir)
    text_order_df = assign_load_order(
        get_registered_loads(targets, sources), "process_priority"
    )
    numeric_order_df = assign_load_order(
        get_registered_loads(targets, sources, numeric_priority=True)
    )
    joined_df = text_order_df.join(
        numeric_order_df.selectExpr("source_id", "load_order AS numeric_order"),
        "source_id",
    )
    return joined_df.filter("load_order != numeric_order").selectExpr(
        "source_id",
        "target_id",
        "target_type",
        "process_priority",
        "load_order AS text_order",
        "numeric_order",
    )


def load_lineage(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Trace the direct and transitive upstream dependencies of each target.

    Use this for impact analysis when a table is late or broken. Returns each target and ``upstream`` table
    with the minimum ``hops`` between them, whether the upstream is raw (not itself a target), and whether
    the two are part of a dependency cycle.
    """
    targets, sources = _read_registry(spark, data_dir, mart_dir)
    edges = lookup_join(sources, targets, "target_id", "inner").selectExpr(
        "source_data AS src", "target_data AS dst"
    )
    paths = shortest_paths(edges)
    reverse_paths = paths.selectExpr("dst AS src", "src AS dst", "true AS leads_back")
    flagged_paths = add_membership_flag(
        lookup_join(paths, reverse_paths, ["src", "dst"]),
        "src",
        targets.select("target_data"),
        "is_target",
    )
    return flagged_paths.selectExpr(
        "dst AS target_data",
        "src AS upstream",
        "hops",
        "NOT is_target AS is_raw",
        "leads_back IS TRUE AS is_cyclic",
    )


def _read_registry(
    spark: SparkSession, data_dir: str, mart_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    mart = Mart(spark, data_dir, mart_dir)
    return mart.read("ctrl_target"), mart.read("ctrl_source")


def _control_column(role: str) -> Column:
    """Return the column name for ``role`` from the parsed ``control`` object, falling back to the default."""
    return coalesce(
        get_string("control", f"$.{CONTROL_ATTRIBUTES[role]}"),
        lit(getattr(ControlColumns(), role)),
    )


def _lacks_expression(entry: Column) -> Column:
    return coalesce(get_string(entry, _EXPRESSION), lit("")) == ""


def _parse_spec_array(spec_column: str) -> Column:
    return coalesce(get_array(parse(spec_column)), array())


def _with_field_maps(sources: DataFrame, target_specs: DataFrame) -> DataFrame:
    """Join each source to its parsed target spec, and parse its field map into ``entries``.

    Parsed specs are far larger than the registry's file sizes suggest, so the merge hint prevents a broadcast join.
    """
    return lookup_join(sources, target_specs.hint("merge"), "target_id").withColumn(
        "entries", get_object(parse("field_map"))
    )


def _with_loaded_fields(targets: DataFrame) -> DataFrame:
    """Add a ``fields`` array of the loaded data and meta fields, indexed by their position before filtering."""

    def build_field_struct(field_spec: Column, index: Column) -> Column:
        return struct(
            index.alias("field_no"),
            get_string(field_spec, _NAME).alias("name"),
            get_string(field_spec, _EXPRESSION).alias("expression"),
            (index >= size("data")).alias("is_meta"),
            *(
                get_boolean(field_spec, f"$.{FLAG_ATTRIBUTES[flag]}").alias(flag)
                for flag in ("for_key", "for_hash")
            ),
        )

    def is_loaded(field: Column) -> Column:
        return field["name"].isNotNull() & ~ascii_lower(field["expression"]).isin(
            *map(str.lower, GENERATED_KEYWORDS)
        )

    parsed_targets = targets.withColumns(
        {
            "data": _parse_spec_array("data_field"),
            "meta": _parse_spec_array("meta_field"),
        }
    )
    return parsed_targets.withColumn(
        "fields",
        F.filter(transform(concat("data", "meta"), build_field_struct), is_loaded),
    )


def _substitute_column(expression: Column | str, column: Column | str) -> Column:
    """Replace the expression's placeholder with ``column``, using the field name if the result is null or empty."""
    return coalesce(
        nullif(replace(expression, lit(SELF_PLACEHOLDER), column), lit("")), "name"
    )

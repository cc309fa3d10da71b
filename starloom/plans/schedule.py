"""Determine the execution order of registered loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from starloom.operators.joins import lookup_join
from starloom.operators.ordering import OrderedGroups, sum_before
from starloom.operators.scd import SCD_STEPS

LOAD_ORDER = ("_unranked", "_priority", "target_id", "source_id")


def get_registered_loads(
    targets_df: DataFrame, sources_df: DataFrame, numeric_priority: bool = False
) -> DataFrame:
    """Join sources to their targets, keeping only supported SCD types, and add the ``LOAD_ORDER`` columns.

    Priorities are strings, so ``10`` runs before ``2`` unless ``numeric_priority`` is set. Loads
    without a valid priority run last.
    """
    priority = (
        "try_cast(process_priority AS DOUBLE)"
        if numeric_priority
        else "process_priority"
    )
    loads_df = lookup_join(
        sources_df,
        targets_df.filter(col("scd_type").isin(*SCD_STEPS)),
        "target_id",
        "inner",
    )
    return loads_df.selectExpr(
        "*", f"{priority} IS NULL AS _unranked", f"{priority} AS _priority"
    )


def assign_load_order(loads_df: DataFrame, *columns: str) -> DataFrame:
    """Return the IDs, ``columns`` and per-group ``load_order`` of the loads from ``get_registered_loads``."""
    projected_df = loads_df.selectExpr(*LOAD_ORDER, "target_type", *columns)
    ranked_df = (
        OrderedGroups.of(projected_df, ["target_type"], LOAD_ORDER)
        .scan(_earlier=sum_before(lit(1)))
        .rows
    )
    return ranked_df.selectExpr(
        "* EXCEPT (_unranked, _priority, _earlier)", "_earlier + 1 AS load_order"
    )


def expand_load_steps(loads_df: DataFrame) -> DataFrame:
    """Explode the loads from ``get_registered_loads`` into one row per step, with its order, input and output."""
    read_from = "coalesce(nullif(transformation, ''), source_data) AS read_from"
    ranked_df = assign_load_order(
        loads_df, "scd_type", "target_data", "history_data", read_from
    )
    steps = coalesce(
        *(
            when(col("scd_type") == scd_type, lit(list(names)))
            for scd_type, names in SCD_STEPS.items()
        )
    )
    return ranked_df.select(
        "*", posexplode(steps).alias("_position", "step")
    ).selectExpr(
        "source_id",
        "_position + 1 AS step_no",
        "target_id",
        "target_type",
        "load_order",
        "step",
        "read_from",
        "if(step = 'archive', history_data, target_data) AS write_to",
    )

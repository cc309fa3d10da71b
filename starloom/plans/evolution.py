"""Schema evolution for targets that already contain data."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql.functions import col, isnull
from pyspark.sql.types import DataType

from starloom.functions.text import quoted
from starloom.operators.dedup import get_latest_records
from starloom.operators.joins import lookup_join
from starloom.operators.scd import DELIVERY
from starloom.plans.load import Load
from starloom.plans.registry import register
from starloom.plans.runlog import open_run
from starloom.plans.specs import Field, SourceSpec, TargetSpec
from starloom.plans.writes import update_rows
from starloom.sources.mart import Mart


def add_field(
    mart: Mart,
    target: TargetSpec,
    source: SourceSpec,
    name: str,
    data_type: DataType,
    run_time: datetime | None = None,
) -> None:
    """Add a data field to a target and its archive, register it, run a load, and backfill it.

    The source hash doesn't cover a new field, so the load alone would leave it null in all otherwise unchanged
    rows. Open rows are therefore backfilled from their key's latest delivery, without being archived.
    """
    evolved_target = replace(target, data_fields=(*target.data_fields, Field(name)))
    with open_run(mart, f"add {name} to {target.name}", run_time) as run:
        load = Load(mart, evolved_target, source, run)
        for table in load.tables():
            table.add_columns(**{name: data_type})
        register(mart, (evolved_target, source))
        load.apply_and_log()
        _backfill_field(load, name)


def _backfill_field(load: Load, name: str) -> None:
    table = load.mart.table(load.target.name)
    control = load.target.control
    latest = get_latest_records(load.source_rows(), control.key, control.time, DELIVERY)
    source_values = latest.select(
        quoted(control.key), col(quoted(name)).alias("_delivered")
    )
    matched = lookup_join(
        table.read().filter(isnull(quoted(control.valid_to))),
        source_values,
        control.key,
        "inner",
    )
    stale_rows = matched.filter(f"NOT {quoted(name)} <=> _delivered")
    update_rows(table, stale_rows.withColumn(name, col("_delivered")), [name])

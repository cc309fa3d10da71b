"""Apply registration requests to the registry tables ``ctrl_target`` and ``ctrl_source``.

The registry is shared by many marts and grows with them, so it is processed like any other table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, when

from starloom.execution import run_concurrently, create_local_dataframe
from starloom.functions.documents import is_malformed_json, repeated_names_allowed
from starloom.operators.dedup import get_latest_per_key
from starloom.operators.joins import aggregate_min_per_key, lookup_join
from starloom.plans.runlog import Run
from starloom.plans.specs import SourceSpec, TargetSpec
from starloom.plans.writes import upsert_into
from starloom.sources.layouts import ID, LAYOUTS
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory


def register(mart: Mart, *loads: tuple[TargetSpec, SourceSpec]) -> None:
    """Upsert targets and sources declared in code into the registry."""
    requests = [
        request
        for target, source in loads
        for request in (target.to_request(), source.to_request(target))
    ]
    records = [
        {**request, "request_id": request_id}
        for request_id, request in enumerate(requests, start=1)
    ]
    requests_df = create_local_dataframe(
        mart.spark, records, LAYOUTS["ctrl_request"].schema
    ).coalesce(1)
    _upsert(
        mart,
        "ctrl_target",
        requests_df.filter("request_kind = 'TARGET'"),
        ["target_data"],
    )
    _upsert(
        mart,
        "ctrl_source",
        _read_source_requests(mart, requests_df),
        ["source_data", "target_id"],
    )


def apply_target_requests(mart: Mart, requests_df: DataFrame) -> DataFrame:
    """Upsert valid ``TARGET`` requests by table name and write invalid ones to ``rejected_target_requests``."""
    reason = when(isnull("target_data"), "no_target_name")
    for json_col in ("ctrl_field", "data_field", "meta_field"):
        reason = reason.when(is_malformed_json(json_col), f"{json_col}_not_json")
    return _apply_requests(
        mart,
        "target",
        requests_df.filter("request_kind = 'TARGET'"),
        reason,
        ["target_data"],
    )


def apply_source_requests(
    mart: Mart, requests_df: DataFrame, per_target: bool = False
) -> DataFrame:
    """Upsert valid ``SOURCE`` requests by source name and write invalid ones to ``rejected_source_requests``.

    A request for an existing source reassigns it to the requested target. With ``per_target``, the
    target is part of the upsert key, so one source can feed multiple targets.
    """
    reason = (
        when(isnull("source_data"), "no_source_name")
        .when(is_malformed_json("field_map"), "field_map_not_json")
        .when(isnull("target_id"), "unknown_target")
    )
    keys = ["source_data", "target_id"] if per_target else ["source_data"]
    return _apply_requests(
        mart, "source", _read_source_requests(mart, requests_df), reason, keys
    )


def _read_source_requests(mart: Mart, requests_df: DataFrame) -> DataFrame:
    """Return the ``SOURCE`` requests, each joined to the lowest ``target_id`` registered for its target name."""
    target_ids_df = aggregate_min_per_key(
        mart.table_or_new("ctrl_target").read(), "target_data", "target_id"
    )
    return lookup_join(
        requests_df.filter("request_kind = 'SOURCE'"), target_ids_df, "target_data"
    )


def _apply_requests(
    mart: Mart, kind: str, requests_df: DataFrame, reason: Column, keys: Sequence[str]
) -> DataFrame:
    """Quarantine requests with a non-null rejection ``reason``, upsert the rest, and return the registry."""
    with ScratchDirectory(mart.spark) as scratch:
        with repeated_names_allowed(mart.spark):
            validation_df = scratch.store(requests_df.withColumn("reason", reason))
        run_concurrently(
            mart.spark,
            lambda: mart.save(
                f"rejected_{kind}_requests", validation_df.filter("reason IS NOT NULL")
            ),
            lambda: _upsert(
                mart, f"ctrl_{kind}", validation_df.filter("reason IS NULL"), keys
            ),
        )
    return mart.read(f"ctrl_{kind}")


def _upsert(
    mart: Mart, table_name: str, requests_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert the latest request per key. Each entry records the ``request_id`` that last wrote it."""
    registry = mart.table_or_new(table_name)
    registry.add_columns(request_id=ID)
    columns = [
        column
        for column in registry.layout.schema.names
        if column != registry.layout.identity
    ]
    upsert_into(
        registry,
        get_latest_per_key(requests_df.select(*columns), keys, ["request_id"]),
        keys,
        Run(),
    )

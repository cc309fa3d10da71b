"""Apply pending registration requests from ``ctrl_request``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.registry import apply_source_requests, apply_target_requests
from starloom.sources.mart import Mart


def register_targets(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert each table's latest valid target request into the registry, and return the registry.

    Requests with a missing name or an invalid JSON spec are rejected, and the reason is recorded.
    """
    mart = Mart(spark, data_dir, mart_dir)
    return apply_target_requests(mart, mart.read("ctrl_request"))


def register_sources(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert each source's latest valid request into the registry, and return the registry.

    Requests with a missing name, an invalid JSON field map or an unknown target are rejected.
    """
    mart = Mart(spark, data_dir, mart_dir)
    return apply_source_requests(mart, mart.read("ctrl_request"))

"""Reconcile source feeds with their target tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, isnotnull, max_by, struct, when

from starloom.jobs.model import (
    CONTACT,
    CONTACT_FEED,
    CONTROL_FIELDS,
    PERSON,
    PERSON_FEED,
)
from starloom.plans.load import Load
from starloom.plans.runlog import Run
from starloom.sources.mart import Mart

RECONCILED_COLUMNS = (
    "full_name",
    "first_name",
    "last_name",
    "title",
    "photo_url",
    "score",
    "platform_id",
    "organization_id",
)


def preview_contact_actions(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Count the contact fact rows that each of the six SCD types would insert, overwrite, close and archive.

    This is a dry run, so use it to assess the impact of changing the SCD type.
    """
    control_only_spec = replace(CONTACT, data_fields=CONTROL_FIELDS, meta_fields=())
    return Load(
        Mart(spark, data_dir, mart_dir), control_only_spec, CONTACT_FEED, Run()
    ).preview()


def reconcile_person_feed(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compare each person's latest source record with their current dimension row, column by column.

    Returns each key's ``status``, with the mismatched columns in ``differing``. The next load would resolve
    ``not_loaded`` and ``pending``, and would overwrite ``stale_source`` rows with older data. Loads never
    detect ``unhashed`` or ``hidden_drift`` (values differ although the hashes match).
    """
    aligned_df = _align_source_and_target(
        Mart(spark, data_dir, mart_dir),
        PERSON_FEED.name,
        PERSON.name,
        "load_time",
        *RECONCILED_COLUMNS,
    )
    mismatch_exprs = [
        expr(f"if(source.{name} <=> stored.{name}, NULL, '{name}')")
        for name in RECONCILED_COLUMNS
    ]
    mismatched_columns = when(
        isnotnull("source") & isnotnull("stored"), concat_ws(",", *mismatch_exprs)
    )
    status_expr = """CASE WHEN stored IS NULL THEN 'not_loaded'
                     WHEN source IS NULL THEN 'not_in_source'
                     WHEN source.data_hash IS NULL OR stored.data_hash IS NULL THEN 'unhashed'
                     WHEN source.data_hash != stored.data_hash
                         THEN if(source.load_time < stored.load_time, 'stale_source', 'pending')
                     WHEN differing != '' THEN 'hidden_drift'
                     ELSE 'in_sync' END AS status"""
    diff_df = aligned_df.withColumn("differing", mismatched_columns)
    return diff_df.selectExpr(
        "data_key",
        "source.id AS feed_id",
        "stored.id AS person_id",
        status_expr,
        "differing",
    )


def derive_contact_digest(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Derive inserts, updates and deletes by treating the contact feed as a full snapshot.

    A regular load does not detect keys removed from the source. Keys that need no action are omitted.
    """
    operation_expr = """CASE WHEN stored IS NULL THEN 'INSERT'
                     WHEN source IS NULL THEN 'DELETE'
                     WHEN source.data_hash != stored.data_hash THEN 'UPDATE' END AS digest"""
    changes = _align_source_and_target(
        Mart(spark, data_dir, mart_dir), CONTACT_FEED.name, CONTACT.name
    ).selectExpr(
        "data_key",
        operation_expr,
        "source.id AS feed_id",
        "source.data_hash AS new_hash",
        "stored.id AS person_contact_id",
        "stored.data_hash AS old_hash",
    )
    return changes.filter("digest IS NOT NULL")


def _align_source_and_target(
    mart: Mart, feed_name: str, target_name: str, *compare_columns: str
) -> DataFrame:
    """Pair each key's latest feed record (``source``) with its latest open target row (``stored``) in one shuffle."""
    table = mart.table(target_name)
    value_columns = ("data_hash", *compare_columns)
    source_df = mart.read(feed_name).selectExpr(
        "data_key",
        "true AS delivered",
        "load_time AS time",
        "feed_id AS id",
        *value_columns,
    )
    open_rows = table.read().filter("valid_to IS NULL")
    target_df = open_rows.selectExpr(
        "data_key", "false", "NULL", table.layout.identity, *value_columns
    )
    row_struct = struct("id", *value_columns)
    return (
        source_df.union(target_df)
        .filter("data_key IS NOT NULL")
        .groupBy("data_key")
        .agg(
            max_by(row_struct, expr("if(delivered, struct(time, id), NULL)")).alias(
                "source"
            ),
            max_by(row_struct, expr("if(delivered, NULL, id)")).alias("stored"),
        )
    )

"""Streaming jobs for person and member changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.functions.text import normalize_code
from starloom.jobs.history.rebuild import VERSION_COLUMNS
from starloom.jobs.model import (
    CRM_FEED,
    CRM_IS_CHANGE,
    CRM_IS_DELETE,
    PERSON,
    PERSON_FEED,
    RUN_TIME,
)
from starloom.operators.replay import REPLACED_BY
from starloom.operators.scd import DELETED
from starloom.sources.landing import stream_table
from starloom.sources.layouts import ID, STRING, TIMESTAMP, Layout, columns
from starloom.sources.mart import Mart
from starloom.streaming.loads import create_stream_load
from starloom.streaming.mirror import MirrorSink

MEMBERS_LAYOUT = Layout(
    columns(
        data_key=STRING,
        feed_id=ID,
        fingerprint=STRING,
        job_title=STRING,
        changed_at=TIMESTAMP,
    )
)


def stream_person_versions(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    every: str | None = None,
) -> DataFrame:
    """Stream the person feed into the person dimension as SCD type 2. Returns the full dimension.

    The result matches one batch load per two-hour window, with late rows applied in their original window. A
    new version is effective from its window's date. Rows with a null key or timestamp are dropped.
    """
    mart = Mart(spark, data_dir, mart_dir)
    load = create_stream_load(
        mart, replace(PERSON, scd_type=2), PERSON_FEED, None if every else run_time
    )
    load.follow(stream_table(spark, data_dir, PERSON_FEED.name), every)
    return mart.read(PERSON.name).select(*VERSION_COLUMNS)


def stream_person_archive(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    every: str | None = None,
) -> DataFrame:
    """Maintain the person dimension as SCD type 4, window by window. Returns the stream's own history table.

    ``old_person_id`` is null for persons that the stream itself inserted.
    """
    mart = Mart(spark, data_dir, mart_dir)
    target = replace(PERSON, scd_type=4, history_table="hist_person_streamed")
    load = create_stream_load(mart, target, PERSON_FEED, None if every else run_time)
    load.follow(stream_table(spark, data_dir, PERSON_FEED.name), every)
    old_id_expr = (
        f"if(person_id <= {load.baseline_id()}, person_id, NULL) AS old_person_id"
    )
    history = load.history().read()
    return history.selectExpr(
        old_id_expr,
        "data_key",
        "data_hash",
        "title",
        "load_time",
        "valid_from",
        REPLACED_BY,
    )


def stream_crm_digest(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Mirror the CRM's non-deleted members to ``crm_members`` and return them.

    The latest change per member takes precedence regardless of arrival order, so a late-arriving update
    doesn't restore a deleted member.
    """
    changes = stream_table(spark, data_dir, CRM_FEED.name).filter(CRM_IS_CHANGE)
    changes = changes.withColumns(
        {"data_key": normalize_code("member_ref"), DELETED: expr(CRM_IS_DELETE)}
    )
    sink = MirrorSink(
        Mart(spark, data_dir, mart_dir),
        "crm_members",
        MEMBERS_LAYOUT,
        "data_key",
        ["changed_at", "feed_id"],
    )
    sink.follow(changes.select(*MEMBERS_LAYOUT.schema.names, DELETED), every)
    return sink.table().read()

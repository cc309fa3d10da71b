"""Streaming jobs for the contact feed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from starloom.functions.dates import slot_start
from starloom.jobs.model import CONTACT, CONTACT_FEED, PERSON, RUN_TIME
from starloom.operators.joins import lookup_join
from starloom.sources.landing import stream_table
from starloom.sources.layouts import ID, LAYOUTS, TIMESTAMP, Layout, columns
from starloom.sources.mart import Mart
from starloom.streaming.deliveries import PARKED, DeduplicatingRouter, DeliveryCountSink
from starloom.streaming.loads import create_stream_load

ROUTE_TABLES = {
    "ready": "staged_contacts",
    PARKED: "parked_contacts",
    "rejected": "rejected_contacts",
}
RESOLVED_COLUMNS = (
    "route",
    "person_key",
    "person_organization_id",
    "contact_key",
    "contact_organization_id",
    "same_organization",
)


def stream_contact_loads(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    every: str | None = None,
) -> DataFrame:
    """Stream the contact feed into the contact fact table as SCD type 1. Returns the full table.

    The table always matches a single batch load of all data received so far, so a late-arriving row never
    overwrites a newer one.
    """
    mart = Mart(spark, data_dir, mart_dir)
    load = create_stream_load(mart, CONTACT, CONTACT_FEED, None if every else run_time)
    load.follow(stream_table(spark, data_dir, CONTACT_FEED.name), every)
    return mart.read(CONTACT.name)


def stream_feed_volume(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deliveries, redelivered duplicates, null keys and null hashes per two-hour window and platform.

    Counts are stored in ``contact_volume``. Late rows count toward their original window, with no lateness limit.
    """
    timestamped = stream_table(spark, data_dir, CONTACT_FEED.name).filter(
        "load_time IS NOT NULL"
    )
    deliveries = timestamped.select(
        "feed_id",
        "load_time",
        slot_start("load_time").alias("window_start"),
        "platform_id",
        isnull("data_key").alias("null_keys"),
        isnull("data_hash").alias("null_hashes"),
    )
    group_layout = Layout(columns(window_start=TIMESTAMP, platform_id=ID))
    sink = DeliveryCountSink(
        Mart(spark, data_dir, mart_dir),
        "contact_volume",
        group_layout,
        ["null_keys", "null_hashes"],
    )
    sink.follow(deliveries, every)
    return sink.table().read()


def stream_contact_lookup(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Look up both persons of each delivery and route it to the staged, parked or rejected table.

    Rows are parked until both persons exist. They are retried on startup and before each micro-batch.
    """
    mart = Mart(spark, data_dir, mart_dir)
    router = DeduplicatingRouter(
        mart,
        "contact_lookup",
        LAYOUTS[CONTACT_FEED.name],
        partial(_resolve, mart),
        ROUTE_TABLES,
    )
    router.release_parked()
    router.follow(stream_table(spark, data_dir, CONTACT_FEED.name), every)
    return router.read().select("feed_id", *RESOLVED_COLUMNS)


def _resolve(mart: Mart, deliveries: DataFrame) -> DataFrame:
    persons = mart.read(PERSON.name).selectExpr(
        "person_id", "data_key", "organization_id", "true"
    )
    enriched = deliveries
    for role in ("person", "contact"):
        role_lookup = persons.toDF(
            f"{role}_id", f"{role}_key", f"{role}_organization_id", f"{role}_known"
        )
        enriched = lookup_join(enriched, role_lookup, f"{role}_id")
    route = """CASE WHEN person_id IS NULL OR contact_id IS NULL THEN 'rejected'
                    WHEN person_known AND contact_known THEN 'ready'
                    ELSE 'parked' END"""
    same_organization = "person_organization_id = contact_organization_id"
    routed = enriched.withColumns(
        {"route": expr(route), "same_organization": expr(same_organization)}
    )
    return routed.select(*deliveries.columns, *RESOLVED_COLUMNS)

"""Load the contact fact table from the contact feed. Facts use the same merge logic as dimensions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.jobs.model import CONTACT, CONTACT_FEED, DAILY_CONTACTS, RUN_TIME
from starloom.operators.dedup import get_latest_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.scd import ACTION, DELIVERY
from starloom.plans.load import Load, load_once
from starloom.plans.mapping import map_source
from starloom.plans.runlog import Run
from starloom.plans.writes import load_aggregate_fact, upsert_into
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory

NATURAL_KEY = ["person_id", "contact_id", "platform_id"]


def load_contact_type1(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the contact fact table as SCD type 1, keeping no history. Returns the full table.

    Open rows whose hash has changed are overwritten, and keys without an open row are inserted.
    """
    return _load(Mart(spark, data_dir, mart_dir), run_time, scd_type=1)


def load_contact_type2(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the contact fact table as SCD type 2, keeping one row per version. Returns the full table.

    A changed row is closed on the day before the new version was delivered. If that would leave it valid for
    less than two days, it is overwritten instead.
    """
    return _load(Mart(spark, data_dir, mart_dir), run_time, scd_type=2)


def load_contact_type5(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Archive changed, aged contacts before overwriting them, creating the history table on first use.

    Returns the archive, each row beside the hash and time that have taken its place.
    """
    mart = Mart(spark, data_dir, mart_dir)
    facts = _load(mart, run_time, scd_type=5)
    current = facts.selectExpr(
        "person_contact_id", "data_hash AS new_hash", "load_time AS new_load_time"
    )
    return lookup_join(mart.read(CONTACT.history_table), current, "person_contact_id")


def load_contact_increment(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Incrementally load rows past the high-water mark as SCD type 1. Returns the written rows and the new mark.

    The high-water mark starts at the fact table's latest ``load_time`` and is committed together with the data.
    Files processed by an earlier incremental load are skipped.
    """
    load = Load(
        Mart(spark, data_dir, mart_dir),
        replace(CONTACT, incremental=True),
        CONTACT_FEED,
        Run(run_time),
    )
    changes = load.apply_and_log().changes.selectExpr(
        f"{ACTION} AS change_kind",
        f"if({ACTION} = 'update', person_contact_id, NULL) AS old_id",
        f"{DELIVERY} AS feed_id",
        "data_key",
        "data_hash",
        "person_id",
        "contact_id",
        "relationship_score",
        "load_time",
    )
    return changes.withColumn(
        "next_mark", lit(load.high_water_mark()).cast("timestamp_ntz")
    )


def upsert_contacts_unconditional(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert contact facts on their natural key (both person ids and the platform id). Returns the full table.

    Use this for sources with unreliable keys and hashes: every matching open row is overwritten with the latest
    source record, including nulls. Records missing any of the three ids are dropped.
    """
    mart = Mart(spark, data_dir, mart_dir)
    facts = mart.table(CONTACT.name)
    source_rows = map_source(
        mart.read(CONTACT_FEED.name), CONTACT_FEED, CONTACT, facts.layout.schema
    )
    batch = get_latest_per_key(
        source_rows.dropna(subset=NATURAL_KEY), NATURAL_KEY, ["load_time", DELIVERY]
    )
    with ScratchDirectory(spark) as scratch:
        upsert_into(
            facts, scratch.store(batch.drop(DELIVERY)), NATURAL_KEY, Run(run_time)
        )
    return facts.read()


def load_daily_contact_summary(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert contact activity per person and business day into ``fact_daily_contact``, and return it.

    The ``DAILY_CONTACTS`` spec defines the grouping keys and aggregates. Redelivered rows are deduplicated.
    """
    mart = Mart(spark, data_dir, mart_dir)
    source_rows = (
        mart.read(CONTACT_FEED.name)
        .drop("data_key", "data_hash", "platform_id")
        .distinct()
    )
    return load_aggregate_fact(mart, DAILY_CONTACTS, source_rows, Run())


def _load(mart: Mart, run_time: datetime, scd_type: int) -> DataFrame:
    load_once(
        mart, replace(CONTACT, scd_type=scd_type), CONTACT_FEED, run_time=run_time
    )
    return mart.read(CONTACT.name)

"""Load the person dimension from the CRM feed, which uses its own column names and keys."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from starloom.execution import run_concurrently
from starloom.functions.text import normalize_code, normalize_code_sql
from starloom.jobs.model import (
    CONTROL,
    CONTROL_FIELDS,
    CRM_FEED,
    CRM_IS_CHANGE,
    PERSON,
    PERSON_FEED,
    RUN_TIME,
)
from starloom.operators.dedup import get_latest_per_key
from starloom.operators.joins import aggregate_min_per_key, lookup_join
from starloom.plans.load import load_once
from starloom.plans.runlog import Run
from starloom.plans.specs import SELF_PLACEHOLDER, Field, SourceColumn
from starloom.plans.writes import upsert_into
from starloom.sources.layouts import STRING
from starloom.sources.mart import Mart
from starloom.sources.scratch import materialize

PERSON_TITLES = replace(
    PERSON, data_fields=(*CONTROL_FIELDS, Field("title")), meta_fields=()
)


def load_person_two_sources(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load titles as SCD type 1 from the person feed and then the CRM, leaving other columns unchanged.

    Adds a ``last_source`` column to the dimension to record which source last wrote each row.
    """
    mart = Mart(spark, data_dir, mart_dir)
    target = replace(
        PERSON_TITLES, data_fields=(*PERSON_TITLES.data_fields, Field("last_source"))
    )
    mart.table(target.name).add_columns(last_source=STRING)
    # Treat blank keys as valid here, for consistency with the person feed.
    crm_source = replace(
        CRM_FEED,
        field_map={
            **CRM_FEED.field_map,
            "data_key": SourceColumn(
                "member_ref", normalize_code_sql(SELF_PLACEHOLDER)
            ),
        },
    )
    tagged_sources = (
        replace(
            source,
            field_map={
                **source.field_map,
                "last_source": SourceColumn(source.name, f"'{SELF_PLACEHOLDER}'"),
            },
        )
        for source in (PERSON_FEED, crm_source)
    )
    load_once(mart, target, *tagged_sources, run_time=run_time)
    return mart.read(target.name).select(
        "person_id",
        "data_key",
        "data_hash",
        "title",
        "load_time",
        "full_name",
        "valid_from",
        "valid_to",
        "last_source",
    )


def load_person_with_deletes(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply each CRM member's latest insert, update or delete to the person dimension, and return it.

    Deletes are soft: they close the member's open rows on the previous day. Inserts and updates are both applied
    as an SCD type 1 load of the title. Rows missing a key, a timestamp or a recognized action are skipped.
    """
    mart = Mart(spark, data_dir, mart_dir)
    fields = (*PERSON_TITLES.data_fields, Field("is_deleted"))
    target = replace(
        PERSON_TITLES,
        data_fields=fields,
        control=replace(CONTROL, deleted="is_deleted"),
    )
    cdc_source = replace(
        CRM_FEED, query=f"SELECT * FROM crm_feed WHERE {CRM_IS_CHANGE}"
    )
    load_once(mart, target, cdc_source, run_time=run_time)
    persons = mart.read(target.name)
    return persons.select(
        "person_id",
        "data_key",
        "data_hash",
        "title",
        "load_time",
        "valid_from",
        "valid_to",
    )


def upsert_members_with_lookup(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert each member's platform and organization ids, looked up from the names in their latest CRM row.

    Members with a failed reference lookup are written to ``rejected_members``. Returns each member's outcome.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons = mart.table(PERSON.name)
    crm_rows = mart.read("crm_feed").select(
        normalize_code("member_ref").alias("data_key"),
        "feed_id",
        "changed_at",
        "platform_name",
        "employer_name",
    )
    platforms = aggregate_min_per_key(
        mart.read("ref_platform"), "platform_name", "platform_id"
    )
    employers = aggregate_min_per_key(
        mart.read("ref_organization"), "organization_name", "organization_id"
    )
    open_row_counts = (
        persons.read()
        .filter("valid_to IS NULL")
        .groupBy("data_key")
        .agg(count("*").alias("open_rows"))
    )

    members = get_latest_per_key(
        crm_rows.filter("data_key IS NOT NULL"), ["data_key"], ["changed_at", "feed_id"]
    )
    members = lookup_join(members, platforms, "platform_name")
    members = lookup_join(
        members,
        employers.withColumnRenamed("organization_name", "employer_name"),
        "employer_name",
    )
    outcome = """CASE WHEN platform_id IS NULL THEN 'unknown_platform'
                      WHEN organization_id IS NULL THEN 'unknown_employer'
                      WHEN open_rows IS NULL THEN 'insert'
                      ELSE 'update' END"""
    members = materialize(
        lookup_join(members, open_row_counts, "data_key").withColumn(
            "outcome", expr(outcome)
        )
    )

    is_resolved = "outcome IN ('insert', 'update')"
    batch = members.filter(is_resolved).select(
        "data_key", "platform_id", "organization_id"
    )
    run_concurrently(
        spark,
        lambda: mart.save(
            "rejected_members", members.filter(f"NOT {is_resolved}").drop("open_rows")
        ),
        lambda: upsert_into(persons, batch, ["data_key"], Run(run_time)),
    )
    return members.selectExpr(
        "data_key",
        "feed_id",
        "platform_id",
        "organization_id",
        "outcome",
        f"if({is_resolved}, coalesce(open_rows, 1), 0) AS rows_written",
    )

"""Point-in-time reports on the mart. See ``starloom.operators.validity`` for the version selection rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from starloom.functions.dates import is_valid_on
from starloom.jobs.model import CONTACT, FIRST_DAY, LAST_DAY, PERSON
from starloom.operators.validity import (
    get_versions_as_of,
    attach_versions,
    count_daily_versions,
)
from starloom.sources.mart import Mart

FIRST_QUARTER_END = date(2022, 3, 31)
SECOND_QUARTER_END = date(2022, 6, 30)


def persons_as_of(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    as_of_date: date = FIRST_QUARTER_END,
) -> DataFrame:
    """Return a snapshot of the person dimension as of a given date.

    Returns one row per key with a valid version on that date; ``candidates`` counts the versions whose
    validity intervals include it.
    """
    persons = Mart(spark, data_dir, mart_dir).read(PERSON.name)
    output_columns = (
        "data_key",
        "person_id",
        "full_name",
        "title",
        "platform_id",
        "organization_id",
        "valid_from",
        "valid_to",
    )
    return get_versions_as_of(
        persons.select(*output_columns), "data_key", "person_id", as_of_date
    )


def person_changes_between_dates(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    old_date: date = FIRST_QUARTER_END,
    new_date: date = SECOND_QUARTER_END,
) -> DataFrame:
    """List persons who joined, left, changed organization or changed title between two dates.

    Returns one row per changed key, with the first matching ``change_kind`` and the old and new values.
    """
    persons = Mart(spark, data_dir, mart_dir).read(PERSON.name)
    snapshot_columns = ("person_id", "title", "organization_id")
    sort_key = struct("valid_from", "person_id")
    snapshot_filters = {"old": is_valid_on(old_date), "new": is_valid_on(new_date)}
    snapshots = (
        persons.filter(
            isnotnull("data_key") & (snapshot_filters["old"] | snapshot_filters["new"])
        )
        .groupBy("data_key")
        .agg(
            *(
                max_by(struct(*snapshot_columns), when(is_valid, sort_key)).alias(label)
                for label, is_valid in snapshot_filters.items()
            )
        )
    )
    change_kind_expr = """CASE WHEN old IS NULL THEN 'joined'
                   WHEN new IS NULL THEN 'left'
                   WHEN NOT old.organization_id <=> new.organization_id THEN 'moved'
                   WHEN NOT old.title <=> new.title THEN 'retitled' END AS change_kind"""
    value_exprs = [
        f"{label}.{name} AS {label}_{name}"
        for name in snapshot_columns
        for label in snapshot_filters
    ]
    return snapshots.selectExpr("data_key", change_kind_expr, *value_exprs).filter(
        "change_kind IS NOT NULL"
    )


def contacts_point_in_time(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Join each fact row to the person and contact versions that were valid on its business date.

    A fact may reference any version of a person, so a plain equi-join could return titles and employers from
    the wrong period. The dimension columns are null where no version was valid.
    """
    mart = Mart(spark, data_dir, mart_dir)
    version_columns = (
        "data_key",
        "person_id",
        "valid_from",
        "valid_to",
        "title",
        "organization_id",
    )
    versions = mart.read(PERSON.name).select(*version_columns)
    roles = {"person": "person_id", "contact": "contact_id"}
    facts = attach_versions(
        mart.read(CONTACT.name),
        "business_run_date",
        roles,
        versions,
        "data_key",
        "person_id",
    )
    return facts.selectExpr(
        "person_contact_id",
        "business_run_date",
        "person.person_id AS person_version_id",
        "person.title AS person_title",
        "person.organization_id AS person_organization_id",
        "contact.person_id AS contact_version_id",
        "contact.title AS contact_title",
        "contact.organization_id AS contact_organization_id",
    )


def daily_headcount(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Compute the person dimension's daily headcount per platform, from ``start_date`` to ``end_date``.

    Counts valid ``versions``, distinct ``persons`` and distinct ``viewable_persons``.
    """
    persons = (
        Mart(spark, data_dir, mart_dir)
        .read(PERSON.name)
        .dropna(subset=["data_key", "platform_id"])
    )
    count_conditions = {"persons": lit(True), "viewable_persons": col("viewable")}
    return count_daily_versions(
        persons, "data_key", "platform_id", start_date, end_date, count_conditions
    )

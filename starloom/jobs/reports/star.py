"""Current-state star schema reports. Reference tables have no enforced key, so they are deduplicated by id first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, month

from starloom.jobs.model import CONTACT, FIRST_DAY, HAS_SCORE, LAST_DAY, PERSON
from starloom.operators.dedup import get_latest_per_key
from starloom.operators.joins import aggregate_min_per_key, lookup_join
from starloom.sources.mart import Mart


def current_persons(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return each person's latest open row, if it is viewable, with platform and organization names.

    This is the application-facing view of the dimension. ``open_rows`` greater than 1 indicates a key with
    duplicate open rows that need repair.
    """
    mart = Mart(spark, data_dir, mart_dir)
    output_columns = (
        "data_key",
        "person_id",
        "full_name",
        "title",
        "score",
        "valid_from",
    )
    open_rows = mart.read(PERSON.name).filter(
        "valid_to IS NULL AND data_key IS NOT NULL"
    )
    open_rows = open_rows.select(
        *output_columns, "viewable", "platform_id", "organization_id"
    )
    persons = get_latest_per_key(
        open_rows, ["data_key"], ["person_id"], open_rows=count("*")
    ).filter("viewable")
    enriched_df = _with_organization(mart, _with_platform(mart, persons))
    return enriched_df.select(
        *output_columns,
        "platform_name",
        "platform_type",
        "organization_name",
        "open_rows",
    )


def contact_star_report(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Aggregate the calendar year's open, viewable contacts by month, platform type and the person's organization.

    Facts are pre-aggregated per person before the dimension join. This avoids join skew from persons
    with many contacts, and an extra pass to count distinct persons.
    """
    mart = Mart(spark, data_dir, mart_dir)
    facts = mart.read(CONTACT.name).filter("valid_to IS NULL AND viewable_contact")
    facts = _with_platform(
        mart, facts.filter(col("business_run_date").between(FIRST_DAY, LAST_DAY))
    )
    person_totals = facts.groupBy(
        month("business_run_date").alias("month"), "platform_type", "person_id"
    ).agg(
        expr("count(*) AS contacts"),
        expr("count_if(internal_contact) AS internal_contacts"),
        expr(f"sum(relationship_score) FILTER (WHERE {HAS_SCORE}) AS score_sum"),
        expr(f"count_if({HAS_SCORE}) AS scores"),
    )
    joined_df = lookup_join(
        person_totals,
        mart.read(PERSON.name).select("person_id", "organization_id"),
        "person_id",
    )
    group_columns = ("month", "platform_type", "organization_id")
    totals = joined_df.groupBy(*group_columns).agg(
        expr("sum(contacts) AS contacts"),
        expr("sum(internal_contacts) AS internal_contacts"),
        expr("count(person_id) AS persons"),
        expr("try_divide(sum(score_sum), sum(scores)) AS mean_score"),
    )
    enriched_df = _with_organization(mart, totals)
    return enriched_df.select(
        *group_columns,
        "organization_name",
        "contacts",
        "internal_contacts",
        "persons",
        "mean_score",
    )


def _with_platform(mart: Mart, df: DataFrame) -> DataFrame:
    platforms = aggregate_min_per_key(
        mart.read("ref_platform"), "platform_id", "platform_name", "platform_type"
    )
    return lookup_join(df, platforms, "platform_id")


def _with_organization(mart: Mart, df: DataFrame) -> DataFrame:
    organizations = aggregate_min_per_key(
        mart.read("ref_organization"), "organization_id", "organization_name"
    )
    return lookup_join(df, organizations, "organization_id")

"""Data quality checks for mart tables and source feeds."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from starloom.execution import run_concurrently
from starloom.jobs.model import (
    CONTACT,
    CONTACT_FEED,
    FIRST_DAY,
    LAST_DAY,
    PERSON,
    PERSON_ROLES,
    RUN_TIME,
)
from starloom.operators.constraints import (
    ForeignKey,
    find_primary_key_violations,
    find_row_violations,
)
from starloom.operators.duplicates import (
    MergeConflictError,
    raise_on_conflicts,
    find_duplicate_keys,
)
from starloom.operators.joins import add_membership_flag, find_orphan_keys
from starloom.plans.load import Load
from starloom.plans.runlog import FAILED, Run, format_error
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory, materialize

ACCEPTED = "accepted_contacts"
QUARANTINED = "quarantined_contacts"


def check_mart_constraints(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find mart rows that violate a primary-key, not-null or foreign-key constraint.

    The tables do not enforce these constraints, so run this after loading. Returns one row per table,
    ``rule`` and ``row_id``; the result is empty if there are no violations.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons, platforms, organizations = map(
        mart.read, (PERSON.name, "ref_platform", "ref_organization")
    )
    platform_fk = ForeignKey("platform_id", platforms.select("platform_id"))
    violations = [
        find_row_violations(
            persons,
            PERSON.name,
            "person_id",
            null_key=isnull("data_key"),
            unknown_platform=platform_fk,
            unknown_organization=ForeignKey(
                "organization_id", organizations.select("organization_id")
            ),
        ),
        find_row_violations(
            mart.read(CONTACT.name),
            CONTACT.name,
            "person_contact_id",
            null_key=isnull("data_key"),
            null_person=isnull("person_id") | isnull("contact_id"),
            unknown_person=ForeignKey("person_id", persons.select("person_id")),
            unknown_contact=ForeignKey("contact_id", persons.select("person_id")),
            unknown_platform=platform_fk,
            unknown_date=~col("business_run_date").between(FIRST_DAY, LAST_DAY),
        ),
        find_primary_key_violations(platforms, "ref_platform", "platform_id"),
        find_primary_key_violations(
            organizations, "ref_organization", "organization_id"
        ),
    ]
    return reduce(DataFrame.union, violations)


def check_registry_constraints(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find registry and run log rows that violate a primary-key, not-null or foreign-key constraint.

    Returns one row per table, ``rule`` and ``row_id``. To validate the specs themselves, see
    ``validate_registry``.
    """
    mart = Mart(spark, data_dir, mart_dir)
    targets, sources, run_log = map(
        mart.read, ("ctrl_target", "ctrl_source", "ctrl_log")
    )
    violations = [
        find_primary_key_violations(targets, "ctrl_target", "target_id"),
        find_primary_key_violations(sources, "ctrl_source", "source_id"),
        find_primary_key_violations(run_log, "ctrl_log", "event_id"),
        find_row_violations(
            targets, "ctrl_target", "target_id", null_name=isnull("target_data")
        ),
        find_row_violations(
            sources,
            "ctrl_source",
            "source_id",
            null_name=isnull("source_data"),
            null_target=isnull("target_id"),
            unknown_target=ForeignKey("target_id", targets.select("target_id")),
        ),
        find_row_violations(
            run_log, "ctrl_log", "event_id", null_time=isnull("event_time")
        ),
    ]
    return reduce(DataFrame.union, violations)


def validate_contact_feed(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Split the contact feed into ``accepted_contacts`` and ``quarantined_contacts``.

    Each distinct row is written once with all its columns, its occurrence count and the first rule it fails.
    """
    mart = Mart(spark, data_dir, mart_dir)
    feed = mart.read(CONTACT_FEED.name)
    verdict_expr = """CASE WHEN data_key IS NULL OR trim(data_key) = '' THEN 'no_key'
                      WHEN data_hash IS NULL THEN 'no_hash'
                      WHEN load_time IS NULL THEN 'no_time'
                      WHEN person_id IS NULL OR contact_id IS NULL OR no_person OR no_contact THEN 'unknown_person'
                      WHEN no_platform THEN 'unknown_platform'
                      WHEN relationship_score NOT BETWEEN 0 AND 1 THEN 'bad_score'
                      ELSE 'accepted' END AS verdict"""
    with ScratchDirectory(spark) as scratch:
        orphan_person_ids, orphan_platform_ids = run_concurrently(
            spark,
            partial(
                scratch.store,
                find_orphan_keys(
                    feed, PERSON_ROLES, mart.read(PERSON.name).select("person_id")
                ),
            ),
            partial(
                scratch.store,
                find_orphan_keys(
                    feed,
                    ["platform_id"],
                    mart.read("ref_platform").select("platform_id"),
                ),
            ),
        )
        deduped_df = feed.groupBy(*feed.columns).agg(count("*").alias("copies"))
        deduped_df = add_membership_flag(
            deduped_df, "person_id", orphan_person_ids, "no_person"
        )
        deduped_df = add_membership_flag(
            deduped_df, "contact_id", orphan_person_ids, "no_contact"
        )
        deduped_df = add_membership_flag(
            deduped_df, "platform_id", orphan_platform_ids, "no_platform"
        )
        output_table = when(col("verdict") == "accepted", ACCEPTED).otherwise(
            QUARANTINED
        )
        mart.save_apart(
            [ACCEPTED, QUARANTINED],
            deduped_df.selectExpr(*feed.columns, verdict_expr, "copies"),
            output_table,
        )
    validated_df = mart.read(ACCEPTED).union(mart.read(QUARANTINED))
    return validated_df.select("feed_id", "data_key", "load_time", "verdict", "copies")


def duplicate_source_keys(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Report duplicate keys in the contact feed, and load the feed only if there are no merge conflicts.

    On a conflict, the load is logged as failed and the fact table is unchanged. The report is returned either way.
    """
    mart = Mart(spark, data_dir, mart_dir)
    load = Load(mart, CONTACT, CONTACT_FEED, Run(run_time))
    report = materialize(
        find_duplicate_keys(
            load.source_rows(), mart.read(CONTACT.name), CONTACT.control
        )
    )
    try:
        raise_on_conflicts(report)
    except MergeConflictError as error:
        load.log(FAILED, format_error(error))
    else:
        load.apply_and_log()
    return report

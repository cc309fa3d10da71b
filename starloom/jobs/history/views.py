"""Reporting views over the three forms of history: row versions, embedded arrays and the archive table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from starloom.jobs.model import CONTACT, PERSON
from starloom.operators import chains
from starloom.operators.ordering import OrderedGroups, first_after, sum_before
from starloom.sources.mart import Mart


def audit_version_chains(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find keys in both targets with overlaps, gaps, invalid date ranges or multiple open versions.

    These keys make point-in-time reports ambiguous. Returns one row per table and affected key, with a count
    for each violation type.
    """
    mart = Mart(spark, data_dir, mart_dir)

    def audit_table(name: str) -> DataFrame:
        table = mart.table(name)
        return chains.audit(table.read(), table.layout.identity).selectExpr(
            f"'{name}' AS table_name", "*"
        )

    return audit_table(PERSON.name).union(audit_table(CONTACT.name))


def flatten_person_history(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Explode the embedded history arrays of SCD types 3 and 6 into one row per entry, in array order.

    ``title_changed`` flags entries whose title differs from the previous entry. Requires no shuffle.
    """
    entries_sql = """transform(history, (entry, place) -> struct(
        place AS entry_no, size(history) AS entries,
        entry.data_hash, entry.title, entry.organization_id, entry.load_time,
        get(history, place - 1).title AS previous_title))"""
    persons = Mart(spark, data_dir, mart_dir).read(PERSON.name)
    return persons.selectExpr("person_id", f"inline({entries_sql})").selectExpr(
        "*", "entry_no > 0 AND NOT title <=> previous_title AS title_changed"
    )


def person_title_trail(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Aggregate each person's versions and titles into one row, newest first.

    All versions of a key are collected into a single row, which must fit in memory. Only their dates, ids
    and titles are collected.
    """
    persons = (
        Mart(spark, data_dir, mart_dir).read(PERSON.name).filter("data_key IS NOT NULL")
    )
    sorted_versions = sort_array(
        collect_list(struct("valid_from", "person_id", "title")), asc=False
    )
    return (
        persons.groupBy("data_key")
        .agg(sorted_versions.alias("trail"))
        .selectExpr(
            "data_key",
            "bigint(size(trail)) AS versions",
            "trail.person_id AS version_ids",
            "array_join(trail.title, ' < ') AS title_trail",
        )
    )


def archive_timeline(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """List each dimension row's archived and current states in chronological order.

    Use this to read SCD type 4 and 5 history. Returns one row per distinct state, with the time it was
    superseded. ``archived_copies`` above 1 means the state was archived more than once.
    """
    mart = Mart(spark, data_dir, mart_dir)
    state_columns = ("person_id", "load_time", "data_hash", "title")
    rows = mart.read(PERSON.name).selectExpr(*state_columns, "true AS is_current")
    rows = rows.union(
        mart.read(PERSON.history_table).selectExpr(*state_columns, "false")
    ).filter("load_time IS NOT NULL")
    states = rows.groupBy(*state_columns).agg(
        expr("bool_or(is_current) AS is_current"),
        expr("count_if(NOT is_current) AS archived_copies"),
    )
    ordered_states = OrderedGroups.of(
        states, ["person_id"], ["load_time", "is_current", "data_hash", "title"]
    )
    numbered_states = ordered_states.scan(
        earlier=sum_before(lit(1)), replaced_at=first_after(col("load_time"))
    ).rows
    return numbered_states.selectExpr(
        "person_id",
        "earlier + 1 AS state_no",
        "load_time",
        "replaced_at",
        "data_hash",
        "title",
        "is_current",
        "archived_copies",
    )

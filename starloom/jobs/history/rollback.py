"""Roll back loads using stored history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
)

from starloom.functions.dates import timestamp_sql
from starloom.jobs.model import CONTACT, PERSON, PERSON_ROLES
from starloom.operators.dedup import get_latest_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.merge import new, old, apply_updates
from starloom.plans.runlog import open_run
from starloom.sources.layouts import Layout
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory, materialize
from starloom.sources.tables import Table

ROLLBACK_CUTOFF = datetime(2022, 7, 1)
ORPHANS_TABLE = "orphaned_contacts"

_CONTENT_COLUMNS = [
    field.name for field in PERSON.loaded_fields if field.name != "data_key"
]
_ROLLBACK_MARKER = "rolled back in run"


def roll_back_person_loads(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    cutoff: datetime = ROLLBACK_CUTOFF,
) -> DataFrame:
    """Roll back person loads from ``cutoff`` onward and repair fact references. Returns each person row's outcome.

    Rows created since the cutoff are ``removed``. Rows updated since then are ``restored`` to their latest prior
    state in the embedded history or archive, or are ``unrecoverable`` if there is none. All others are ``kept``.
    Versions closed by those loads are reopened. Facts that reference a removed row are repointed to its
    ``replacement_id``, the latest remaining version of its key, or moved unchanged to ``orphaned_contacts``
    if no version remains.

    The dimension is written last, so rerunning an interrupted call finds the same rows and completes the rollback.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons = mart.table(PERSON.name)
    facts = mart.table(CONTACT.name)
    fact_references = facts.read().select(
        explode(array_distinct(array(*PERSON_ROLES))).alias("person_id")
    )
    with open_run(mart, "roll_back_person_loads") as run, ScratchDirectory(
        spark
    ) as scratch:
        archive = mart.table_or_new(PERSON.history_table)
        rollback_plan = scratch.store(
            _plan_rollback(persons.read(), archive.read(), timestamp_sql(cutoff))
        )
        retained_rows = rollback_plan.filter("outcome != 'removed'")
        latest_ids = retained_rows.groupBy("data_key").agg(
            expr("max((valid_from, person_id)).person_id AS replacement_id")
        )
        removed_ids = lookup_join(
            rollback_plan.filter("outcome = 'removed'"), latest_ids, "data_key"
        ).select("person_id", "replacement_id")
        removed_ids = scratch.store(removed_ids)
        _repair_fact_references(
            facts,
            mart.own_table(ORPHANS_TABLE, Layout(facts.layout.schema)),
            removed_ids,
            run.id,
        )
        # Persist the last assigned id first so that ids of removed rows are never reused.
        persons.last_id(archive)
        persons.overwrite(retained_rows)

        report_columns = ("data_hash", "title", "load_time", "valid_to")
        report = lookup_join(
            lookup_join(rollback_plan, removed_ids, "person_id"),
            fact_references.groupBy("person_id").count(),
            "person_id",
        )
        final_value_exprs = (
            f"if(outcome = 'removed', NULL, {name}) AS {name}"
            for name in report_columns
        )
        fact_count_expr = "zeroifnull(count) AS fact_rows"
        return materialize(
            report.selectExpr(
                "person_id",
                "outcome",
                *final_value_exprs,
                "replacement_id",
                fact_count_expr,
            )
        )


def _plan_rollback(
    persons: DataFrame, archive: DataFrame, cutoff_sql: str
) -> DataFrame:
    """Return each row with its ``outcome`` and its post-rollback content and ``valid_to``."""
    overwritten = persons.filter(
        f"load_time >= {cutoff_sql} AND (created_at >= {cutoff_sql}) IS NOT TRUE"
    )
    embedded = overwritten.select("person_id", inline("history")).select(
        "person_id", *_CONTENT_COLUMNS
    )
    archived = lookup_join(
        archive.select("person_id", *_CONTENT_COLUMNS),
        overwritten.select("person_id"),
        "person_id",
        "left_semi",
    )
    prior_states = embedded.union(archived).filter(f"load_time < {cutoff_sql}")
    # The columns after load_time are only tie-breakers that keep reruns deterministic.
    latest_prior_states = get_latest_per_key(
        prior_states,
        ["person_id"],
        list(dict.fromkeys(["load_time", "data_hash", "title", *_CONTENT_COLUMNS])),
    )
    outcome = f"""CASE WHEN old.created_at >= {cutoff_sql} THEN 'removed'
                       WHEN (old.load_time >= {cutoff_sql}) IS NOT TRUE THEN 'kept'
                       WHEN new.person_id IS NOT NULL THEN 'restored'
                       ELSE 'unrecoverable' END"""
    joined = persons.alias("old").join(
        latest_prior_states.alias("new"), old("person_id") == new("person_id"), "left"
    )
    rows = apply_updates(
        joined,
        persons.columns,
        _CONTENT_COLUMNS,
        isnotnull(new("person_id")),
        outcome=expr(outcome),
    )
    # A load closes versions on the day before its load date, so reopen those ending from cutoff - 1 day onward.
    return rows.withColumn(
        "valid_to",
        expr(f"if(valid_to < date_sub(to_date({cutoff_sql}), 1), valid_to, NULL)"),
    )


def _repair_fact_references(
    facts: Table, orphans: Table, removed_ids: DataFrame, run_id: str
) -> None:
    """Quarantine orphaned facts and repoint the rest to replacement ids, rewriting only affected partitions."""
    id_column = facts.layout.identity
    layout = facts.layout
    rows = facts.read().select(
        id_column, *PERSON_ROLES, layout.partition().alias("_partition")
    )
    for role in PERSON_ROLES:
        rows = lookup_join(
            rows,
            removed_ids.selectExpr(
                f"person_id AS {role}", f"struct(replacement_id) AS _{role}"
            ),
            role,
        )
    affected = rows.filter(
        " OR ".join(f"_{role} IS NOT NULL" for role in PERSON_ROLES)
    ).selectExpr(
        id_column,
        "_partition",
        *(
            f"coalesce(_{role}.replacement_id, {role}) AS {role}"
            for role in PERSON_ROLES
        ),
        " OR ".join(
            f"_{role} IS NOT NULL AND _{role}.replacement_id IS NULL"
            for role in PERSON_ROLES
        )
        + " AS _lost",
    )
    with ScratchDirectory(facts.spark) as scratch:
        affected = scratch.store(affected)
        part = facts.part(affected.agg(collect_set("_partition")).first()[0])
        if not part.folders:
            return
        joined = part.rows.alias("old").join(
            affected.alias("new"), old(id_column) == new(id_column), "left"
        )
        if orphans.marks.get(_ROLLBACK_MARKER) != run_id:
            orphans.append(
                joined.filter("_lost").select("old.*"), {_ROLLBACK_MARKER: run_id}
            )
        repaired_facts = apply_updates(
            joined.filter("_lost IS NOT TRUE"),
            part.rows.columns,
            PERSON_ROLES,
            isnotnull(new(id_column)),
        )
        facts.overwrite(repaired_facts, keeping=part.rest)

"""Compact and repair person versions, and keep fact foreign keys in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, nullif, struct

from starloom.jobs.model import CONTACT, PERSON, PERSON_ROLES
from starloom.operators import chains
from starloom.operators.joins import lookup_join
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory, materialize
from starloom.sources.tables import Table

ID_MAP_TABLE = "person_id_map"


def repoint_contacts(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Repoint open facts from closed person versions to current ones. Returns their old and new ids.

    Run this after every SCD type 2 load, since those loads assign a new id to each changed person.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons = mart.read(PERSON.name)
    closed_versions = persons.filter("valid_to IS NOT NULL")
    current_ids = chains.get_current_ids(persons, "person_id")
    with ScratchDirectory(spark) as scratch:
        id_map = scratch.store(
            lookup_join(closed_versions, current_ids, "data_key", "inner").select(
                "person_id", "current_id"
            )
        )
        return _remap_fact_person_ids(mart.table(CONTACT.name), id_map, open_only=True)


def compact_person_versions(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Merge adjacent versions with the same hash into the last one. Returns each row's surviving version.

    Removed ids are written to ``person_id_map`` before they are deleted from the dimension. Existing mappings
    are retained, and are updated if their survivor is also removed.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons = mart.table(PERSON.name)
    version_groups = materialize(
        chains.group_unchanged_versions(persons.read(), "person_id")
    )
    _update_id_map(
        mart,
        version_groups.filter("person_id != survivor_id").select(
            "person_id", "survivor_id"
        ),
    )
    survivors = version_groups.filter("person_id = survivor_id").select(
        "person_id", "valid_from"
    )
    _prune_table(
        persons, persons.read().drop("valid_from").join(survivors, "person_id")
    )
    return version_groups


def remap_compacted_contacts(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compact person versions, then repoint all facts to the surviving versions. Returns their old and new ids.

    Compaction or repair alone leaves fact references that can only be resolved through ``person_id_map``.
    """
    mart = Mart(spark, data_dir, mart_dir)
    compact_person_versions(spark, data_dir, mart.folder)
    return _remap_fact_person_ids(
        mart.table(CONTACT.name), mart.read(ID_MAP_TABLE), open_only=False
    )


def repair_version_chains(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Remove gaps and overlaps from each person's validity ranges. Returns each version's outcome.

    When several versions start on the same day, only the one with the highest id is kept. The others are
    first written to ``person_id_map`` so that ``remap_compacted_contacts`` can repoint their facts to it.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons = mart.table(PERSON.name)
    repair_plan = chains.repair_validity_ranges(persons.read(), "person_id")
    _update_id_map(
        mart,
        repair_plan.filter("outcome = 'dropped'").select("person_id", "survivor_id"),
    )
    _prune_table(
        persons,
        repair_plan.filter("outcome != 'dropped'").withColumn(
            "valid_to", col("new_valid_to")
        ),
    )
    validity_columns = ("valid_from", "valid_to AS old_valid_to", "new_valid_to")
    return repair_plan.selectExpr("person_id", "data_key", *validity_columns, "outcome")


def _update_id_map(mart: Mart, removed_ids: DataFrame) -> None:
    """Map removed ids to their ``survivor_id``, and update existing mappings whose survivor was removed."""
    id_map = mart.own_table(ID_MAP_TABLE)
    existing_mappings = lookup_join(
        id_map.read(), removed_ids.toDF("survivor_id", "successor"), "survivor_id"
    )
    id_map.overwrite(
        removed_ids.union(
            existing_mappings.selectExpr(
                "person_id", "coalesce(successor, survivor_id)"
            )
        ).distinct()
    )


def _prune_table(table: Table, retained_rows: DataFrame) -> None:
    """Overwrite the table with ``retained_rows``, persisting the last id first so removed ids are never reused."""
    table.last_id()
    table.overwrite(retained_rows)


def _remap_fact_person_ids(
    facts: Table, id_map: DataFrame, open_only: bool
) -> DataFrame:
    """Replace person ids using the (old id, new id) pairs in ``id_map``. Returns the updated facts."""
    part = facts.part(facts.layout.partitions(open_only=open_only))
    remap_condition = "valid_to IS NULL" if open_only else "true"
    rows = part.rows.withColumn("_before", struct(*PERSON_ROLES))
    for role in PERSON_ROLES:
        new_id = expr(f"coalesce(if({remap_condition}, _successor, NULL), {role})")
        rows = (
            lookup_join(rows, id_map.toDF(role, "_successor"), role)
            .withColumn(role, new_id)
            .drop("_successor")
        )
    annotated_rows = rows.withColumn(
        "_before", nullif("_before", struct(*PERSON_ROLES))
    )
    written_rows = facts.overwrite(annotated_rows, keeping=part.rest, notes=["_before"])
    return written_rows.filter("_before IS NOT NULL").selectExpr(
        "person_contact_id",
        "_before.person_id AS old_person_id",
        "person_id AS new_person_id",
        "_before.contact_id AS old_contact_id",
        "contact_id AS new_contact_id",
    )

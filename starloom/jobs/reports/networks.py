"""Graph reports: identity resolution and contact influence ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode_outer

from starloom.functions.text import normalize_code
from starloom.jobs.model import CONTACT, CRM_FEED, PERSON
from starloom.operators.graphs import connected_components, page_rank
from starloom.operators.joins import aggregate_min_per_key, lookup_join
from starloom.sources.mart import Mart


def resolve_person_identities(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Group keys that identify the same person, using connected components over the CRM links.

    Returns each key with its component's minimum key as ``master_key``, the component size, and the minimum
    ``person_id`` among the component's open dimension rows.
    """
    mart = Mart(spark, data_dir, mart_dir)
    members = (
        mart.read(CRM_FEED.name)
        .withColumn("src", normalize_code("member_ref"))
        .filter("src IS NOT NULL")
    )
    # Add a self-loop for members with no valid links, so that they are still assigned a component.
    edges = members.withColumn("link", explode_outer("linked_refs")).select(
        "src", coalesce(normalize_code("link"), "src").alias("dst")
    )
    key_components = connected_components(edges).withColumnRenamed("node", "data_key")
    open_person_ids = aggregate_min_per_key(
        mart.read(PERSON.name).filter("valid_to IS NULL"), "data_key", "person_id"
    )
    joined_df = lookup_join(key_components, open_person_ids, "data_key")
    component_stats = joined_df.groupBy("component").agg(
        F.min("data_key").alias("master_key"),
        count("*").alias("group_size"),
        F.min("person_id").alias("master_person_id"),
    )
    return lookup_join(key_components, component_stats, "component", "inner").drop(
        "component"
    )


def contact_influence(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Rank persons by weighted PageRank over the open contact fact rows.

    Edges are weighted by each pair's maximum score. ``influence`` is the PageRank score and sums to 1.
    ``incoming`` is the person's in-degree.
    """
    facts = (
        Mart(spark, data_dir, mart_dir)
        .read(CONTACT.name)
        .filter("valid_to IS NULL AND person_id != contact_id")
    )
    scored_facts = facts.filter("relationship_score > 0 AND relationship_score <= 1")
    edges = (
        scored_facts.groupBy("person_id", "contact_id")
        .max("relationship_score")
        .toDF("src", "dst", "weight")
    )
    return page_rank(edges, iterations).toDF("person_id", "influence", "incoming")

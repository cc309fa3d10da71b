"""Business keys, change hashes and surrogate keys for source rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    count,
    count_distinct,
    count_if,
    expr,
    size,
    struct,
)

from starloom.execution import run_concurrently
from starloom.functions.documents import as_json
from starloom.jobs.model import CONTACT, CONTACT_FEED, PERSON, PERSON_FEED
from starloom.operators.chains import get_current_ids
from starloom.operators.dedup import get_latest_per_key
from starloom.operators.identity import with_dense_ids
from starloom.operators.joins import aggregate_min_per_key, lookup_join
from starloom.plans.mapping import with_digests
from starloom.sources.landing import read_table
from starloom.sources.mart import Mart
from starloom.sources.scratch import materialize


def derive_person_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a business key and change hash for each person feed row from the fields flagged in the spec.

    Use this to preview how the flags would group the feed before a target relies on them. ``key_group`` and
    ``hash_group`` hold the lowest ``feed_id`` with the same digest.
    """
    hashed_df = with_digests(
        read_table(spark, data_dir, PERSON_FEED.name),
        PERSON,
        "derived_key",
        "derived_hash",
    )
    result_df = digests_df = materialize(
        hashed_df.select("feed_id", "derived_key", "derived_hash").distinct()
    )
    for digest_col, group_col in (
        ("derived_key", "key_group"),
        ("derived_hash", "hash_group"),
    ):
        result_df = lookup_join(
            result_df,
            aggregate_min_per_key(digests_df, digest_col, "feed_id").toDF(
                digest_col, group_col
            ),
            digest_col,
        )
    return result_df.select(*digests_df.columns, "key_group", "hash_group")


def preview_contact_rekey(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Preview how deriving the fact table's key and hash from its flagged fields would merge or split source keys.

    Returns both digests for each fact. Among facts with the same derived key, ``key_group`` is the lowest id,
    ``merged_keys`` counts distinct source keys and ``open_rows`` counts current rows. ``split_into`` counts the
    distinct derived keys for the fact's source key. No table is written.
    """
    hashed_df = with_digests(
        Mart(spark, data_dir, mart_dir).read(CONTACT.name),
        CONTACT,
        "derived_key",
        "derived_hash",
    )
    output_cols = ("person_contact_id", "data_key", "derived_key", "derived_hash")
    facts_df = materialize(
        hashed_df.selectExpr(*output_cols, "valid_to IS NULL AS is_open")
    )
    merge_stats_df = facts_df.groupBy("derived_key").agg(
        F.min("person_contact_id").alias("key_group"),
        count_distinct("data_key").alias("merged_keys"),
        count_if("is_open").alias("open_rows"),
    )
    split_stats_df = facts_df.groupBy("data_key").agg(
        count_distinct("derived_key").alias("split_into")
    )
    joined_df = lookup_join(
        lookup_join(facts_df, merge_stats_df, "derived_key"), split_stats_df, "data_key"
    )
    return joined_df.select(
        *output_cols, "key_group", "merged_keys", "open_rows", "split_into"
    )


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Map each contact feed key to its existing surrogate id, or assign the next id in the fact table's sequence.

    New ids are consecutive and deterministic for the same input rows.
    """
    mart = Mart(spark, data_dir, mart_dir)
    fact_table = mart.table(CONTACT.name)
    existing_df = fact_table.read().selectExpr(
        "data_key", "person_contact_id AS id", "false AS delivered"
    )
    incoming_df = mart.read(CONTACT_FEED.name).selectExpr(
        "data_key", "NULL AS id", "true AS delivered"
    )
    keys_df = (
        existing_df.union(incoming_df)
        .groupBy("data_key")
        .agg(F.max("id").alias("known_id"), bool_or("delivered").alias("delivered"))
        .filter("delivered AND data_key IS NOT NULL")
        .selectExpr("data_key", "known_id", "known_id IS NULL AS is_new")
    )
    keys_df, last_id = run_concurrently(
        spark, partial(materialize, keys_df), fact_table.last_id
    )
    new_keys_df = with_dense_ids(
        keys_df.filter("is_new"), "new_id", last_id, ["data_key"]
    )
    return keys_df.filter("NOT is_new").unionByName(
        new_keys_df, allowMissingColumns=True
    )


def build_person_xref(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Save the first and last seen times and matching dimension ids for every key and hash pair ever received.

    Other systems use the ``xref_person`` cross-reference table to map source keys to the mart's surrogate ids.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons_df = mart.read(PERSON.name)
    key_cols = ["data_key", "data_hash"]
    attribute_cols = [field.name for field in PERSON.loaded_fields if field.for_xref]
    feed_df = (
        mart.read(PERSON_FEED.name)
        .dropna(subset=key_cols)
        .select(*key_cols, "feed_id", "load_time", *attribute_cols)
    )
    aggregates = dict(
        deliveries=count("*"),
        first_seen=F.min("load_time"),
        last_seen=F.max("load_time"),
    )
    xref_df = get_latest_per_key(
        feed_df.distinct(), key_cols, ["load_time", "feed_id"], **aggregates
    )
    xref_df = lookup_join(
        xref_df,
        persons_df.groupBy(*key_cols).agg(F.max("person_id").alias("version_id")),
        key_cols,
    )
    xref_df = lookup_join(xref_df, get_current_ids(persons_df, "person_id"), "data_key")
    return mart.save(
        "xref_person",
        xref_df.select(
            *key_cols, *aggregates, *attribute_cols, "version_id", "current_id"
        ),
    )


def person_rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct person feed row as a JSON object, for systems that store history as documents.

    Null fields are omitted, and ``attribute_names`` lists the non-null fields. The JSON round-trips to the
    row's exact values.
    """
    feed_df = read_table(spark, data_dir, PERSON_FEED.name).distinct()
    attribute_cols = feed_df.drop("feed_id").columns
    non_null_names = array_compact(
        array(
            *(expr(f"nvl2({name}, '{name}', NULL)") for name in sorted(attribute_cols))
        )
    )
    return feed_df.withColumn("present", non_null_names).select(
        "feed_id",
        as_json(struct(*attribute_cols)).alias("row_json"),
        size("present").alias("attribute_count"),
        array_join("present", ",").alias("attribute_names"),
    )

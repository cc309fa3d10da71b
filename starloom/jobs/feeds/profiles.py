"""Approximate statistics for sizing and validating a load. These jobs shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    to_date,
)

from starloom.jobs.model import CONTACT, CONTACT_FEED, PERSON, PERSON_FEED
from starloom.sources.landing import read_table
from starloom.sources.mart import Mart

# 2^14 registers or entries give a standard error of about 0.8%.
SKETCH_BITS = 14
# Midpoint between 0.5% of rows (always reported as hot) and 0.25% (below which a value is never reported).
HOT_KEY_THRESHOLD = 0.00375
# At most HOT_CANDIDATES values can be hot. Tracking many more keeps the count error within 0.05% of total rows.
HOT_CANDIDATES, TRACKED_VALUES = 400, 10_000
# The relative rank error of each quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Pre-aggregate per-task sketches into this many buckets so that no single task has to merge them all.
SKETCH_BUCKETS = 256


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contact feed rows and estimate distinct keys, hashes and persons, per day and overall.

    ``load_day`` is a date, ``unknown`` for rows with a null ``load_time``, or ``all``. The feed is scanned once.
    """
    columns_by_metric = {
        "approx_keys": "data_key",
        "approx_hashes": "data_hash",
        "approx_persons": "person_id",
    }
    feed = read_table(spark, data_dir, CONTACT_FEED.name).withColumn(
        "day", to_date("load_time")
    )
    bucket_sketches = _group_by_partition_bucket(feed, "day").agg(
        count("*").alias("row_count"),
        *(
            expr(f"hll_sketch_agg({_hashed(column)}, {SKETCH_BITS}) AS {name}")
            for name, column in columns_by_metric.items()
        ),
    )
    period_sketches = bucket_sketches.selectExpr(
        "*", "explode(array(coalesce(string(day), 'unknown'), 'all')) AS load_day"
    )
    default_total_row = spark.sql("SELECT 'all' AS load_day, 0L AS row_count")
    return (
        period_sketches.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("load_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in columns_by_metric
            ),
        )
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Estimate score quantiles per platform in the feed and in the open facts.

    A large difference between a platform's two ``side`` rows indicates source drift, which should be
    investigated before loading. Null and non-finite scores are excluded.
    """
    mart = Mart(spark, data_dir, mart_dir)
    columns = ("platform_id", "relationship_score AS score")
    feed_scores = mart.read(CONTACT_FEED.name).selectExpr("'feed' AS side", *columns)
    mart_scores = (
        mart.read(CONTACT.name)
        .filter("valid_to IS NULL")
        .selectExpr("'mart' AS side", *columns)
    )
    valid_scores = feed_scores.union(mart_scores).filter(
        "platform_id IS NOT NULL AND abs(score) < double('infinity')"
    )
    platform_stats = valid_scores.groupBy("side", "platform_id").agg(
        count("*").alias("scores"),
        percentile_approx("score", list(QUANTILES.values()), RANK_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_exprs = [
        f"quantiles[{position}] AS {name}" for position, name in enumerate(QUANTILES)
    ]
    return platform_stats.selectExpr("side", "platform_id", "scores", *quantile_exprs)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys and person ids in the contact feed in a single pass.

    These values cause skew in merges and joins. Every value in at least 0.5% of rows is returned with its
    estimated count. Values below 0.25% are never returned.
    """
    key_columns = ["data_key", "person_id", "contact_id"]
    bucket_sketches = _group_by_partition_bucket(
        read_table(spark, data_dir, CONTACT_FEED.name)
    ).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate(string({name}), {TRACKED_VALUES}) AS {name}")
            for name in key_columns
        ),
    )
    return (
        bucket_sketches.unpivot("rows", key_columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {HOT_CANDIDATES}))",
        )
        .filter(f"item IS NOT NULL AND count >= {HOT_KEY_THRESHOLD} * total_rows")
        .selectExpr(
            "column_name", "item AS key_value", "count AS approx_rows", "total_rows"
        )
    )


def approx_merge_size(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Estimate, for both targets, how many source keys match an open row and how many are new.

    This sizes a load without the join that a preview requires. Row counts are exact.
    """
    mart = Mart(spark, data_dir, mart_dir)
    return _estimate_merge_size(mart, PERSON.name, PERSON_FEED.name).union(
        _estimate_merge_size(mart, CONTACT.name, CONTACT_FEED.name)
    )


def _estimate_merge_size(mart: Mart, target: str, source: str) -> DataFrame:
    key_expr = f"{_hashed('data_key')} AS key"
    source_keys = mart.read(source).selectExpr("true AS delivered", key_expr)
    target_keys = (
        mart.read(target)
        .filter("valid_to IS NULL")
        .selectExpr("false AS delivered", key_expr)
    )
    bucket_sketches = _group_by_partition_bucket(
        source_keys.union(target_keys), "delivered"
    ).agg(
        count("*").alias("total"),
        count("key").alias("keyed"),
        theta_sketch_agg("key", SKETCH_BITS).alias("sketch"),
    )
    merged_sketches = bucket_sketches.selectExpr(
        "zeroifnull(sum(if(delivered, total, 0))) AS source_rows",
        "zeroifnull(sum(if(delivered, total - keyed, 0))) AS null_key_rows",
        f"theta_union_agg(if(delivered, sketch, NULL), {SKETCH_BITS}) AS source",
        f"theta_union_agg(if(delivered, NULL, sketch), {SKETCH_BITS}) AS target",
    )
    return merged_sketches.selectExpr(
        f"'{target}' AS table_name",
        "source_rows",
        "null_key_rows",
        "theta_sketch_estimate(source) AS source_keys",
        "theta_sketch_estimate(target) AS target_keys",
        "least(theta_sketch_estimate(theta_intersection(source, target)), source_keys) AS matched_keys",
        "source_keys - matched_keys AS new_keys",
    )


def _group_by_partition_bucket(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_lot", spark_partition_id() % SKETCH_BUCKETS).groupBy(
        *keys, "_lot"
    )


def _hashed(column: str) -> str:
    """Return SQL that hashes non-null values, since sketches would otherwise skip empty strings as they do nulls."""
    return f"nvl2({column}, xxhash64({column}), NULL)"

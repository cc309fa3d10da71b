"""Tests for query plan properties that affect performance at scale but are not visible in query results."""

from __future__ import annotations

import re
from inspect import unwrap

import pytest

from starloom import Mart
from starloom.jobs.catalog import discover_jobs
from starloom.jobs.model import CONTROL, RUN_TIME
from starloom.operators.dedup import get_latest_records
from starloom.operators.joins import aggregate_min_per_key, lookup_join
from starloom.operators.merge import ChangeMerge
from starloom.operators.scd import DELIVERY, SCD_STEPS
from starloom.sources.scratch import materialize

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def hot_target(spark, configure):
    """Return a target with a third of its rows on one key, and lower the AQE thresholds to detect the skew."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, '0', string(id)) AS data_key",
        "sha2(string(id), 512) AS data_hash",
        "date_add(DATE '2022-01-01', int(id % 365)) AS valid_from",
        "if(id = 1, DATE '2022-02-01', NULL) AS valid_to",
    )


def create_batch_df(spark):
    return spark.range(1000).selectExpr(
        "string(id) AS data_key",
        "md5(data_key) AS data_hash",
        "TIMESTAMP_NTZ '2022-07-01 00:00:00' AS load_time",
        f"id AS {DELIVERY}",
    )


def test_lookup_between_aggregations_on_join_key_uses_skew_join(
    spark, hot_target, plan_of
):
    joined_df = lookup_join(
        hot_target,
        aggregate_min_per_key(create_batch_df(spark), "data_key", DELIVERY),
        "data_key",
    )
    assert "skew=true" in plan_of(
        aggregate_min_per_key(joined_df, "data_key", "data_hash", DELIVERY)
    )


def test_all_target_joins_use_skew_join(spark, hot_target, plan_of):
    merge = ChangeMerge(hot_target, create_batch_df(spark), CONTROL)
    merged = merge.apply(SCD_STEPS[2])
    for df in (merged.stored, merged.inserted, merge.replaced()):
        assert "skew=true" in plan_of(df)


def test_preview_of_unmaterialized_batch_uses_skew_join(spark, hot_target, plan_of):
    batch_df = get_latest_records(
        create_batch_df(spark), "data_key", "load_time", DELIVERY
    )
    assert "skew=true" in plan_of(ChangeMerge(hot_target, batch_df, CONTROL).preview())


def test_small_batch_merge_does_not_shuffle_target(spark, sample_dir, plan_of):
    mart = Mart(spark, sample_dir)
    feed_df = mart.read("contact_feed").withColumnRenamed("feed_id", DELIVERY)
    batch_df = materialize(
        get_latest_records(feed_df, "data_key", "load_time", DELIVERY)
    )
    merged = ChangeMerge(mart.read("fact_contact"), batch_df, CONTROL).apply(
        SCD_STEPS[2]
    )
    assert "hashpartitioning" not in plan_of(merged.stored)
    read_schemas = re.findall(
        r"fact_contact.*ReadSchema: struct<(.*)>", plan_of(merged.inserted)
    )
    assert read_schemas == [
        "data_key:string,data_hash:string,valid_from:date,valid_to:date"
    ]


@pytest.mark.parametrize(
    ("scd_type", "most_shuffles", "target_scans"), [(2, 8, 2), (5, 10, 3)]
)
def test_batch_is_classified_once(
    spark, sample_dir, many_tasks, plan_of, scd_type, most_shuffles, target_scans
):
    mart = Mart(spark, sample_dir)
    steps = SCD_STEPS[scd_type]
    fact_table = mart.table("fact_contact")
    feed_df = mart.read("contact_feed").withColumnRenamed("feed_id", DELIVERY)
    batch_df = materialize(
        get_latest_records(feed_df, "data_key", "load_time", DELIVERY)
    )
    classified_df = ChangeMerge(fact_table.read(), batch_df, CONTROL).classified(steps)
    merge = ChangeMerge(fact_table.read(), materialize(classified_df), CONTROL)
    merged = merge.apply(steps)
    insert_plan = plan_of(merged.new_rows(fact_table.layout, RUN_TIME, 0))
    assert (insert_plan.count("Exchange"), insert_plan.count("Join")) == (1, 0)
    other_dfs = [
        classified_df,
        merged.stored,
        *([merge.replaced()] if "archive" in steps else []),
    ]
    plans = insert_plan + "".join(map(plan_of, other_dfs))
    assert plans.count("- Exchange") <= most_shuffles
    assert plans.count("fact_contact.parquet") == target_scans


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        get_latest_records(
            Mart(spark, sample_dir).read("person_feed"),
            "data_key",
            "load_time",
            "feed_id",
        )
    )
    _, map_side_plan = plan.split("Exchange")
    assert "partial_max_by" in map_side_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["persons_as_of"](spark, sample_dir))
    assert "LessThanOrEqual(valid_from,2022-03-31)" in plan
    assert "history" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flatten_person_history", 0),
        ("map_crm_source", 0),
        ("target_field_lists", 0),
        ("derive_contact_digest", 1),
        ("person_changes_between_dates", 1),
        ("reconcile_person_feed", 1),
    ],
)
def test_shuffle_count(spark, sample_dir, plan_of, name, shuffles):
    assert plan_of(unwrap(JOBS[name])(spark, sample_dir)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["contacts_point_in_time", "daily_headcount", "match_linked_members"]
)
def test_range_and_list_matching_uses_equi_joins(
    spark, sample_dir, many_tasks, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition",
        plan_of(JOBS[name](spark, sample_dir)),
    )

"""Tests for the code paths used when a group is too large for one task, triggered on small tables by low thresholds."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from starloom.execution import create_local_dataframe
from starloom.jobs.catalog import discover_jobs
from starloom.operators import graphs, ordering, validity
from starloom.operators.ordering import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
)
from starloom.sources.layouts import ID, STRING, columns
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def low_limits(monkeypatch, many_tasks):
    monkeypatch.setattr(ordering, "GROUP_ROWS_PER_TASK", 1)
    monkeypatch.setattr(validity, "LISTED_VERSIONS", 1)
    monkeypatch.setattr(graphs, "LINKS_PER_SHARE", 2)
    monkeypatch.setattr(graphs, "PATHS_PER_SHARE", 1)


@pytest.mark.parametrize(
    "name",
    [
        "archive_timeline",
        "compact_person_versions",
        "contact_influence",
        "contacts_point_in_time",
        "load_lineage",
        "load_outages",
        "preview_load_schedule",
    ],
)
def test_large_group_path_matches_reference_sql(spark, awkward_dir, name):
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


def test_scan_propagates_values_across_range_partitions_within_group(spark):
    choice = Random(1).choice
    keys = [choice(["hot", "hot", "hot", None, f"k{i % 40}"]) for i in range(600)]
    rows = [
        {"key": key, "place": i, "value": choice([None] * 60 + [i])}
        for i, key in enumerate(keys)
    ]
    groups = OrderedGroups.of(
        create_local_dataframe(spark, rows, columns(key=STRING, place=ID, value=ID)),
        ["key"],
        ["place"],
    )
    value = col("value")
    result_df = groups.scan(
        total=sum_before(value), before=last_before(value), after=first_after(value)
    ).rows

    expected = []
    for row in rows:
        values = [
            other["value"]
            for other in rows
            if other["key"] == row["key"] and other["value"] is not None
        ]
        preceding = [v for v in values if v < row["place"]]
        following = [v for v in values if v > row["place"]]
        neighbors = {
            "before": max(preceding, default=None),
            "after": min(following, default=None),
        }
        expected.append({**row, "total": sum(preceding), **neighbors})
    assert_same_rows(result_df.drop("_range"), expected)
    assert result_df.filter("key = 'hot'").select("_range").distinct().count() > 3

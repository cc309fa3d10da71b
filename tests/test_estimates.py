"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import pytest

from starloom.jobs.feeds.profiles import (
    QUANTILES,
    approx_feed_profile,
    approx_hot_keys,
    approx_merge_size,
    approx_score_quantiles,
)
from tests.support import read_records, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a multi-file dataset whose cardinality is too high for any of the sketches to be exact."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = Random(1)

    def make_contact(index):
        skewed_id = int(rng.paretovariate(0.7))
        return dict(
            feed_id=index,
            person_id=skewed_id,
            contact_id=rng.choice([index, index, None]),
            data_key=rng.choice([f"k{index}", f"k{index}", f"k{skewed_id}"]),
            data_hash=str(index // 2),
            platform_id=index % 2,
            relationship_score=rng.random() ** 3,
            load_time=datetime(2022, 7, 1 + index % 3),
        )

    for offset in range(0, 120_000, 30_000):
        facts = [
            {"data_key": f"k{index}"}
            for index in range(offset + 50_000, offset + 80_000)
        ]
        feed = map(make_contact, range(offset, offset + 30_000))
        write_tables(
            data_dir,
            contact_feed=feed,
            fact_contact=facts,
            person_feed=[],
            dim_person=facts[:5],
        )
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def distinct(rows, column_name):
    return {row[column_name] for row in rows} - {None}


def open_rows(data_dir, table_name):
    return [
        row for row in read_records(data_dir, table_name) if row["valid_to"] is None
    ]


def test_distinct_counts_are_within_five_percent(spark, folder):
    feed = read_records(folder, "contact_feed")
    rows_by_day = defaultdict(list, all=feed)
    for row in feed:
        rows_by_day[
            str(row["load_time"].date()) if row["load_time"] else "unknown"
        ].append(row)
    profile = approx_feed_profile(spark, folder).collect()
    assert sorted(row.load_day for row in profile) == sorted(rows_by_day)
    for load_day, row_count, *estimates in profile:
        exact_counts = [
            len(distinct(rows_by_day[load_day], name))
            for name in ("data_key", "data_hash", "person_id")
        ]
        assert row_count == len(rows_by_day[load_day])
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(spark, folder):
    feed = read_records(folder, "contact_feed")
    key_columns = ("data_key", "person_id", "contact_id")
    counts = Counter(
        (name, str(row[name]))
        for row in feed
        for name in key_columns
        if row[name] is not None
    )
    hot_keys = approx_hot_keys(spark, folder).collect()
    assert {value for value, count in counts.items() if count >= 0.005 * len(feed)} <= {
        row[:2] for row in hot_keys
    }
    for row in hot_keys:
        assert counts[row[:2]] >= 0.0025 * len(feed)
        assert row.approx_rows == pytest.approx(
            counts.pop(row[:2]), abs=0.0025 * len(feed)
        )
        assert row.total_rows == len(feed)


def test_merge_size_error_is_within_five_percent_of_total_keys(spark, folder):
    estimates = {
        row.table_name: row for row in approx_merge_size(spark, folder).collect()
    }
    for target, source in (
        ("dim_person", "person_feed"),
        ("fact_contact", "contact_feed"),
    ):
        feed, estimate = read_records(folder, source), estimates[target]
        source_keys = distinct(feed, "data_key")
        target_keys = distinct(open_rows(folder, target), "data_key")
        exact_counts = tuple(
            map(
                len,
                (
                    source_keys,
                    target_keys,
                    source_keys & target_keys,
                    source_keys - target_keys,
                ),
            )
        )
        assert (estimate.source_rows, estimate.null_key_rows) == (
            len(feed),
            sum(row["data_key"] is None for row in feed),
        )
        assert estimate[3:] == pytest.approx(
            exact_counts, abs=0.05 * len(source_keys | target_keys)
        )
        assert estimate.matched_keys + estimate.new_keys == estimate.source_keys


def test_quantiles_are_observed_scores_within_half_percent_rank_error(spark, folder):
    groups = defaultdict(list)
    for side, rows in (
        ("feed", read_records(folder, "contact_feed")),
        ("mart", open_rows(folder, "fact_contact")),
    ):
        for row in rows:
            if None not in (
                row["platform_id"],
                row["relationship_score"],
            ) and math.isfinite(row["relationship_score"]):
                groups[side, row["platform_id"]].append(row["relationship_score"])
    for row in approx_score_quantiles(spark, folder).collect():
        scores = groups.pop((row.side, row.platform_id))
        assert row.scores == len(scores)
        for name, probability in QUANTILES.items():
            assert row[name] in scores
            assert (
                sum(score < row[name] for score in scores)
                <= (probability + 0.005) * len(scores) + 1
            )
            assert (
                sum(score <= row[name] for score in scores)
                >= (probability - 0.005) * len(scores) - 1
            )
    assert not groups

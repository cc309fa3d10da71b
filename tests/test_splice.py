"""Tests for inserting late-arriving records into existing SCD Type 2 history."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from starloom import Mart
from starloom.jobs.history.rebuild import splice_late_person_changes
from tests.stops import killed_before_writing
from tests.support import read_records, records, write_tables


def july(day):
    return date(2022, 7, day)


def state(data_hash, day, **values):
    return dict(
        data_key="k",
        data_hash=data_hash,
        title=data_hash,
        load_time=datetime(2022, 7, day, 12),
        **values,
    )


@pytest.fixture
def late_delivery(data_dir):
    """Write tables where version 1 held ``a``, missed ``late`` on July 4, and was overwritten by ``b`` on July 7."""
    write_tables(
        data_dir,
        dim_person=[
            state(
                "b",
                7,
                person_id=1,
                valid_from=july(1),
                valid_to=july(9),
                viewable=False,
            ),
            state("c", 10, person_id=2, valid_from=july(10)),
        ],
        hist_person=[state("a", 1, person_id=1)] * 2,
        person_feed=[
            *[state("late", 4, feed_id=1)] * 2,
            state("a", 1, feed_id=2),
            state("not late", 11, feed_id=3),
            state(None, 5, feed_id=4),
        ],
        fact_contact=[
            dict(person_contact_id=i, person_id=1, contact_id=1, business_run_date=day)
            for i, day in enumerate([july(3), july(4), july(6), july(7), None])
        ],
    )


def assert_spliced(mart):
    versions = mart.read("dim_person").orderBy("valid_from").collect()
    assert [
        (row.title, row.valid_from, row.valid_to, row.viewable) for row in versions
    ] == [
        ("a", july(1), july(3), False),
        ("late", july(4), july(6), False),
        ("b", july(7), july(9), False),
        ("c", july(10), None, None),
    ]
    first_id, late_id, *existing_ids = (row.person_id for row in versions)
    assert existing_ids == [1, 2]
    facts_df = (
        mart.read("fact_contact")
        .orderBy("person_contact_id")
        .select("person_id", "contact_id")
    )
    assert facts_df.collect() == [
        (person_id, person_id) for person_id in (first_id, late_id, late_id, 1, 1)
    ]


def test_splits_version_and_rekeys_facts_by_business_date(
    spark, late_delivery, mart, data_dir, mart_dir
):
    segments_df = splice_late_person_changes(spark, data_dir, mart_dir).orderBy(
        "valid_from"
    )
    expected = [(1, "archived", 2), (1, "late", 4), (1, "stored", 4)]
    assert (
        segments_df.select("split_from", "origin", "fact_mentions").collect()
        == expected
    )
    assert splice_late_person_changes(spark, data_dir, mart_dir).isEmpty()
    assert_spliced(mart)


def test_recovers_from_crash_between_dimension_and_fact_writes(
    spark, late_delivery, mart, data_dir, mart_dir
):
    with killed_before_writing("fact_contact"):
        splice_late_person_changes(spark, data_dir, mart_dir)
    splice_late_person_changes(spark, data_dir, mart_dir)
    assert_spliced(mart)


def test_fills_gaps_and_rejects_only_records_on_overlapping_dates(
    spark, mart, data_dir, mart_dir
):
    version_starts = [("gap", 8), ("twice", 1), ("twice", 6)]
    late_changes = [
        ("gap", "x", 2),
        ("gap", "x", 3),
        ("gap", "y", 5),
        ("twice", "early", 3),
        ("twice", "blocked", 7),
    ]
    write_tables(
        data_dir,
        dim_person=[
            {**state("b", 9, person_id=i, valid_from=july(day)), "data_key": key}
            for i, (key, day) in enumerate(version_starts)
        ],
        person_feed=[
            {**state(*row, feed_id=i), "data_key": key}
            for i, (key, *row) in enumerate(late_changes)
        ],
        fact_contact=[],
    )
    segments_df = splice_late_person_changes(spark, data_dir, mart_dir).filter(
        "origin = 'late'"
    )
    assert sorted(
        segments_df.select(
            "data_hash", "valid_from", "valid_to", "split_from"
        ).collect()
    ) == [
        ("early", july(3), july(8), 1),
        ("x", july(2), july(4), None),
        ("y", july(5), july(7), None),
    ]
    rejected_df = mart.read("unspliced_persons").select("data_hash", "obstacle")
    assert rejected_df.collect() == [("blocked", "overlapping_versions")]


def count_versions_per_day(versions):
    """Count the versions in effect per key and day over a 50-day range around the feed dates."""
    days = [july(1) + timedelta(days=offset) for offset in range(-20, 30)]
    return Counter(
        (row["data_key"], day)
        for row in versions
        for day in days
        if (row["valid_from"] or date.max) <= day <= (row["valid_to"] or date.max)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_preserves_date_coverage_ids_and_facts_and_is_idempotent(
    spark, request, mart_dir, tables
):
    input_dir = request.getfixturevalue(tables)
    mart = Mart(spark, input_dir, mart_dir)
    assert (
        not splice_late_person_changes(spark, input_dir, mart_dir)
        .filter("origin = 'late'")
        .isEmpty()
    )

    before = read_records(input_dir, "dim_person")
    after = records(mart.read("dim_person"))
    versions_by_id = {row["person_id"]: row for row in after}
    assert len(versions_by_id) == len(after)
    assert all(
        versions_by_id[row["person_id"]]["valid_to"] == row["valid_to"]
        for row in before
    )
    counts_before = count_versions_per_day(before)
    assert count_versions_per_day(after) == dict.fromkeys(
        count_versions_per_day(after), 1
    ) | dict(counts_before)

    facts_by_id = {
        row["person_contact_id"]: row for row in read_records(input_dir, "fact_contact")
    }
    for fact in records(mart.read("fact_contact")):
        original_fact = facts_by_id.pop(fact["person_contact_id"])
        for foreign_key in ("person_id", "contact_id"):
            if fact[foreign_key] != original_fact[foreign_key]:
                version = versions_by_id[fact[foreign_key]]
                assert (
                    version["data_key"]
                    == versions_by_id[original_fact[foreign_key]]["data_key"]
                )
                assert (
                    version["valid_from"]
                    <= fact["business_run_date"]
                    <= version["valid_to"]
                )
    assert not facts_by_id
    for row in records(mart.read("unspliced_persons")):
        assert counts_before[row["data_key"], row["load_time"].date()] > 1
    folders_before_rerun = [
        mart.table(name).folders for name in ("dim_person", "fact_contact")
    ]
    assert splice_late_person_changes(spark, input_dir, mart_dir).isEmpty()
    assert [
        mart.table(name).folders for name in ("dim_person", "fact_contact")
    ] == folders_before_rerun

"""Tests that single-join merges match a reference implementation that applies each step sequentially."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from itertools import combinations_with_replacement, product

import pytest

from starloom import Layout
from starloom.execution import create_local_dataframe
from starloom.jobs.model import CONTROL
from starloom.operators.merge import ChangeMerge, upsert
from starloom.operators.scd import ACTION, DELETED, DELIVERY, SCD_STEPS, VERSIONED_STEPS
from starloom.sources.layouts import (
    DATE,
    BOOLEAN,
    ID,
    STRING,
    TIMESTAMP,
    columns,
    array_of_structs,
)
from tests.stepwise import ReferenceTable
from tests.support import assert_same_rows, records, mask_generated_ids

RUN_TIME = datetime(2022, 7, 12, 6)
LOADED = datetime(2022, 7, 10, 23, 59)
OLD, YOUNG = date(2022, 7, 8), date(2022, 7, 9)
FIELDS = dict(data_key=STRING, data_hash=STRING, load_time=TIMESTAMP, title=STRING)
ALL_STEPS = list(dict.fromkeys([*SCD_STEPS.values(), VERSIONED_STEPS]))


def make_layout(fields):
    schema = columns(
        **{
            "id": ID,
            "valid_from": DATE,
            "valid_to": DATE,
            **fields,
            "history": array_of_structs(**fields),
        }
    )
    return Layout(schema, "id", {"valid_from": "date(:run_time)"}, "valid_to")


def generate_merge_cases():
    """Generate one key for each combination of up to two target rows and an optional source row."""
    target_variants = list(
        product(["same", "other", None], [OLD, YOUNG, None], [None, date(2022, 7, 1)])
    )
    chains = [
        chain
        for size in range(3)
        for chain in combinations_with_replacement(target_variants, size)
    ]
    changes = [
        None,
        ("same", LOADED, False),
        ("same", None, None),
        (None, LOADED, False),
        ("same", LOADED, True),
    ]
    target, feed = [], []
    cases = list(product(chains, changes))
    for key, (chain, change) in [
        *enumerate(cases),
        *((None, case) for case in cases[:40]),
    ]:
        key = None if key is None else str(key)
        for data_hash, valid_from, valid_to in chain:
            history = [None, [], [{"title": f"earlier {len(target)}"}]][len(target) % 3]
            values = dict(
                data_hash=data_hash,
                valid_from=valid_from,
                valid_to=valid_to,
                history=history,
            )
            target.append(
                dict(id=len(target) + 1, data_key=key, title="stored", **values)
            )
        if change:
            data_hash, load_time, is_deleted = change
            values = dict(
                data_hash=data_hash, load_time=load_time, is_deleted=is_deleted
            )
            feed.append(
                dict(
                    feed_id=len(feed),
                    data_key=key,
                    title=[None, "delivered"][len(feed) % 2],
                    **values,
                )
            )
    return target, feed


def create_merge_inputs(spark, target, feed, fields=FIELDS):
    batch_df = create_local_dataframe(
        spark, feed, columns(**fields, feed_id=ID, is_deleted=BOOLEAN)
    )
    return create_local_dataframe(
        spark, target, make_layout(fields).schema
    ), batch_df.toDF(*fields, DELIVERY, DELETED)


def assert_matches_reference(spark, steps, target, feed, fields=FIELDS):
    layout = make_layout(fields)
    target_df, batch_df = create_merge_inputs(spark, target, feed, fields)
    expected = ReferenceTable(records(target_df), layout.schema.names)
    expected.load(steps, feed, {"valid_from": RUN_TIME.date()})

    merge = ChangeMerge(target_df, batch_df, CONTROL, "id")
    result_df = (
        merge.apply(steps)
        .all_rows(layout, RUN_TIME, len(target))
        .select(*layout.schema.names)
    )
    assert_same_rows(mask_generated_ids(result_df, "id", len(target)), expected.rows)
    if "archive" in steps:
        assert_same_rows(merge.replaced(), expected.archived)


@pytest.mark.parametrize("steps", ALL_STEPS, ids="-".join)
def test_merge_matches_reference_for_all_cases(spark, steps):
    assert_matches_reference(spark, steps, *generate_merge_cases())


@pytest.mark.parametrize("steps", list(dict.fromkeys(SCD_STEPS.values())), ids="-".join)
def test_merge_supports_source_validity_dates(spark, steps):
    target, feed = generate_merge_cases()
    end_dates = [None, None, date(2022, 7, 5)]
    dated_feed = [
        {**row, "valid_from": OLD, "valid_to": end_dates[row["feed_id"] % 3]}
        for row in feed
    ]
    assert_matches_reference(
        spark,
        steps,
        target,
        dated_feed,
        {**FIELDS, "valid_from": DATE, "valid_to": DATE},
    )


@pytest.mark.parametrize(
    ("valid_from", "expected"),
    [
        (OLD, {("a", OLD, date(2022, 7, 9)), ("b", date(2022, 7, 12), None)}),
        (YOUNG, {("b", YOUNG, None)}),
        (None, {("b", None, None)}),
    ],
)
def test_version_is_closed_only_if_it_spans_at_least_two_days(
    spark, valid_from, expected
):
    rows = [dict(id=1, data_key="k", data_hash="a", valid_from=valid_from)]
    target, batch = create_merge_inputs(
        spark, rows, [dict(feed_id=1, data_key="k", data_hash="b", load_time=LOADED)]
    )
    result_df = (
        ChangeMerge(target, batch, CONTROL)
        .apply(SCD_STEPS[2])
        .all_rows(make_layout(FIELDS), RUN_TIME, 1)
    )
    assert (
        set(result_df.select("data_hash", "valid_from", "valid_to").collect())
        == expected
    )


def test_preview_counts_match_merge_results(spark):
    merge = ChangeMerge(*create_merge_inputs(spark, *generate_merge_cases()), CONTROL)
    for preview in merge.preview().collect():
        steps = SCD_STEPS[preview.scd_type]
        merged = merge.apply(steps)
        action_counts = Counter(
            action for (action,) in merged.stored.select(ACTION).collect()
        )
        archived_count = merge.replaced().count() if "archive" in steps else 0
        assert preview[1:] == (
            merged.inserted.count(),
            action_counts["update"],
            action_counts["close"],
            archived_count,
        )


def test_upsert_overwrites_with_nulls_and_preserves_closed_rows_and_unlisted_columns(
    spark,
):
    rows = [
        dict(id=1, data_key="k", title="open", data_hash="kept"),
        dict(id=2, data_key="k", title="closed", valid_to=OLD),
        dict(id=3, data_key="only closed", title="closed", valid_to=OLD),
    ]
    target, batch = create_merge_inputs(
        spark, rows, [dict(data_key="k"), dict(data_key="only closed", title="new")]
    )
    merged = upsert(target, batch.select("data_key", "title"), ["data_key"], "valid_to")
    assert sorted(merged.stored.select("id", "title", "data_hash").collect()) == [
        (1, None, "kept"),
        (2, "closed", None),
        (3, "closed", None),
    ]
    assert merged.inserted.collect() == [("only closed", "new")]

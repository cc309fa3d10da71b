"""Tests that replaying a series of loads in bulk matches running them sequentially."""

from __future__ import annotations

from itertools import groupby

import pytest

from starloom.execution import create_local_dataframe
from starloom.functions.dates import slot_start
from starloom.jobs.model import CONTROL, RUN_TIME
from starloom.operators.dedup import get_latest_records
from starloom.operators.replay import REPLACED_BY, ChangeReplay, extract_hash_changes
from starloom.operators.scd import DELIVERY, SCD_STEPS
from starloom.sources.layouts import DATE, ID, STRING, TIMESTAMP, Layout, columns
from starloom.sources.scratch import materialize
from tests.awkward import EdgeCaseTableGenerator
from tests.stepwise import ReferenceTable
from tests.support import assert_same_rows, records

FIELDS = dict(data_key=STRING, data_hash=STRING, load_time=TIMESTAMP, title=STRING)
LAYOUT = Layout(columns(id=ID, **FIELDS, valid_from=DATE, valid_to=DATE))


@pytest.fixture(
    scope="module", params=[3, 25], ids=["few changes per key", "many changes per key"]
)
def case(request, spark):
    """Return a target DataFrame, the feed records, and a replay of the feed in two-hour windows."""
    generator = EdgeCaseTableGenerator(seed=request.param, keys=400)
    target_rows = [
        {"id": i, **generator.change(), **generator.version()} for i in range(900)
    ]
    feed = generator.delivered(
        [{**generator.change(), "title": str(i)} for i in range(400 * request.param)]
    )
    feed = [row for row in feed if row["load_time"]]
    feed_df = create_local_dataframe(spark, feed, columns(**FIELDS, feed_id=ID)).toDF(
        *FIELDS, DELIVERY
    )
    latest_df = get_latest_records(
        feed_df, "data_key", "load_time", DELIVERY, slot_start("load_time")
    )
    replay = ChangeReplay(
        materialize(extract_hash_changes(latest_df, CONTROL)), CONTROL
    )
    return create_local_dataframe(spark, target_rows, LAYOUT.schema), feed, replay


def replay_sequentially(target_df, feed, scd_type):
    def get_window_key(row):
        return row["load_time"].date(), row["load_time"].hour // 2

    table = ReferenceTable(records(target_df), LAYOUT.schema.names)
    for (day, _), rows in groupby(sorted(feed, key=get_window_key), get_window_key):
        table.load(SCD_STEPS[scd_type], rows, {"valid_from": day})
    return table


def test_scd2_replay_matches_sequential_loads(case):
    target_df, feed, replay = case
    versions_df = (
        replay.as_versions(target_df)
        .all_rows(LAYOUT, RUN_TIME, 0)
        .select(*target_df.columns)
    )
    assert_same_rows(versions_df, replay_sequentially(target_df, feed, scd_type=2).rows)


def test_scd4_replay_matches_sequential_loads(case):
    target_df, feed, replay = case
    initial_df = (
        replay.first_rows(target_df)
        .all_rows(LAYOUT, RUN_TIME, 0)
        .select(*target_df.columns)
    )
    expected = replay_sequentially(target_df, feed, scd_type=4)
    assert_same_rows(replay.overwritten(initial_df), expected.rows)
    assert_same_rows(replay.replaced(initial_df).drop(REPLACED_BY), expected.archived)

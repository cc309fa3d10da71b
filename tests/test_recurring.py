"""Tests for scheduled runs of registered loads."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime

import pytest

from starloom.jobs.model import FEEDS, LOAD_GROUPS, PERSON, PERSON_FEED
from starloom.jobs.runs.registered import scheduled_mart_runs
from starloom.plans import runlog
from starloom.sources.layouts import LAYOUTS
from starloom.streaming.recurring import RecurringRuns
from tests.stops import refusing
from tests.support import column, write_registry, write_tables


@pytest.fixture
def schedule(mart, data_dir):
    """Return a schedule where source 1 loads ``dim_person`` and source 2 fails until its target is created."""
    write_registry(
        data_dir,
        (PERSON, PERSON_FEED),
        (replace(PERSON, name="dim_later"), PERSON_FEED),
    )
    write_tables(data_dir, dim_person=[], **dict.fromkeys(FEEDS, []))
    return RecurringRuns(mart, FEEDS, LOAD_GROUPS)


def write_feed_file(data_dir, row_id):
    """Write one null-key row. It is inserted on every read, so a reprocessed file produces a duplicate."""
    write_tables(data_dir, person_feed=[{"feed_id": row_id, "platform_id": row_id}])


def loaded(mart, table_name="dim_person"):
    return column(mart.read(table_name), "platform_id")


def test_loads_process_each_file_once_and_catch_up_after_failure(
    spark, schedule, mart, data_dir, mart_dir
):
    write_feed_file(data_dir, 1)
    scheduled_mart_runs(spark, data_dir, mart_dir)
    mart.create("dim_later", LAYOUTS["dim_person"])
    write_feed_file(data_dir, 2)
    scheduled_mart_runs(spark, data_dir, mart_dir)
    outcomes_df = scheduled_mart_runs(spark, data_dir, mart_dir).select(
        "run_no", "source_id", "succeeded"
    )
    assert sorted(outcomes_df.collect()) == [
        (0, 1, True),
        (0, 2, False),
        (1, 1, True),
        (1, 2, True),
    ]
    assert loaded(mart) == loaded(mart, "dim_later") == [1, 2]


def test_interrupted_run_resumes_without_repeating_loads(schedule, mart, data_dir):
    write_feed_file(data_dir, 1)
    with refusing(lambda path: "/ctrl_run/" in path, OSError), pytest.raises(
        Exception, match="stopped by the test"
    ):
        schedule.run_now()
    schedule.run_now()
    assert loaded(mart) == [1]
    assert mart.read("ctrl_log").count() == schedule.outcomes().read().count() == 2


def test_failed_load_retries_backlog_as_one_batch_without_new_files(
    schedule, mart, data_dir
):
    for day in (9, 8):
        keyed_row = dict(
            feed_id=day,
            data_key="k",
            data_hash=str(day),
            load_time=datetime(2022, 7, day),
        )
        write_tables(data_dir, person_feed=[keyed_row, {"feed_id": 1}])
    schedule.run_now()
    mart.create("dim_later", LAYOUTS["dim_person"])
    schedule.run_now()
    assert (
        column(mart.read("dim_person"), "data_hash")
        == column(mart.read("dim_later"), "data_hash")
        == [None, "9"]
    )


def test_each_trigger_uses_current_time_and_suspend_defers_new_files_until_resume(
    mart, data_dir, monkeypatch
):
    def write_feed_on_day(day):
        monkeypatch.setattr(runlog, "now", lambda: datetime(2022, 7, day, 8))
        row = dict(
            feed_id=day,
            data_key="k",
            data_hash=str(day),
            platform_id=day,
            load_time=datetime(2022, 7, day),
        )
        write_tables(data_dir, person_feed=[row])

    def wait_for_runs(count):
        deadline = time.monotonic() + 120
        while schedule.finished_runs < count:
            assert time.monotonic() < deadline and not scheduler_future.done()
            time.sleep(0.1)

    write_registry(data_dir, (replace(PERSON, scd_type=2), PERSON_FEED))
    write_tables(data_dir, dim_person=[])
    schedule = RecurringRuns(
        mart, [PERSON_FEED.name], LOAD_GROUPS, datetime(2022, 7, 28)
    )
    write_feed_on_day(12)
    with ThreadPoolExecutor() as pool:
        scheduler_future = pool.submit(
            schedule.run_by_the_clock, every="1 second", poll_seconds=0.1
        )
        try:
            wait_for_runs(1)
            write_feed_on_day(20)
            wait_for_runs(2)
        finally:
            schedule.suspend()
            scheduler_future.result(timeout=120)
    versions = sorted(
        mart.read("dim_person").select("valid_from", "valid_to").collect()
    )
    assert versions == [
        (date(2022, 7, 12), date(2022, 7, 19)),
        (date(2022, 7, 20), None),
    ]

    write_feed_on_day(28)
    schedule.run_now()
    assert loaded(mart) == [12, 20]
    schedule.resume()
    schedule.run_now()
    assert loaded(mart) == [12, 20, 28]

"""Tests for individual loads into persisted tables: failures, crashes, restarts and target options."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from starloom import (
    ControlColumns,
    Field,
    Load,
    Mart,
    Run,
    SourceColumn,
    SourceSpec,
    TargetSpec,
    load_once,
)
from starloom.jobs.loads.persons import load_person_type4, resume_archive_load
from starloom.jobs.model import PERSON, PERSON_FEED, RUN_TIME
from starloom.operators.duplicates import MergeConflictError
from starloom.operators.scd import SCD_STEPS
from starloom.plans.runlog import now
from starloom.plans.specs import SpecError
from starloom.sources.layouts import LAYOUTS
from starloom.sources.tables import Table, partition_of
from tests.stepwise import ReferenceTable
from tests.stops import run_with_crashes, killed_before_writing
from tests.support import (
    assert_same_rows,
    column,
    read_records,
    mask_generated_ids,
    write_tables,
)

PERSON_SCD4 = replace(PERSON, scd_type=4)
DEFAULTS = {"viewable": True, "created_at": RUN_TIME, "valid_from": RUN_TIME.date()}


def delivery(feed_id, key, data_hash, day=5, **values):
    return dict(
        feed_id=feed_id,
        data_key=key,
        data_hash=data_hash,
        load_time=datetime(2022, 7, day),
        **values,
    )


@pytest.fixture(autouse=True)
def one_changed_person(data_dir):
    target_row = dict(
        person_id=1, data_key="k", data_hash="old", load_time=datetime(2022, 7, 3)
    )
    write_tables(
        data_dir,
        dim_person=[{**target_row, "valid_from": date(2022, 1, 1)}],
        person_feed=[delivery(1, "k", "new"), delivery(2, None, "keyless")],
    )


def hashes(mart, table_name="dim_person"):
    return column(mart.read(table_name), "data_hash")


def test_load_logs_outcome_and_cleans_up_staged_batch(mart):
    start_time = now()
    Load(mart, PERSON_SCD4, PERSON_FEED, Run(RUN_TIME)).apply_and_log()
    (event,) = mart.read("ctrl_log").collect()
    assert (event.event_id, *event[2:4]) == (
        1,
        "SUCCEEDED",
        "1 inserted, 1 overwritten, 0 closed",
    )
    assert start_time < event.event_time < now()
    assert event.event_query.startswith("MERGE INTO dim_person USING person_feed")
    assert mart.unused_folders() == []


def test_failing_expression_is_logged_and_leaves_target_unchanged(mart):
    source = SourceSpec(
        "person_feed", {"title": SourceColumn("title", "raise_error('no such title')")}
    )
    with pytest.raises(Exception, match="no such title"):
        Load(mart, PERSON_SCD4, source, Run()).apply_and_log()
    (event,) = mart.read("ctrl_log").collect()
    assert event.event_status == "FAILED"
    assert "no such title" in event.event_message
    assert (hashes(mart), mart.has("hist_person")) == (["old"], False)


def test_same_run_is_idempotent_and_new_run_inserts_only_null_key_rows(mart):
    load = Load(mart, PERSON, PERSON_FEED, Run())
    load.apply()
    load.apply()
    assert hashes(mart) == ["keyless", "new"]
    replace(load, run=Run()).apply()
    assert hashes(mart) == ["keyless", "keyless", "new"]
    assert len(set(column(mart.read("dim_person"), "person_id"))) == 3


def test_uppercase_spec_with_same_unqualified_target_and_history_names(mart):
    fields = [Field(name.upper()) for name in ("data_key", "data_hash", "load_time")]
    control = ControlColumns(time="LOAD_TIME")
    updated_at = Field("UPDATED_AT", "LOAD_TIME")
    for scd_type in SCD_STEPS:
        target = TargetSpec(
            f"TYPE{scd_type}.DIM_PERSON",
            scd_type,
            fields,
            [updated_at],
            control,
            "ARCHIVE.DIM_PERSON",
        )
        Load(mart, target, PERSON_FEED, Run()).apply()
        current_df = mart.read(target.name).filter(
            "data_key = 'k' AND valid_to IS NULL"
        )
        assert current_df.select("data_hash", "updated_at").collect() == [
            ("new", datetime(2022, 7, 5))
        ]
    assert hashes(mart, "archive.dim_person") == ["old", "old"]


@pytest.mark.parametrize("history_table", [None, "DIM_PERSON"])
def test_archiving_scd_type_requires_separate_history_table(mart, history_table):
    with pytest.raises(SpecError, match="history table"):
        Load(
            mart, replace(PERSON_SCD4, history_table=history_table), PERSON_FEED, Run()
        ).apply()
    assert hashes(mart) == ["old"]


def test_archived_surrogate_key_is_not_reused(mart, data_dir):
    write_tables(data_dir, hist_person=[{"person_id": 10**9}])
    Load(mart, PERSON_SCD4, PERSON_FEED, Run()).apply()
    assert mart.read("dim_person").filter("data_key IS NULL").first().person_id > 10**9


@pytest.mark.parametrize("day, archived", [("2022-01-03", ["old"]), ("2022-01-02", [])])
def test_archiving_reads_target_only_if_replaced_row_meets_age_threshold(
    mart, monkeypatch, day, archived
):
    source = SourceSpec(
        "person_feed",
        {"load_time": SourceColumn("load_time", f"TIMESTAMP_NTZ '{day}'")},
    )
    files_read, original_append = [], Table.append

    def spy_append(table, rows, marks=None):
        files_read.extend(rows.inputFiles())
        original_append(table, rows, marks)

    monkeypatch.setattr(Table, "append", spy_append)
    Load(mart, PERSON_SCD4, source, Run()).apply()
    assert (hashes(mart), hashes(mart, "hist_person")) == (["keyless", "new"], archived)
    assert bool(files_read) == bool(archived)


def test_row_is_not_overwritten_if_archiving_fails(mart):
    with killed_before_writing("hist_person"):
        Load(mart, PERSON_SCD4, PERSON_FEED, Run()).apply()
    assert hashes(mart) == ["old"]


def test_next_run_first_completes_load_interrupted_after_archiving(mart, data_dir):
    with killed_before_writing("dim_person"):
        Load(mart, PERSON_SCD4, PERSON_FEED, Run()).apply()
    assert (hashes(mart), hashes(mart, "hist_person")) == (["old"], ["old"])
    assert not any("scratch" in folder for folder in mart.unused_folders())

    write_tables(data_dir, person_feed=[delivery(3, "k", "newer", day=6)])
    Load(mart, PERSON_SCD4, PERSON_FEED, Run()).apply()
    assert (hashes(mart), hashes(mart, "hist_person")) == (
        ["keyless", "keyless", "newer"],
        ["new", "old"],
    )


@pytest.mark.parametrize("job", [resume_archive_load, load_person_type4])
def test_job_killed_before_each_write_matches_uninterrupted_run(
    spark, mart, data_dir, mart_dir, job
):
    baseline_mart = Mart(spark, data_dir)
    expected_df = job(spark, data_dir, baseline_mart.folder)
    assert_same_rows(
        run_with_crashes(lambda: job(spark, data_dir, mart_dir)), expected_df
    )
    for name in ("dim_person", "hist_person", "ctrl_log"):
        assert_same_rows(
            *(
                m.read(name).drop("event_time", "event_query")
                for m in (mart, baseline_mart)
            )
        )
    assert hashes(mart) == ["keyless", "new"]


def test_run_time_is_not_reused_after_failure_without_changes(mart):
    with pytest.raises(SpecError):
        load_once(
            mart,
            replace(PERSON_SCD4, history_table=None),
            PERSON_FEED,
            run_time=datetime(2022, 7, 6),
        )
    load_once(mart, PERSON_SCD4, PERSON_FEED, run_time=RUN_TIME)
    assert column(mart.read("dim_person"), "created_at") == [None, RUN_TIME]


def test_recreated_target_ignores_previously_archived_batches(mart):
    Load(mart, PERSON_SCD4, PERSON_FEED, Run()).apply()
    mart.create("dim_person", LAYOUTS["dim_person"])
    Load(mart, PERSON_SCD4, PERSON_FEED, Run()).apply()
    assert (hashes(mart), hashes(mart, "hist_person")) == (["keyless", "new"], ["old"])


def test_high_water_mark_advances_only_on_target_commit(mart, data_dir):
    def make_load():
        return Load(mart, replace(PERSON, incremental=True), PERSON_FEED, Run())

    with killed_before_writing("dim_person"):
        make_load().apply()
    assert make_load().high_water_mark() == "2022-07-03 00:00:00"
    make_load().apply()
    state = mart.table("dim_person").state
    assert make_load().apply().changes.isEmpty()
    assert mart.table("dim_person").state == state

    # Corrupt the already ingested file so that any attempt to reread it fails.
    (ingested_file,) = Path(data_dir, "person_feed.parquet").iterdir()
    file_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(file_stat.st_size))
    os.utime(ingested_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_tables(
        data_dir,
        person_feed=[
            delivery(3, "late", "late", day=5),
            delivery(4, "next", "next", day=6),
        ],
    )
    make_load().apply()
    assert (hashes(mart), make_load().high_water_mark()) == (
        ["keyless", "new", "next"],
        "2022-07-06 00:00:00",
    )


def test_strict_target_rejects_conflicting_source_rows(mart, data_dir):
    write_tables(data_dir, person_feed=[delivery(3, "k", "rival")])
    with pytest.raises(MergeConflictError):
        Load(mart, replace(PERSON, strict=True), PERSON_FEED, Run()).apply()
    assert hashes(mart) == ["old"]


@pytest.mark.parametrize("query", [None, ""])
def test_missing_query_defaults_to_source_table(mart, query):
    assert (
        Load(mart, PERSON, replace(PERSON_FEED, query=query), Run())
        .source_rows()
        .count()
        == 2
    )


def test_preview_writes_nothing(mart, mart_dir):
    assert Load(mart, PERSON, PERSON_FEED, Run()).preview().filter(
        "scd_type = 2"
    ).collect() == [(2, 2, 0, 1, 0)]
    assert not Path(mart_dir).exists()


def test_load_rewrites_only_partitions_with_changed_rows(mart, data_dir):
    def load_range(min_id, max_id):
        source = SourceSpec(
            "some",
            query=f"SELECT * FROM person_feed WHERE feed_id BETWEEN {min_id} AND {max_id}",
        )
        Load(mart, PERSON, source, Run(RUN_TIME)).apply()
        return set(mart.table("dim_person").folders)

    initial_rows = [delivery(feed_id, str(feed_id), "a") for feed_id in range(10, 90)]
    write_tables(
        data_dir,
        person_feed=[
            *initial_rows,
            delivery(90, "unknown", "a"),
            delivery(91, "10", "b", day=6),
        ],
    )
    initial_folders = load_range(1, 89)
    assert load_range(10, 89) == initial_folders
    folders_after_insert = load_range(10, 90)
    assert (
        len(initial_folders - folders_after_insert),
        len(folders_after_insert - initial_folders),
    ) == (0, 1)
    assert (
        len(
            {
                partition_of(folder)
                for folder in folders_after_insert ^ load_range(10, 91)
            }
        )
        == 1
    )
    assert hashes(mart) == [*["a"] * 80, "b", "keyless", "new"]


def test_sequential_loads_with_mixed_scd_types_match_reference(spark, awkward_dir):
    mart = Mart(spark, awkward_dir)
    feed = read_records(awkward_dir, "person_feed")
    last_id = mart.table("dim_person").last_id()
    expected = ReferenceTable(
        read_records(awkward_dir, "dim_person"), LAYOUTS["dim_person"].schema.names
    )

    def load_and_compare(scd_type, min_id):
        source = SourceSpec(
            "some",
            query=f"SELECT * FROM person_feed WHERE feed_id BETWEEN {min_id} AND {min_id + 39}",
        )
        Load(mart, replace(PERSON, scd_type=scd_type), source, Run(RUN_TIME)).apply()
        rows = [
            {**row, "updated_at": row["load_time"]}
            for row in feed
            if min_id <= row["feed_id"] < min_id + 40
        ]
        expected.load(SCD_STEPS[scd_type], rows, DEFAULTS)
        assert_same_rows(
            mask_generated_ids(mart.read("dim_person"), "person_id", last_id),
            expected.rows,
        )

    for batch_index, scd_type in enumerate([2, 2, 3, 1]):
        load_and_compare(scd_type, min_id=40 * batch_index)

"""Streaming results are independent of batch boundaries, event order, duplicate delivery and restarts."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom.jobs.model import PERSON, PERSON_FEED
from starloom.jobs.streams.contacts import (
    stream_contact_loads,
    stream_contact_lookup,
    stream_feed_volume,
)
from starloom.jobs.streams.persons import (
    stream_crm_digest,
    stream_person_archive,
    stream_person_versions,
)
from starloom.plans.specs import SpecError
from starloom.sources.tables import Table, partition_of
from starloom.streaming import loads
from tests.stops import killed_before_writing, run_stream_with_restarts
from tests.support import column, write_tables

# Maps each job to its source feed and the target table, if any, whose generated IDs appear in its output.
STREAMS = {
    stream_contact_loads: ("contact_feed", "fact_contact"),
    stream_contact_lookup: ("contact_feed", None),
    stream_feed_volume: ("contact_feed", None),
    stream_person_versions: ("person_feed", "dim_person"),
    stream_person_archive: ("person_feed", None),
    stream_crm_digest: ("crm_feed", None),
}


@pytest.mark.parametrize("job", [stream_person_archive, stream_crm_digest])
def test_small_micro_batch_prunes_partitions_by_key(
    spark, data_dir, mart_dir, monkeypatch, job
):
    def write_feeds(day, key_count):
        timestamp = datetime(2022, 7, day)
        rows = [
            dict(feed_id=100 * day + key, data_hash=str(day), digest="UPDATE")
            for key in range(key_count)
        ]
        for key, row in enumerate(rows):
            row.update(
                data_key=str(key),
                member_ref=str(key),
                load_time=timestamp,
                changed_at=timestamp,
            )
        write_tables(data_dir, person_feed=rows, crm_feed=rows)

    write_tables(
        data_dir,
        dim_person=[
            dict(person_id=key, data_key=str(key), data_hash="0") for key in range(50)
        ],
    )
    write_feeds(1, 50)
    job(spark, data_dir, mart_dir)
    parts, original_part = [], Table.part
    monkeypatch.setattr(
        Table, "part", lambda *args: parts.append(original_part(*args)) or parts[-1]
    )
    write_feeds(5, 1)
    job(spark, data_dir, mart_dir)
    assert len({partition_of(folder) for part in parts for folder in part.folders}) == 1
    assert sum(len(part.rest) >= 7 for part in parts) >= 2


def test_late_row_is_ignored_after_target_compaction(spark, mart, data_dir, mart_dir):
    for day, data_hash in ((1, "a"), (5, "a"), (3, "b")):
        row = dict(
            feed_id=day,
            data_key="k",
            data_hash=data_hash,
            load_time=datetime(2022, 7, day),
        )
        write_tables(data_dir, fact_contact=[], contact_feed=[row])
        facts_df = stream_contact_loads(spark, data_dir, mart_dir)
        mart.table("fact_contact").compact()
    assert column(facts_df, "load_time") == [datetime(2022, 7, 5)]


def test_trimmed_journal_still_filters_late_and_duplicate_rows(
    spark, mart, data_dir, mart_dir, monkeypatch
):
    monkeypatch.setattr(loads, "BATCHES_PER_TRIM", 1)
    for day in (2, 3, 1):
        keyed_row = dict(
            feed_id=day,
            data_key="k",
            data_hash=str(day),
            load_time=datetime(2022, 7, day),
        )
        write_tables(
            data_dir,
            fact_contact=[],
            contact_feed=[keyed_row, {"feed_id": 0, "data_hash": "keyless"}],
        )
        facts_df = stream_contact_loads(spark, data_dir, mart_dir)
    journal_df = mart.read("fact_contact_type1_from_contact_feed_journal")
    assert (
        column(facts_df, "data_hash")
        == column(journal_df, "data_hash")
        == ["3", "keyless"]
    )


@pytest.mark.parametrize("options", [{"scd_type": 3}, {"strict": True}])
def test_stream_load_rejects_unsupported_target(mart, options):
    with pytest.raises(SpecError, match="a stream loads only"):
        loads.create_stream_load(mart, replace(PERSON, **options), PERSON_FEED)


def write_feed_file(data_dir, day, data_hash):
    row = dict(
        feed_id=day, data_key="k", data_hash=data_hash, load_time=datetime(2022, 7, day)
    )
    write_tables(data_dir, dim_person=[], person_feed=[row])


def test_rebuilt_versions_keep_their_ids_and_each_increment_is_logged_once(
    spark, mart, data_dir, mart_dir
):
    write_feed_file(data_dir, 1, "a")
    (initial,) = run_stream_with_restarts(
        lambda: stream_person_versions(spark, data_dir, mart_dir)
    ).collect()
    write_feed_file(data_dir, 5, "b")
    closed, current = (
        stream_person_versions(spark, data_dir, mart_dir)
        .orderBy("valid_from")
        .collect()
    )
    assert (closed.person_id, closed.valid_to) == (initial.person_id, date(2022, 7, 4))
    assert current.person_id > initial.person_id
    assert column(mart.read("ctrl_log"), "event_message") == [
        "increment 0 applied",
        "increment 1 applied",
    ]


def test_late_row_is_archived_in_load_time_order(spark, mart, data_dir, mart_dir):
    write_feed_file(data_dir, 1, "a")
    write_feed_file(data_dir, 9, "c")
    stream_person_archive(spark, data_dir, mart_dir)
    write_feed_file(data_dir, 5, "b")
    archive_df = stream_person_archive(spark, data_dir, mart_dir)
    assert sorted(archive_df.select("data_hash", "replaced_by").collect()) == [
        ("a", 5),
        ("b", 9),
    ]
    (person,) = mart.read("dim_person").collect()
    assert (person.data_hash, person.valid_from) == ("c", date(2022, 7, 1))
    assert (
        column(mart.read("hist_person_streamed"), "person_id") == [person.person_id] * 2
    )


def test_stream_baseline_is_not_reported_as_unused(spark, mart, data_dir, mart_dir):
    write_tables(data_dir, dim_person=[{"person_id": 1}])
    mart.table("dim_person").compact()
    write_feed_file(data_dir, 1, "a")
    stream_person_versions(spark, data_dir, mart_dir)
    assert mart.unused_folders() == []


def test_scd2_stream_rejects_externally_modified_target(
    spark, mart, data_dir, mart_dir
):
    write_feed_file(data_dir, 1, "a")
    stream_person_versions(spark, data_dir, mart_dir)
    mart.table("dim_person").overwrite(mart.read("dim_person").limit(0))
    write_feed_file(data_dir, 5, "b")
    with pytest.raises(StreamingQueryException, match="changed outside its stream"):
        stream_person_versions(spark, data_dir, mart_dir)
    assert column(mart.read("ctrl_log"), "event_status") == ["FAILED", "SUCCEEDED"]


def test_scd1_stream_resumes_from_externally_modified_target(
    spark, mart, data_dir, mart_dir
):
    row = dict(
        feed_id=1,
        data_key="k",
        data_hash="a",
        person_id=1,
        load_time=datetime(2022, 7, 1),
    )
    write_tables(data_dir, fact_contact=[], contact_feed=[row, {"feed_id": 2}])
    stream_contact_loads(spark, data_dir, mart_dir)
    mart.table("fact_contact").overwrite(
        mart.read("fact_contact").replace(1, 7, "person_id")
    )
    write_tables(
        data_dir,
        contact_feed=[row, {"feed_id": 2}, {**row, "feed_id": 3, "data_key": "new"}],
    )
    facts_df = stream_contact_loads(spark, data_dir, mart_dir).orderBy("data_key")
    assert facts_df.select("data_key", "person_id").collect() == [
        (None, None),
        ("k", 7),
        ("new", 1),
    ]


def test_new_file_with_old_modification_time_is_not_skipped(spark, data_dir, mart_dir):
    row = {"load_time": datetime(2022, 7, 1)}
    write_tables(data_dir, contact_feed=[{**row, "feed_id": 1}])
    stream_feed_volume(spark, data_dir, mart_dir)
    existing_files = set(Path(data_dir).glob("*/*"))
    write_tables(data_dir, contact_feed=[{**row, "feed_id": 2}])
    (new_file,) = set(Path(data_dir).glob("*/*")) - existing_files
    os.utime(new_file, (10**9, 10**9))
    assert column(stream_feed_volume(spark, data_dir, mart_dir), "deliveries") == [2]


def test_unmatched_contact_is_staged_exactly_once_when_person_arrives(
    spark, mart, data_dir, mart_dir
):
    contacts = [
        dict(feed_id=row_id, person_id=1, contact_id=row_id) for row_id in (1, 2, 3)
    ]
    write_tables(data_dir, dim_person=[{"person_id": 1}], contact_feed=contacts)
    stream_contact_lookup(spark, data_dir, mart_dir)
    assert column(mart.read("parked_contacts"), "feed_id") == [2, 3]

    write_tables(data_dir, dim_person=[{"person_id": 2}])
    with killed_before_writing("parked_contacts"):
        stream_contact_lookup(spark, data_dir, mart_dir)
    stream_contact_lookup(spark, data_dir, mart_dir)
    assert column(mart.read("staged_contacts"), "feed_id") == [1, 2]
    assert column(mart.read("parked_contacts"), "feed_id") == [3]

"""Tests for table storage, mart name resolution and scratch directories."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import ParseException

from starloom import Layout, Mart
from starloom.sources import mart as marts
from starloom.sources.layouts import DATE, ID, STRING, columns
from starloom.sources.mart import MissingTable
from starloom.sources.scratch import ScratchDirectory, shared_folder
from tests.stops import killed_before_writing
from tests.support import column, write_tables

LAYOUT = Layout(columns(id=ID, valid_to=DATE), identity="id", closed_by="valid_to")
BUCKETED_LAYOUT = replace(LAYOUT, spread_by="id", buckets=4)


def create_rows_df(spark, *ids):
    """Create one row per ID. Odd IDs are open (null valid_to) and even IDs are closed."""
    ids_df = spark.sql(f"SELECT explode(array({', '.join(map(str, ids))})) AS id")
    return ids_df.selectExpr(
        "id", "if(id % 2 = 0, DATE '2022-01-01', NULL) AS valid_to"
    )


def test_layout_rejects_unknown_columns():
    with pytest.raises(ValueError, match="no column created, until"):
        Layout(columns(id=ID), "id", {"created": ":run_time"}, "until")


def test_interrupted_write_leaves_rows_and_marks_unchanged(spark, mart):
    table = mart.create("things", LAYOUT, create_rows_df(spark, 1, 2))
    with killed_before_writing("things"):
        table.overwrite(create_rows_df(spark, 3), marks={"done": True})
    assert column(mart.read("things"), "id") == [1, 2]
    assert mart.table("things").marks == {}


def test_overwrite_with_multiple_dataframes_is_atomic(spark, mart):
    table = mart.create("things", LAYOUT, create_rows_df(spark, 1))
    with pytest.raises(Exception, match="bad piece"):
        table.overwrite(
            create_rows_df(spark, 3),
            create_rows_df(spark, "bigint(raise_error('bad piece'))"),
        )
    assert column(mart.read("things"), "id") == [1]


def test_read_snapshot_is_isolated_from_later_write(spark, mart):
    table = mart.create("things", LAYOUT, create_rows_df(spark, 1, 2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("id = 1"))
    assert (column(snapshot_df, "id"), column(mart.read("things"), "id")) == (
        [1, 2],
        [1],
    )


def test_conflicting_write_fails_and_preserves_first_commit(spark, mart):
    mart.create("things", LAYOUT)
    first_writer = mart.table("things")
    second_writer = mart.table("things")
    first_writer.append(create_rows_df(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.append(create_rows_df(spark, 3))
    assert column(mart.read("things"), "id") == [1]


def test_ids_of_deleted_rows_are_not_reused(spark, mart):
    mart.create("things", LAYOUT, create_rows_df(spark, 1, 9)).overwrite(
        create_rows_df(spark, 1)
    )
    assert mart.table("things").last_id() == 9


def test_open_partitions_exclude_closed_rows(spark, mart):
    table = mart.create("things", LAYOUT, create_rows_df(spark, 1, 2, 3))
    part = table.part(LAYOUT.partitions(open_only=True))
    assert column(part.rows, "id") == [1, 3]
    table.overwrite(create_rows_df(spark, 5), keeping=part.rest)
    assert column(table.read(), "id") == [2, 5]


def test_added_column_is_null_in_existing_rows(spark, mart):
    mart.create("things", LAYOUT, create_rows_df(spark, 2)).add_columns(
        note=STRING, id=STRING
    )
    assert mart.read("things").collect() == [(2, date(2022, 1, 1), None)]


def test_compaction_preserves_rows_and_marks_and_leaves_old_folders_unused(spark, mart):
    table = mart.create("things", LAYOUT, create_rows_df(spark, 1, 2))
    table.append(create_rows_df(spark, 3), {"done": True})
    assert mart.unused_folders() == []
    old_folders = {folder.rpartition("/")[0] for folder in table.folders}
    table.compact()
    assert set(mart.unused_folders()) == old_folders
    assert (column(table.read(), "id"), table.marks) == ([1, 2, 3], {"done": True})


def test_bucket_pruning_keeps_matching_rows_for_any_bucket_count(spark, mart):
    table = mart.create("things", BUCKETED_LAYOUT, create_rows_df(spark, *range(40)))
    for num_buckets in (None, 16):
        table.compact(num_buckets)
        part = table.part(
            table.partitions_of(table.read().filter("id = 7").select("id"))
        )
        assert 7 in column(part.rows, "id")
        assert part.rows.count() < 20
        assert column(part.rows.union(table.read(part.rest)), "id") == list(range(40))


def test_current_state_uses_highest_numbered_valid_state_file(spark, mart, mart_dir):
    mart.create("things", LAYOUT, create_rows_df(spark, 1)).append(
        create_rows_df(spark, 3)
    )
    states_dir = Path(mart_dir, "tables", "things", "states")
    (states_dir / "0000000001.json").unlink()
    assert column(mart.read("things"), "id") == [1, 3]
    for invalid_filename in (
        "notes.txt",
        "9999999999.json.bak",
        "copy of 0000000002.json",
    ):
        (states_dir / invalid_filename).touch()
    mart.table("things").append(create_rows_df(spark, 5))
    assert column(mart.read("things"), "id") == [1, 3, 5]


def test_published_table_reflects_every_write(spark, mart, data_dir, mart_dir):
    mart.create("things", BUCKETED_LAYOUT)
    mart.publish("things", "shown")
    assert spark.table("shown.things").collect() == []
    table = Mart(spark, data_dir, mart_dir).table("things")
    table.append(create_rows_df(spark, 1, 3))
    snapshot_df = spark.sql("SELECT * FROM shown.things")
    table.add_columns(note=STRING)
    table.append(create_rows_df(spark, 5).selectExpr("*", "'new' AS note"))
    assert sorted(snapshot_df.collect()) == [(1, None), (3, None)]
    assert sorted(spark.table("shown.things").collect()) == [
        (1, None, None),
        (3, None, None),
        (5, None, "new"),
    ]


def test_reading_mart_does_not_require_shared_folder(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        marts, "shared_folder", lambda spark: pytest.fail("asked for the shared folder")
    )
    write_tables(data_dir, hist_person=[{"person_id": 1}])
    assert (
        Mart(spark, data_dir)
        .query("WITH own AS (FROM hist_person) SELECT * FROM own")
        .count()
        == 1
    )


def test_qualified_names_are_independent_copies_of_input_table(spark, mart, data_dir):
    write_tables(data_dir, hist_person=[{"person_id": 1}, {"person_id": 2}])
    mart.table("audit.hist_person").overwrite(
        mart.read("audit.hist_person").filter("person_id = 1")
    )
    assert column(mart.read("Audit.HIST_PERSON"), "person_id") == [1]
    assert column(mart.read("legal.hist_person"), "person_id") == [1, 2]
    assert column(Mart(spark, data_dir).read("audit.hist_person"), "person_id") == [
        1,
        2,
    ]


@pytest.mark.parametrize(
    "name", ["../outside", "/outside", "..", "", "a b*", "_hidden"]
)
def test_table_name_cannot_escape_mart_directory(spark, mart, mart_dir, name):
    mart.create(name, LAYOUT, create_rows_df(spark, 1))
    assert column(mart.read(name), "id") == [1]
    assert len(list(Path(mart_dir).glob("tables/*/states/*.json"))) == 1


def test_unknown_table_name_falls_back_to_spark_catalog(spark, mart):
    with pytest.raises(MissingTable):
        mart.read("catalog_rows")
    spark.range(2).createTempView("catalog_rows")
    assert (
        mart.read("catalog_rows").count()
        == mart.query("SELECT * FROM catalog_rows").count()
        == 2
    )
    spark.catalog.dropTempView("catalog_rows")


def test_query_resolves_stored_and_input_tables_and_ignores_literals_and_comments(
    spark, mart, data_dir
):
    write_tables(data_dir, hist_person=[{"person_id": 1}, {"person_id": 2}])
    mart.create("my.things", LAYOUT, create_rows_df(spark, 1))
    result_df = mart.query(
        """WITH wanted AS (SELECT id FROM MY.Things) -- it's not my.things that this comment reads
           SELECT hist_person.person_id, '{my.things}' FROM hist_person JOIN wanted ON id = person_id;"""
    )
    assert result_df.collect() == [(1, "{my.things}")]
    assert spark.catalog.listTables() == []


def test_column_name_may_match_table_name(mart, data_dir):
    write_tables(data_dir, hist_person=[{"person_id": 1}])
    result_df = mart.query(
        "SELECT h.hist_person FROM (SELECT person_id AS hist_person FROM landing.hist_person) h"
    )
    assert result_df.collect() == [(1,)]


@pytest.mark.parametrize(
    "query",
    [
        "SELECT feed_id FROM landing.person_feed WHERE person_feed.platform_id > 0",
        "SELECT person_feed.* FROM landing.person_feed",
        "SELECT crm.* FROM crm.crm_feed crm",
        "SELECT * FROM `landing`.`person_feed`",
        "SELECT landing.person_feed.*, '🙂' FROM Landing . person_feed WHERE landing.person_feed.platform_id > 0",
        "SELECT one.* FROM a.person_feed one JOIN b.person_feed ON one.feed_id = b.person_feed.feed_id",
        "WITH person_feed AS (SELECT 9 AS feed_id) FROM landing.person_feed p ANTI JOIN person_feed USING (feed_id)",
        "SELECT * FROM crm_feed WHERE feed_id IN (SELECT person_feed.feed_id FROM x.y.person_feed)",
    ],
)
def test_query_follows_spark_identifier_resolution(mart, data_dir, query):
    write_tables(
        data_dir,
        person_feed=[{"feed_id": 1, "platform_id": 2}],
        crm_feed=[{"feed_id": 1}],
    )
    assert column(mart.query(query), "feed_id") == [1]


def test_query_rejects_sql_commands(mart):
    with pytest.raises(ParseException):
        mart.query("DROP TABLE things")


def test_scratch_directory_is_removed_on_success_and_retained_on_error(spark):
    with ScratchDirectory(spark) as scratch:
        (removed_file,) = scratch.store(create_rows_df(spark, 1)).inputFiles()
    with pytest.raises(KeyError), ScratchDirectory(spark) as scratch:
        (retained_file,) = scratch.store(create_rows_df(spark, 1)).inputFiles()
        raise KeyError
    assert [
        Path(urlparse(file).path).exists() for file in (removed_file, retained_file)
    ] == [False, True]
    assert urlparse(retained_file).path.startswith(urlparse(shared_folder(spark)).path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)

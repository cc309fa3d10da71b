"""Tests for running registered loads."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from starloom import Mart, Runner, SourceColumn, SourceSpec
from starloom.execution import run_concurrently
from starloom.jobs.deployment.rollout import deploy_register_and_load
from starloom.jobs.model import CONTACT, CONTACT_FEED, PERSON, PERSON_FEED, RUN_TIME
from starloom.jobs.runs.registered import (
    log_load_times,
    preview_registered_loads,
    resume_enabled_loads,
    run_aggregate_loads,
    run_dimension_loads,
    run_fact_loads,
)
from starloom.operators.scd import SCD_STEPS
from starloom.plans.runlog import SUCCEEDED, RunLog, format_error, now
from starloom.sources.layouts import LAYOUTS
from starloom.sources.mart import MissingTable
from tests.stepwise import ReferenceTable
from tests.stops import run_with_crashes
from tests.support import (
    assert_same_rows,
    column,
    read_records,
    records,
    run_sql,
    mask_generated_ids,
    write_registry,
    write_tables,
)

DEFAULTS = {
    "viewable": True,
    "viewable_contact": True,
    "created_at": RUN_TIME,
    "valid_from": RUN_TIME.date(),
}


class ReferenceRunner:
    """Runs registered loads without Spark, mapping sources in DuckDB and applying SCD steps row by row."""

    def __init__(self, input_dir, registry_dir=None):
        self.folder = input_dir
        self.registry_folder = registry_dir or input_dir
        self.tables, self.archived = {}, defaultdict(list)

    def run(self, group, condition="true"):
        """Run a group and return (source id, load order, succeeded, target row count, open row count) per load."""
        loads = run_sql(
            self.registry_folder,
            f"""FROM ctrl_source JOIN ctrl_target USING (target_id)
                WHERE target_type = '{group}' AND scd_type BETWEEN 1 AND 6 AND {condition}
                ORDER BY process_priority NULLS LAST, target_id, source_id""",
        )
        return [
            (load["source_id"], order, *self._load(load))
            for order, load in enumerate(loads.to_pylist(), start=1)
        ]

    def assert_equals(self, mart):
        for name, expected in self.tables.items():
            id_col = mart.table(name).layout.identity
            max_id = max(
                row[id_col]
                for row in read_records(self.folder, name.rpartition(".")[2])
            )
            assert_same_rows(
                mask_generated_ids(mart.read(name), id_col, max_id), expected.rows, name
            )
        for name, archived_rows in self.archived.items():
            history_df = mart.read(name)
            base_name = name.rpartition(".")[2]
            existing_rows = (
                read_records(self.folder, base_name)
                if base_name == "hist_person"
                else []
            )
            # Skip the id column: the reference implementation does not assign ids to inserted rows.
            columns = history_df.columns[1:]
            expected = [
                {column: row[column] for column in columns}
                for row in existing_rows + archived_rows
            ]
            assert_same_rows(history_df.select(columns), expected, name)

    def _load(self, load):
        try:
            feed = run_sql(self.folder, self._mapping(load)).to_pylist()
        except duckdb.Error:
            return False, None, None
        name = load["target_data"]
        base_name = load["target_data"].rpartition(".")[2]
        if name not in self.tables:
            columns = LAYOUTS[base_name].schema.names
            time_col = json.loads(load["ctrl_field"])["DATA_TIME_FIELD"]
            self.tables[name] = ReferenceTable(
                read_records(self.folder, base_name), columns, time_col
            )
        table = self.tables[name]
        table.archived.clear()
        table.load(SCD_STEPS[load["scd_type"]], feed, DEFAULTS)
        if table.archived:
            self.archived[load["history_data"]] += table.archived
        return True, len(table.rows), sum(row["valid_to"] is None for row in table.rows)

    def _mapping(self, load):
        def build_expr(field, rule):
            sql = rule["FIELD_TRANS"].replace("?", rule["FIELD_NAME"]) if rule else ""
            return f"{sql or field['FIELD_NAME']} AS {field['FIELD_NAME'].lower()}"

        def parse_fields(fields_json):
            fields = json.loads(fields_json or "[]")
            return [
                field
                for field in fields
                if field["FIELD_TRANS"].upper() not in ("IDENTITY", "AUTOINCREMENT")
            ]

        data = parse_fields(load["data_field"])
        meta = parse_fields(load["meta_field"])
        rules = load["field_map"] or "{}"
        source_exprs = ", ".join(
            build_expr(field, json.loads(rules).get(field["FIELD_NAME"]))
            for field in data
        )
        target_exprs = ", ".join(build_expr(field, field) for field in data + meta)
        relation = (
            f"({load['transformation']})"
            if load["transformation"]
            else load["source_data"].rpartition(".")[2]
        )
        return f"SELECT feed_id, {target_exprs} FROM (SELECT feed_id, {source_exprs} FROM {relation})"


@pytest.mark.parametrize(
    ("job", "group"), [(run_dimension_loads, "DIM"), (run_fact_loads, "FACT")]
)
def test_load_group_matches_reference(spark, sample_dir, mart_dir, job, group):
    outcomes_df = job(spark, sample_dir, mart_dir)
    expected = ReferenceRunner(sample_dir)
    actual_df = outcomes_df.select(
        "source_id", "load_order", "succeeded", "target_rows", "open_rows"
    )
    assert actual_df.collect() == expected.run(group)

    mart = Mart(spark, sample_dir, mart_dir)
    expected.assert_equals(mart)
    existing_event_ids = [
        event["event_id"] for event in read_records(sample_dir, "ctrl_log")
    ]
    new_events_df = mart.read("ctrl_log").filter(
        f"event_id > {max(existing_event_ids)}"
    )
    assert column(new_events_df, "event_message") == column(outcomes_df, "message")
    assert (
        len(set(column(mart.read("ctrl_log"), "event_id")))
        == len(existing_event_ids) + outcomes_df.count()
    )
    assert expected.archived or group == "FACT"


def test_preview_matches_run_and_log_records_load_end_times(
    spark, sample_dir, mart_dir
):
    previews = preview_registered_loads(spark, sample_dir, mart_dir).collect()
    start_time = now()
    events = {
        event.source_id: event
        for event in log_load_times(spark, sample_dir, mart_dir).collect()
    }
    assert events.keys() == {preview.source_id for preview in previews}
    groups = {
        row["target_id"]: row["target_type"]
        for row in read_records(sample_dir, "ctrl_target")
    }
    last_end_times = defaultdict(lambda: start_time)
    for preview in previews:
        event = events[preview.source_id]
        expected_message = f"{preview.inserted} inserted, {preview.overwritten} overwritten, {preview.closed} closed"
        assert event.event_status == ("FAILED" if preview.error else "SUCCEEDED")
        assert preview.error or event.event_message == expected_message
        assert (
            start_time
            < event.run_started_at
            < event.event_time
            <= event.run_ended_at
            < now()
        )
        assert event.event_time > last_end_times[event.target_data]
        last_end_times[event.target_data] = event.event_time
    by_time = sorted(previews, key=lambda preview: events[preview.source_id].event_time)
    assert [groups[preview.target_id] for preview in by_time] == [
        groups[preview.target_id] for preview in previews
    ]


def test_resumed_run_matches_uninterrupted_run(spark, sample_dir, mart_dir):
    report = resume_enabled_loads(spark, sample_dir, mart_dir).collect()
    expected = ReferenceRunner(sample_dir)
    loads = expected.run("DIM", "source_enabled") + expected.run(
        "FACT", "source_enabled"
    )
    expected.assert_equals(Mart(spark, sample_dir, mart_dir))

    succeeded = {source_id: has_succeeded for source_id, _, has_succeeded, *_ in loads}
    sources = read_records(sample_dir, "ctrl_source")
    for target in report:
        statuses = [
            succeeded.get(source["source_id"])
            for source in sources
            if source["target_id"] == target.target_id
        ]
        counts = (
            target.loads_done,
            target.loads_failed,
            target.loads_skipped,
            target.log_rows,
        )
        assert counts == tuple(map(statuses.count, (True, False, None, False)))
        if target.loads_done:
            assert target.target_rows == len(expected.tables[target.target_data].rows)
    assert sum(target.loads_done + target.loads_failed for target in report) == len(
        loads
    )


def test_deployment_runs_loads_from_updated_registry(
    spark, sample_dir, mart_dir, data_dir
):
    result_df = deploy_register_and_load(spark, sample_dir, mart_dir)
    mart = Mart(spark, sample_dir, mart_dir)
    registry = {
        name: records(mart.read(name)) for name in ("ctrl_target", "ctrl_source")
    }
    assert all(
        any(entry["request_id"] for entry in entries) for entries in registry.values()
    )
    expected = ReferenceRunner(sample_dir, write_tables(data_dir, **registry))
    expected.run("DIM")
    expected.run("FACT")
    expected.assert_equals(mart)
    row_counts = dict(result_df.groupBy("target_data").count().collect())
    assert {
        name: len(table.rows) for name, table in expected.tables.items()
    }.items() <= row_counts.items()


@pytest.fixture
def small_mart(mart, data_dir):
    """Return a mart where source 1 fails, 2 and 3 load the same target in order, and 4 copies it to another."""
    upstream = replace(PERSON, name="a.dim_person", priority="10")
    copy = replace(PERSON, name="b.dim_person", priority="2")
    updates = SourceSpec(
        "person_feed",
        {name: SourceColumn("", "'second'") for name in ("title", "data_hash")},
    )
    loads = [
        (upstream, SourceSpec("no_feed")),
        (upstream, PERSON_FEED),
        (upstream, updates),
        (copy, SourceSpec(upstream.name)),
    ]
    write_registry(data_dir, *loads)
    feed = [
        dict(
            feed_id=1,
            data_key="k",
            data_hash="h",
            title="first",
            load_time=datetime(2022, 7, 1),
        ),
        {"feed_id": 2},
    ]
    write_tables(data_dir, dim_person=[], person_feed=feed)
    return mart


def assert_ran_once(mart):
    assert column(mart.read("a.dim_person"), "title") == [None, "second", "second"]
    assert column(mart.read("b.dim_person"), "title") == [None, "second", "second"]
    assert column(mart.read("ctrl_log"), "event_status") == [
        "FAILED",
        "SUCCEEDED",
        "SUCCEEDED",
        "SUCCEEDED",
    ]


def test_load_reads_upstream_results_despite_earlier_failure(small_mart):
    outcomes = Runner(small_mart).run_group("DIM").collect()
    assert [(row.source_id, row.target_rows) for row in outcomes] == [
        (1, None),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert outcomes[0].message == "MissingTable: table no_feed does not exist"
    assert_ran_once(small_mart)


@pytest.mark.parametrize(
    "query", ["SELECT dim_person.* FROM `a`.`dim_person`", "FROM (FROM a.dim_person) a"]
)
def test_query_source_waits_for_upstream_load_and_invalid_query_fails_in_isolation(
    mart, data_dir, query
):
    upstream = replace(PERSON, name="a.dim_person")
    downstream = replace(PERSON, name="b.dim_person", priority="2")
    query_loads = [
        (downstream, SourceSpec("view", query=sql))
        for sql in (query, "SELECT FROM WHERE (")
    ]
    write_registry(data_dir, (upstream, PERSON_FEED), *query_loads)
    write_tables(data_dir, dim_person=[], person_feed=[{"feed_id": 1}])
    assert [row.target_rows for row in Runner(mart).run_group("DIM").collect()] == [
        1,
        1,
        None,
    ]


def test_rerun_recovers_from_crash_before_each_write(
    spark, small_mart, data_dir, mart_dir
):
    outcomes = run_with_crashes(
        lambda: run_dimension_loads(spark, data_dir, mart_dir)
    ).collect()
    assert [row.target_rows for row in outcomes] == [None, 2, 3, 3]
    assert_ran_once(small_mart)


def test_resume_job_loads_and_logs_once_despite_crash_before_each_write(
    spark, small_mart, data_dir, mart_dir
):
    report_df = run_with_crashes(
        lambda: resume_enabled_loads(spark, data_dir, mart_dir)
    )
    assert sorted(report_df.collect()) == [
        (0, "a.dim_person", 2, 1, 0, 1, 3),
        (1, "b.dim_person", 1, 0, 0, 0, 3),
    ]
    assert column(small_mart.read("b.dim_person"), "title") == [
        None,
        "second",
        "second",
    ]
    assert column(small_mart.read("ctrl_log"), "event_status") == ["FAILED"]


def test_aggregate_refresh_drops_empty_groups_without_duplicating_null_groups(
    spark, data_dir, mart_dir
):
    def write_feed_row(feed_id, key, day, score):
        row = dict(
            feed_id=feed_id,
            data_key=key,
            data_hash=str(feed_id),
            relationship_score=score,
        )
        write_tables(
            data_dir,
            fact_contact=[],
            contact_feed=[{**row, "business_run_date": date(2022, 7, day)}],
        )

    def run_rollups():
        rows = run_aggregate_loads(spark, data_dir, mart_dir).collect()
        return sorted(
            (row.target_data, row.period_start.day, *row[2:6]) for row in rows
        )

    write_feed_row(1, "a", 2, 0.5)
    write_feed_row(2, "b", 3, float("nan"))
    monthly_row = ("contact_month", 1, None, 2, 1, 0.5)
    assert run_rollups() == [
        ("contact_day", 2, None, 1, 1, 0.5),
        ("contact_day", 3, None, 1, 0, None),
        monthly_row,
    ]
    write_feed_row(3, "b", 2, 1.5)
    assert run_rollups() == [("contact_day", 2, None, 2, 1, 0.5), monthly_row]


def test_priorities_sort_as_strings_unless_numeric_priority_is_set(small_mart):
    by_string, by_number = (
        Runner(small_mart, numeric_priority=numeric).loads("DIM")
        for numeric in (False, True)
    )
    assert [load.source.id for load in by_string] == [1, 2, 3, 4]
    assert [load.source.id for load in by_number] == [4, 1, 2, 3]


@pytest.mark.parametrize("mode", ["DEBUG", "work", ""])
def test_non_work_modes_are_dry_runs(spark, small_mart, data_dir, mart_dir, mode):
    assert (
        column(run_dimension_loads(spark, data_dir, mart_dir, mode=mode), "step")
        == ["upsert"] * 4
    )
    assert not Path(mart_dir).exists()


def test_preview_uses_simulated_results_of_earlier_loads(
    spark, small_mart, data_dir, mart_dir
):
    previews = preview_registered_loads(spark, data_dir, mart_dir).collect()
    assert [(row.inserted, row.overwritten) for row in previews] == [
        (None, None),
        (2, 0),
        (1, 1),
        (3, 0),
    ]
    assert [row.error for row in previews] == [
        "MissingTable: table no_feed does not exist",
        None,
        None,
        None,
    ]
    assert not Path(mart_dir).exists()


def test_preview_reports_missing_history_table_or_column(spark, data_dir):
    no_table_spec = replace(PERSON, scd_type=4, history_table=None)
    no_column_spec = replace(CONTACT, scd_type=3)
    write_registry(
        data_dir, (no_table_spec, PERSON_FEED), (no_column_spec, CONTACT_FEED)
    )
    write_tables(
        data_dir,
        **dict.fromkeys(
            ("dim_person", "fact_contact", "person_feed", "contact_feed"), []
        ),
    )
    assert [
        "history" in row.error
        for row in preview_registered_loads(spark, data_dir).collect()
    ] == [True, True]


def test_missing_registry_is_logged_and_aborts_run(mart):
    with pytest.raises(MissingTable):
        Runner(mart).run_group("DIM")
    assert column(mart.read("ctrl_log"), "event_message") == [
        "MissingTable: table ctrl_target does not exist"
    ]


def test_format_error_reports_root_cause_of_java_error(spark):
    java = spark._jvm.java.lang
    wrapped_error = java.RuntimeException(
        "two stages failed:", java.RuntimeException("no such title\nin this plan")
    )
    assert (
        format_error(Py4JJavaError("call failed", wrapped_error))
        == "Py4JJavaError: no such title"
    )


def test_run_log_supports_concurrent_writers(spark, mart):
    run_concurrently(
        spark,
        *(
            partial(RunLog(mart).add, SUCCEEDED, message, "INTO things")
            for message in "abcd"
        ),
    )
    log_df = mart.read("ctrl_log")
    assert (column(log_df, "event_id"), column(log_df, "event_message")) == (
        [1, 2, 3, 4],
        list("abcd"),
    )

"""Tests for the tables that jobs write to the mart and for job behavior on reruns."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from starloom import Mart, register
from starloom.jobs.catalog import discover_jobs, get_expected_sql
from starloom.jobs.model import CONTACT, PERSON, PERSON_FEED
from starloom.plans.registry import apply_source_requests
from starloom.sources.layouts import LAYOUTS
from tests.stops import killed_before_writing
from tests.support import assert_same_rows, column, read_records, records, write_tables

JOBS = discover_jobs()


@pytest.fixture
def awkward_mart(spark, awkward_dir, mart_dir):
    return Mart(spark, awkward_dir, mart_dir)


def run(mart, job_name, **job_params):
    return JOBS[job_name](mart.spark, mart.data_dir, mart.folder, **job_params)


@pytest.mark.parametrize(
    "name",
    [
        "build_dim_date",
        "load_daily_contact_summary",
        "load_person_derived_keys",
        "load_person_with_deletes",
        "refresh_dim_organization",
        "register_sources",
        "register_targets",
        "upsert_contacts_unconditional",
    ],
)
def test_job_is_idempotent(awkward_mart, name):
    assert_same_rows(records(run(awkward_mart, name)), run(awkward_mart, name))


@pytest.mark.parametrize(
    ("name", "finding"),
    [
        ("infer_missing_persons", "true"),
        ("repair_version_chains", "outcome IN ('dropped', 'repaired')"),
        ("repoint_contacts", "true"),
    ],
)
def test_repair_job_finds_no_issues_on_rerun(awkward_mart, name, finding):
    assert [run(awkward_mart, name).filter(finding).isEmpty() for _ in range(2)] == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_expected_sql(job)]
)
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_counts = {
        "approx_feed_profile": 1,
        "approx_merge_size": 2,
        "publish_mart_tables": 10,
    }
    options = {"database": "empty_mart"} if name == "publish_mart_tables" else {}
    assert JOBS[name](spark, empty_dir, **options).count() == expected_counts.get(
        name, 0
    )


def test_setup_resets_populated_mart(awkward_mart):
    run(awkward_mart, "populate_empty_mart")
    assert column(awkward_mart.read("ctrl_log"), "event_status") == ["SUCCEEDED"] * 2
    row_counts = dict(run(awkward_mart, "setup_mart").collect())
    assert {name for name, count in row_counts.items() if count} == {
        "dim_date",
        "dim_platform",
        "dim_organization",
    }
    assert all(awkward_mart.table(name).layout == LAYOUTS[name] for name in row_counts)


def test_date_dimension_covers_requested_range(awkward_mart):
    run(awkward_mart, "build_dim_date", start=date(2020, 12, 31), days=4)
    first, _, _, last = sorted(awkward_mart.read("dim_date").collect())
    assert first == (date(2020, 12, 31), 2020, 12, "Dec", 31, "4", 53, 366)
    assert last == (date(2021, 1, 3), 2021, 1, "Jan", 3, "0", 53, 3)


def test_incremental_replay_matches_full_replay(spark, awkward_mart, awkward_dir):
    run(awkward_mart, "replay_person_days", through=date(2022, 7, 4))
    run(awkward_mart, "replay_person_days")
    incremental_df = run(awkward_mart, "replay_person_days")
    full_df = JOBS["replay_person_days"](spark, awkward_dir)
    assert_same_rows(incremental_df.drop("person_id"), full_df.drop("person_id"))


def test_validation_stores_each_distinct_row_once_with_all_columns(awkward_mart):
    run(awkward_mart, "validate_contact_feed")
    run(awkward_mart, "validate_contact_feed")
    accepted_df, quarantined_df = map(
        awkward_mart.read, ("accepted_contacts", "quarantined_contacts")
    )
    assert set(column(accepted_df, "verdict")) == {"accepted"}
    assert "accepted" not in column(quarantined_df, "verdict")
    stored_df = accepted_df.union(quarantined_df).drop("verdict", "copies")
    assert_same_rows(stored_df, awkward_mart.read("contact_feed").distinct())


def test_member_upsert_rejects_failed_lookups_and_writes_valid_rows(awkward_mart):
    outcomes_df = run(awkward_mart, "upsert_members_with_lookup")
    assert column(awkward_mart.read("rejected_members"), "data_key") == column(
        outcomes_df.filter("rows_written = 0"), "data_key"
    )
    current_df = awkward_mart.read("dim_person").filter("valid_to IS NULL")
    counts = Counter(
        current_df.select("data_key", "platform_id", "organization_id").collect()
    )
    written_rows = outcomes_df.filter("rows_written > 0").collect()
    assert written_rows
    assert all(
        counts[row.data_key, row.platform_id, row.organization_id] == row.rows_written
        for row in written_rows
    )


def test_conflicting_feed_is_rejected_and_logged(awkward_mart):
    initial_log_df = awkward_mart.read("ctrl_log")
    run(awkward_mart, "duplicate_source_keys")
    assert column(
        awkward_mart.read("ctrl_log").exceptAll(initial_log_df), "event_status"
    ) == ["FAILED"]
    assert not awkward_mart.table("fact_contact").is_stored


def test_non_conflicting_duplicates_are_loaded_once(mart, data_dir):
    write_tables(
        data_dir, fact_contact=[], contact_feed=[{"feed_id": 1, "data_key": "k"}] * 2
    )
    assert column(run(mart, "duplicate_source_keys"), "effect") == ["double_insert"]
    assert column(mart.read("fact_contact"), "data_key") == ["k"]


def test_removed_ids_map_to_surviving_id_across_compactions(mart, data_dir):
    def make_version(person_id):
        day = date(2022, 7, person_id)
        return dict(
            person_id=person_id,
            data_key="k",
            data_hash="h",
            valid_from=day,
            valid_to=day,
        )

    write_tables(
        data_dir,
        dim_person=[make_version(1), make_version(2)],
        hist_person=[make_version(3)],
    )
    run(mart, "compact_person_versions")
    mart.table("dim_person").append(
        mart.read("hist_person").selectExpr("*", "NULL AS history")
    )
    run(mart, "compact_person_versions")
    assert sorted(mart.read("person_id_map").collect()) == [(1, 3), (2, 3)]
    compacted_df = mart.read("dim_person").select("person_id", "valid_from", "valid_to")
    assert compacted_df.collect() == [(3, date(2022, 7, 1), date(2022, 7, 3))]


def test_fact_foreign_keys_are_remapped_after_repair_drops_version(mart, data_dir):
    duplicates = [
        dict(person_id=person_id, data_key="k", valid_from=date(2022, 7, 1))
        for person_id in (1, 2)
    ]
    write_tables(
        data_dir,
        dim_person=duplicates,
        fact_contact=[dict(person_contact_id=1, person_id=1, contact_id=2)],
    )
    run(mart, "repair_version_chains")
    run(mart, "remap_compacted_contacts")
    assert mart.read("fact_contact").select("person_id", "contact_id").collect() == [
        (2, 2)
    ]


def test_published_tables_are_queryable_with_sql_before_and_after_loads(
    spark, mart, data_dir
):
    load_ts = datetime(2022, 7, 5)
    write_tables(
        data_dir,
        dim_person=[
            dict(person_id=1, data_key="k", data_hash="a"),
            dict(person_id=2, valid_to=load_ts.date()),
        ],
        person_feed=[
            dict(feed_id=1, data_key="k", data_hash="b", load_time=load_ts),
            dict(feed_id=2, data_hash="c"),
        ],
        fact_contact=[],
        contact_feed=[{"feed_id": 1}],
        ref_platform=[{"platform_id": 1}] * 2,
        ref_organization=[],
    )
    table_stats = {
        row[:2]: row[2:]
        for row in run(mart, "publish_mart_tables", database="star").collect()
    }
    person_cols, fact_cols = (
        ",".join(sorted(LAYOUTS[name].schema.names))
        for name in ("dim_person", "fact_contact")
    )
    static_counts = {"dim_platform": 2, "dim_organization": 0, "dim_date": 365}
    assert table_stats == {
        ("before", "dim_person"): (2, 1, 1, None, person_cols),
        ("after", "dim_person"): (3, 2, 2, load_ts, person_cols),
        ("before", "fact_contact"): (0, 0, 0, None, fact_cols),
        ("after", "fact_contact"): (1, 1, 0, None, fact_cols),
        **{
            (stage, name): (n, *[None] * 4)
            for stage in ("before", "after")
            for name, n in static_counts.items()
        },
    }
    assert_same_rows(
        spark.sql("SELECT * FROM star.dim_person"), mart.read("dim_person")
    )


def test_added_field_is_loaded_for_changed_rows_and_backfilled_for_unchanged_rows(
    mart, data_dir
):
    def make_person(person_id, key, **values):
        return dict(
            person_id=person_id,
            data_key=key,
            data_hash="h",
            valid_from=date(2022, 1, 1),
            **values,
        )

    changed_at = datetime(2022, 7, 5)
    members = [
        (" SAME ", "h"),
        ("changed", "new"),
        ("unknown", "h"),
        ("  ", "h"),
        (None, "h"),
    ]
    write_tables(
        data_dir,
        dim_person=[
            make_person(1, "same"),
            make_person(2, "same", valid_to=date(2022, 2, 1)),
            make_person(3, "changed"),
        ],
        hist_person=[make_person(1, "same")],
        crm_feed=[
            dict(
                feed_id=i,
                member_ref=key,
                fingerprint=data_hash,
                employer_name=f"firm {i}",
                changed_at=changed_at,
            )
            for i, (key, data_hash) in enumerate(members)
        ],
    )
    result_df = run(mart, "add_target_field").selectExpr(
        "stored_in", "old_id", "employer_name", "day(load_time)"
    )
    assert result_df.orderBy("stored_in", "old_id").collect() == [
        ("dim_person", None, "firm 2", 5),
        ("dim_person", 1, "firm 0", None),
        ("dim_person", 2, None, None),
        ("dim_person", 3, "firm 1", 5),
        ("hist_person", 1, None, None),
        ("hist_person", 3, None, None),
    ]
    (target_entry,) = mart.read("ctrl_target").collect()
    assert "employer_name" in target_entry.data_field
    assert column(mart.read("ctrl_log"), "event_status") == ["SUCCEEDED"]


def test_rollback_restores_rows_and_repairs_facts_after_crash(mart, data_dir):
    earlier = datetime(2022, 3, 9)
    cutoff = datetime(2022, 3, 10)
    write_tables(
        data_dir,
        dim_person=[
            dict(
                person_id=1,
                data_key="a",
                title="closed",
                load_time=earlier,
                valid_to=earlier.date(),
            ),
            dict(person_id=2, data_key="a", created_at=cutoff),
            dict(person_id=3, data_key="b", created_at=cutoff),
            dict(
                person_id=4,
                title="new",
                load_time=cutoff,
                history=[dict(title="embedded", load_time=earlier)],
            ),
            dict(person_id=5, title="new", load_time=cutoff),
        ],
        hist_person=[
            dict(person_id=4, title="archived", load_time=datetime(2022, 1, 1))
        ],
        fact_contact=[
            dict(person_contact_id=n, person_id=2, contact_id=n) for n in (2, 3, 4)
        ],
    )
    with killed_before_writing("fact_contact"):
        run(mart, "roll_back_person_loads", cut=cutoff)
    outcomes = sorted(
        run(mart, "roll_back_person_loads", cut=cutoff)
        .select("person_id", "outcome")
        .collect()
    )
    assert [outcome for _, outcome in outcomes] == [
        "kept",
        "removed",
        "removed",
        "restored",
        "unrecoverable",
    ]
    persons_df = mart.read("dim_person").select("person_id", "title", "valid_to")
    assert sorted(persons_df.collect()) == [
        (1, "closed", None),
        (4, "embedded", None),
        (5, "new", None),
    ]
    assert sorted(
        mart.read("fact_contact").select("person_id", "contact_id").collect()
    ) == [(1, 1), (1, 4)]
    assert mart.read("orphaned_contacts").select(
        "person_id", "contact_id"
    ).collect() == [(2, 3)]


def test_rejected_requests_are_stored_with_reason(mart, data_dir):
    # The JSON values are deliberately truncated.
    requests = [
        dict(request_kind="TARGET"),
        dict(request_kind="TARGET", target_data="t", meta_field="[{"),
        dict(request_kind="SOURCE", target_data="t"),
        dict(request_kind="SOURCE", target_data="t", source_data="s", field_map="{"),
        dict(request_kind="SOURCE", target_data="t", source_data="s"),
    ]
    request_rows = [
        {**request, "request_id": request_id}
        for request_id, request in enumerate(requests)
    ]
    write_tables(data_dir, ctrl_request=request_rows, ctrl_target=[], ctrl_source=[])
    assert run(mart, "register_targets").isEmpty()
    assert run(mart, "register_sources").isEmpty()
    assert column(mart.read("rejected_target_requests"), "reason") == [
        "meta_field_not_json",
        "no_target_name",
    ]
    expected_reasons = ["field_map_not_json", "no_source_name", "unknown_target"]
    assert column(mart.read("rejected_source_requests"), "reason") == expected_reasons


def test_source_can_be_registered_for_multiple_targets(mart, data_dir):
    register(mart, (PERSON, PERSON_FEED), (CONTACT, replace(PERSON_FEED, name="other")))
    write_tables(
        data_dir, ctrl_request=[{**PERSON_FEED.to_request(CONTACT), "request_id": 1}]
    )
    sources_df = apply_source_requests(mart, mart.read("ctrl_request"), per_target=True)
    person_sources_df = sources_df.filter("source_data = 'person_feed'")
    assert column(person_sources_df, "target_id") == column(
        mart.read("ctrl_target"), "target_id"
    )


def test_added_column_is_preserved_by_next_load(awkward_mart):
    non_null_count = (
        run(awkward_mart, "load_person_two_sources")
        .filter("last_source IS NOT NULL")
        .count()
    )
    assert (
        run(awkward_mart, "load_person_type4").filter("last_source IS NOT NULL").count()
        == non_null_count
        > 0
    )


def test_input_tables_are_not_modified(awkward_mart, awkward_dir):
    original_rows = read_records(awkward_dir, "hist_person")
    run(awkward_mart, "load_person_type4")
    assert awkward_mart.read("hist_person").count() > len(original_rows)
    assert_same_rows(read_records(awkward_dir, "hist_person"), original_rows)

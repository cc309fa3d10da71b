"""Test each job on a small dataset against expected results calculated by hand, independently of any query."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from starloom.functions.documents import ALLOW_DUPLICATE_KEYS_CONF
from starloom.jobs.catalog import discover_jobs
from tests.support import write_tables

JOBS = discover_jobs()
JAN = date(2022, 1, 1)
MAR = date(2022, 3, 31)
APR = date(2022, 4, 1)
JUN = date(2022, 6, 29)
T1, T2, T3, T4 = (datetime(2022, 7, 1, hour) for hour in (1, 2, 3, 4))


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row)) for row in values]


def field(name, expression="", **flags):
    return {"FIELD_NAME": name, "FIELD_TRANS": expression, **flags}


@pytest.fixture
def given(spark, data_dir):
    """Provide a function that writes input tables and returns an assertion helper.

    The helper runs a job and compares the selected columns with the expected rows, ignoring row order.
    """

    def write_inputs(**tables):
        write_tables(data_dir, **tables)
        return check

    def check(job_name, column_names, *expected):
        actual = JOBS[job_name](spark, data_dir).select(*column_names.split()).collect()
        assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)

    return write_inputs


PERSONS = rows(
    "person_id data_key title organization_id valid_from valid_to viewable platform_id",
    (1, "mover", "clerk", 1, JAN, MAR, True, 1),
    (2, "mover", "chief", 2, APR, None, True, 1),
    (3, "twice", "old", 1, JAN, None, True, 9),
    (4, "twice", "new", 1, JUN, None, False, 9),
    (5, "leaver", None, None, MAR, JUN, True, None),
    (6, "joiner", None, 7, APR, None, True, None),
    (7, None, "keyless", 1, JAN, None, True, 1),
)
REFERENCE_DATA = {
    "ref_platform": rows(
        "platform_id platform_name platform_type",
        (1, "b", "mail"),
        (1, "a", None),
        (None, "c"),
    ),
    "ref_organization": rows(
        "organization_id organization_name", (1, "one"), (2, "two")
    ),
}
FACTS = rows(
    "person_contact_id person_id contact_id business_run_date valid_to viewable_contact platform_id "
    "relationship_score internal_contact data_key",
    (1, 1, 3, JUN, None, True, 1, 0.5, True, "a"),
    (2, 3, 99, JUN, None, True, 1, 7.0, None, "b"),
    (3, 2, 1, MAR, APR, True, 1, 0.1, False, "c"),
    (4, None, 6, date(2021, 1, 1), None, True, 5, None, None, None),
)


def test_person_dimension_reports(given):
    check = given(dim_person=PERSONS, **REFERENCE_DATA)
    check(
        "current_persons",
        "person_id platform_name platform_type organization_name open_rows",
        (2, "a", "mail", "two", 1),
        (6, None, None, None, 1),
    )
    check(
        "persons_as_of",
        "data_key person_id candidates",
        ("mover", 1, 1),
        ("twice", 3, 1),
        ("leaver", 5, 1),
    )
    check(
        "person_changes_between_dates",
        "change_kind old_person_id new_person_id",
        *[("moved", 1, 2), ("retitled", 3, 4), ("left", 5, None), ("joined", None, 6)],
    )


def test_headcount_counts_overlapping_versions_as_one_person(given):
    versions = [
        (1, "a", 1, MAR, APR, False),
        (2, "a", 1, APR, APR, True),
        (3, "b", 1, APR, MAR),
        (4, None, 1, MAR),
    ]
    check = given(
        dim_person=rows(
            "person_id data_key platform_id valid_from valid_to viewable", *versions
        )
    )
    check(
        "daily_headcount",
        "data_date versions persons viewable_persons",
        (MAR, 1, 1, 0),
        (APR, 2, 1, 1),
    )


def test_star_schema_reports(given):
    check = given(dim_person=PERSONS, fact_contact=FACTS, **REFERENCE_DATA)
    check(
        "contacts_point_in_time",
        "person_contact_id person_version_id person_title contact_version_id",
        *[
            (1, 2, "chief", 4),
            (2, 4, "new", None),
            (3, 1, "clerk", 1),
            (4, None, None, None),
        ],
    )
    check(
        "contact_star_report",
        "month platform_type organization_name contacts internal_contacts persons mean_score",
        (6, "mail", "one", 2, 1, 2, 0.5),
    )
    check(
        "repoint_contacts",
        "person_contact_id old_person_id new_person_id new_contact_id",
        (1, 1, 2, 3),
    )
    check(
        "check_mart_constraints",
        "table_name rule row_id bad_rows",
        *(("dim_person", "unknown_platform", person_id, 1) for person_id in (3, 4)),
        *[
            ("dim_person", "unknown_organization", 6, 1),
            ("dim_person", "null_key", 7, 1),
        ],
        ("fact_contact", "unknown_contact", 2, 1),
        *(
            ("fact_contact", rule, 4, 1)
            for rule in ("null_key", "null_person", "unknown_platform", "unknown_date")
        ),
        *[("ref_platform", "repeated_id", 1, 2), ("ref_platform", "null_id", None, 1)],
    )


def test_person_history_reports(given):
    history = [{"title": "x"}, {"title": "x"}, None]
    versions = [
        (1, "k", "b", JAN, MAR, T2, history),
        (2, "k", None, JUN),
        (3, "k", "c", JUN),
        (4, "k", "a", APR, JAN),
    ]
    check = given(
        dim_person=rows(
            "person_id data_key title valid_from valid_to load_time history",
            *versions,
            (5, "k", "z"),
        ),
        hist_person=rows(
            "person_id title load_time",
            (1, "a", T1),
            (1, "a", T1),
            (1, "untimed"),
            (9, "gone", T3),
        ),
        fact_contact=[],
    )
    check(
        "audit_version_chains",
        "versions open_rows undated inverted overlap_pairs gap_pairs gap_days",
        (5, 3, 1, 1, 1, 1, 30 + 31 + 28),
    )
    check(
        "person_title_trail",
        "version_ids title_trail",
        ([3, 2, 4, 1, 5], "c < a < b < z"),
    )
    check(
        "flatten_person_history",
        "entry_no entries title previous_title title_changed",
        *[(0, 3, "x", None, False), (1, 3, "x", "x", False), (2, 3, None, "x", True)],
    )
    check(
        "archive_timeline",
        "person_id state_no title replaced_at is_current archived_copies",
        *[
            (1, 1, "a", T2, False, 2),
            (1, 2, "b", None, True, 0),
            (9, 1, "gone", None, False, 1),
        ],
    )


def test_load_log_reports(given):
    check = given(
        ctrl_log=rows(
            "event_id event_time event_status event_message event_query",
            (1, T2, "FAILED", "", "merge\ninto\t T x"),
            (2, T1, "FAILED", "full", "INSERT INTO t"),
            (3, T3, "OK", "fine", "INTO t"),
            (4, T4, "FAILED", None, "MERGE INTO t"),
            (5, T4, "FAILED", "lost", "PINTO t"),
            (6, None, "FAILED", "untimed", "MERGE INTO t"),
        )
    )
    check(
        "load_log_daily_health",
        "target_table steps_run failures silent_failures last_error",
        *[("t", 4, 3, 2, "full"), ("", 1, 1, 0, "lost")],
    )
    check(
        "load_outages",
        "first_event_id last_failed_at failures recovered_at",
        (2, T2, 2, T3),
        (4, T4, 1, None),
    )


def test_source_to_target_reconciliation(given):
    feed_rows = rows(
        "feed_id data_key data_hash load_time title",
        *[
            (1, "same", "h", T2),
            (1, "same", "h", T2),
            (2, "same", "earlier", T1),
            (3, "drift", "h", T2, "other"),
        ],
        *[
            (4, "newer", "x", T3),
            (5, "older", "x", T1),
            (6, "blank", None, T2),
            (7, "unknown", "h", T2),
        ],
    )
    keys = ("same", "drift", "newer", "older", "blank", "gone")
    target_rows = rows(
        "person_id person_contact_id data_key",
        *((i, i, key) for i, key in enumerate(keys)),
    )
    target_rows = [{**row, "data_hash": "h", "load_time": T2} for row in target_rows]
    check = given(
        person_feed=feed_rows,
        contact_feed=feed_rows,
        dim_person=target_rows,
        fact_contact=target_rows,
    )
    check(
        "reconcile_person_feed",
        "data_key status differing",
        *[
            ("same", "in_sync", ""),
            ("drift", "hidden_drift", "title"),
            ("newer", "pending", ""),
        ],
        *[("older", "stale_source", ""), ("blank", "unhashed", "")],
        *[("unknown", "not_loaded", None), ("gone", "not_in_source", None)],
    )
    check(
        "derive_contact_digest",
        "digest feed_id person_contact_id",
        *[("UPDATE", 4, 2), ("UPDATE", 5, 3), ("INSERT", 7, None), ("DELETE", None, 5)],
    )
    check(
        "build_person_xref",
        "data_key data_hash deliveries version_id current_id",
        *[
            ("same", "h", 1, 0, 0),
            ("same", "earlier", 1, None, 0),
            ("drift", "h", 1, 1, 1),
        ],
        *[
            ("newer", "x", 1, None, 2),
            ("older", "x", 1, None, 3),
            ("unknown", "h", 1, None, None),
        ],
    )


def test_rekey_groups_facts_by_key_fields(given):
    facts = [
        (1, "a", 0.0),
        (2, "b", -0.0, MAR),
        (3, "a", math.nan),
        (4, None, math.nan),
        (5, "a"),
        (6, "c", 5e-324),
    ]
    check = given(
        fact_contact=rows(
            "person_contact_id data_key relationship_score valid_to", *facts
        )
    )
    check(
        "preview_contact_rekey",
        "person_contact_id key_group merged_keys open_rows split_into",
        *[
            (1, 1, 2, 1, 3),
            (2, 1, 2, 1, 1),
            (3, 3, 1, 2, 3),
            (4, 3, 1, 2, None),
            (5, 5, 1, 1, 3),
            (6, 6, 1, 1, 1),
        ],
    )


def test_registry_field_resolution_validation_and_lineage(given):
    data_fields = json.dumps(
        [field("ID", "identity"), field("A", "f(?)", FIELD_FOR_KEY=True), field("a")]
    )
    mapping = json.dumps(
        {"A": field("col", "g(?)"), "a": field("lost"), "B": field("col", "?")}
    )
    check = given(
        ctrl_target=rows(
            "target_id target_data scd_type ctrl_field data_field meta_field",
            (
                1,
                "x",
                4,
                '{"DATA_KEY_FIELD": "K", "DATA_HASH_FIELD": 5}',
                data_fields,
                json.dumps([field("M", "A")]),
            ),
            (2, "y", 1),
            (3, "y", 9),
        ),
        ctrl_source=rows(
            "source_id target_id source_data field_map",
            (1, 1, "y", mapping),
            (2, 2, "x"),
            (3, 2, "raw"),
            (4, 8, "z"),
        ),
    )
    check(
        "resolve_field_plan",
        "source_id field_no source_expr target_expr",
        *[(1, 1, "g(col)", "f(A)"), (1, 2, "a", "a"), (1, 3, None, "A")],
    )
    check(
        "target_field_lists",
        "key_field hash_field field_count loaded_fields key_fields",
        ("K", "DATA_HASH", 3, "A,a,M", "A"),
        *[("DATA_KEY", "DATA_HASH", 0, "", "")] * 2,
    )
    check(
        "validate_registry",
        "table_name entry_id problem",
        *(
            ("ctrl_target", 1, problem)
            for problem in ("no_history_table", "repeated_field")
        ),
        *(
            ("ctrl_target", entry_id, problem)
            for entry_id in (2, 3)
            for problem in ("repeated_name", "no_fields")
        ),
        *(("ctrl_target", 3, problem) for problem in ("bad_scd_type", "no_source")),
        *[
            ("ctrl_source", 1, "lost_rename"),
            ("ctrl_source", 1, "unknown_field"),
            ("ctrl_source", 4, "unknown_target"),
        ],
    )
    check(
        "load_lineage",
        "target_data upstream hops is_raw is_cyclic",
        *(
            (target, upstream, 1 + (target == upstream), False, True)
            for target in "xy"
            for upstream in "xy"
        ),
        *[("y", "raw", 1, True, False), ("x", "raw", 2, True, False)],
    )


def test_crm_reports_leave_session_config_unchanged(spark, given):
    extra_json = '{"visible": 1, "office": {"floor": 1, "floor": 3, "town": "\\u00c5"}, "tags": ["t", 2]}'
    check = given(
        dim_person=PERSONS,
        crm_feed=rows(
            "feed_id member_ref given_name family_name rating extra_json linked_refs",
            (
                1,
                " KÄ ",
                " Al ",
                "Bo",
                " -1.5 ",
                extra_json,
                [None, " TWICE ", "leaver", "twice"],
            ),
            (2, " ", "", None, "12,5", "[1]"),
        ),
    )
    check(
        "map_crm_source",
        "full_name score data_key",
        ("Al Bo", -1.5, "kÄ"),
        (None, None, None),
    )
    check(
        "match_linked_members", "feed_id person_id first_position", (1, 3, 1), (1, 4, 1)
    )
    check(
        "extract_crm_attributes",
        "json_state visible town floor_no tag_count first_tag",
        *[("object", None, "Å", 3, 2, "t"), ("invalid", None, None, None, None, None)],
    )
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_registry_load_order_and_constraints(given):
    check = given(
        ctrl_target=rows(
            "target_id target_data scd_type process_priority history_data",
            (1, "x", 4, "2", "h"),
            (2, "y", 3, "10"),
        ),
        ctrl_source=rows(
            "source_id target_id source_data transformation",
            (1, 1, "s", ""),
            (2, 2, "s", "q"),
            (3, 8),
        ),
        ctrl_log=rows("event_id event_time", (1, T1), (1, T1), (2,)),
    )
    check(
        "preview_load_schedule",
        "load_order step_no step read_from write_to",
        *[
            (1, 1, "embed", "q", "y"),
            (2, 1, "archive", "s", "h"),
            (2, 2, "upsert", "s", "x"),
        ],
    )
    check(
        "compare_priority_orders",
        "source_id text_order numeric_order",
        (1, 2, 1),
        (2, 1, 2),
    )
    check(
        "check_registry_constraints",
        "rule row_id bad_rows",
        *[
            ("null_name", 3, 1),
            ("unknown_target", 3, 1),
            ("repeated_id", 1, 2),
            ("null_time", 2, 1),
        ],
    )


def test_latest_valid_request_replaces_all_entries_with_same_name(given):
    # The truncated JSON is synthetic test data.
    check = given(
        ctrl_target=rows(
            "target_id target_data scd_type", (1, "x", 1), (2, "x", 2), (3, "y", 3)
        ),
        ctrl_source=rows("source_id target_id source_data", (1, 3, "s")),
        ctrl_request=rows(
            "request_id request_kind target_data source_data scd_type ctrl_field",
            *[
                (1, "TARGET", "x", None, 5),
                (2, "TARGET", "x"),
                (3, "TARGET", "x", None, 6, "{"),
                (4, "target", "y"),
            ],
            *[
                (5, "TARGET", "z", None, 4),
                (6, "SOURCE", "x", "s"),
                (7, "SOURCE", "y", "t"),
                (8, "SOURCE", "z", "t"),
            ],
        ),
    )
    check(
        "register_targets",
        "target_data scd_type request_id",
        *[("x", None, 2)] * 2,
        ("y", 3, None),
        ("z", 4, 5),
    )
    check(
        "register_sources", "source_data target_id request_id", ("s", 1, 6), ("t", 3, 7)
    )


def test_person_feed_jobs(given):
    check = given(
        person_feed=rows(
            "feed_id first_name last_name title platform_id data_key data_hash",
            *[
                (1, "a|", "b"),
                (1, "a|", "b"),
                (2, "a", "|b"),
                (3, "a|", "b", ""),
                (4, None, None, None, 1, "k", "n"),
            ],
        ),
        dim_person=rows("person_id data_key data_hash", (7, "k", "o")),
        ref_platform=rows("platform_id in_service", (1, True), (1, True)),
    )
    check(
        "derive_person_key_hash",
        "feed_id key_group hash_group",
        (1, 1, 1),
        (2, 2, 2),
        (3, 1, 3),
        (4, 4, 4),
    )
    name_columns = "first_name,last_name"
    check(
        "person_rows_as_json",
        "attribute_count attribute_names",
        *[
            (2, name_columns),
            (2, name_columns),
            (3, f"{name_columns},title"),
            (3, "data_hash,data_key,platform_id"),
        ],
    )
    check(
        "load_person_query_source",
        "change_kind old_person_id old_hash feed_id",
        ("update", 7, "o", 4),
    )


def test_contact_feed_jobs(given):
    later = datetime(2022, 7, 4)
    check = given(
        contact_feed=rows(
            "feed_id data_key data_hash load_time person_id contact_id platform_id business_run_date "
            "relationship_score",
            *[(1, "k", "a", T1, 1, 2, 1, JUN, 0.5)] * 2,
            (2, "k", "b", later, 1, 2, 1, JUN, 3.0),
            (3, "new", "a", T2, 1, 50, None, JUN),
            (4, None, None, T3),
        ),
        fact_contact=[
            dict(
                person_contact_id=9,
                data_key="k",
                data_hash="b",
                person_id=1,
                contact_id=2,
                platform_id=1,
            )
        ],
        dim_person=PERSONS,
        **REFERENCE_DATA,
    )
    check(
        "assign_surrogate_keys",
        "data_key known_id new_id",
        ("k", 9, None),
        ("new", None, 10),
    )
    expected_verdicts = [
        ("accepted", 2),
        ("bad_score", 1),
        ("unknown_person", 1),
        ("no_key", 1),
    ]
    check("validate_contact_feed", "verdict copies", *expected_verdicts)
    check(
        "duplicate_source_keys",
        "feed_rows distinct_rows hashes open_rows effect",
        (3, 2, 2, 1, "conflict"),
    )
    check(
        "infer_missing_persons",
        "person_id fact_mentions feed_mentions valid_from",
        (50, 0, 1, T2.date()),
    )
    check(
        "load_daily_contact_summary",
        "deliveries contacts mean_score load_time",
        (3, 2, 0.5, later),
    )
    check(
        "upsert_contacts_unconditional",
        "person_contact_id relationship_score updated_at",
        (9, 3.0, later),
    )
    check(
        "backfill_contact_versions",
        "feed_id version_no valid_from valid_to",
        *[
            (1, 1, T1.date(), date(2022, 7, 3)),
            (2, 2, later.date(), None),
            (3, 1, T1.date(), None),
        ],
    )
    check(
        "stream_feed_volume",
        "window_start deliveries resent null_keys last_load_time",
        *[
            (datetime(2022, 7, 1), 1, 1, 0, T1),
            (T2, 2, 0, 1, T3),
            (later, 1, 0, 0, later),
        ],
    )


def test_crm_feed_loads(given):
    check = given(
        dim_person=rows(
            "person_id data_key data_hash title",
            (1, "gone", "h", "old"),
            (2, "kept", "h", "old"),
        ),
        person_feed=rows("feed_id data_key data_hash title", (1, "kept", "x", "first")),
        crm_feed=rows(
            "feed_id member_ref digest changed_at fingerprint job_title platform_name employer_name linked_refs",
            (1, "GONE ", " delete", T2, None, None, "a"),
            (2, "gone", "UPDATE", T1, "x", "late"),
            (3, "kept", "UPDATE", T1, "x", "second", "b", "two", ["z"]),
            (4, "odd", "MERGE", T1, "x", "odd", None, "one", [" Z", None]),
        ),
        **REFERENCE_DATA,
    )
    check(
        "load_person_with_deletes",
        "title valid_to",
        ("old", date(2022, 6, 30)),
        ("second", None),
    )
    check(
        "load_person_two_sources",
        "title last_source",
        ("old", None),
        ("first", "person_feed"),
        ("odd", "crm_feed"),
    )
    check("stream_crm_digest", "data_key feed_id", ("kept", 3))
    check(
        "upsert_members_with_lookup",
        "data_key outcome rows_written",
        *[
            ("gone", "unknown_employer", 0),
            ("kept", "update", 1),
            ("odd", "unknown_platform", 0),
        ],
    )
    check(
        "resolve_person_identities",
        "data_key master_key group_size master_person_id",
        ("gone", "gone", 1, 1),
        *((key, "kept", 3, 2) for key in ("kept", "odd", "z")),
    )


def test_version_chain_compaction_and_repair(given):
    versions = [
        (1, "k", "h", JAN, MAR),
        (2, "k", "h", APR, APR),
        (3, "k", "h", JUN),
        (4, "k", "h", JUN, JAN),
        (5, "k"),
    ]
    check = given(
        dim_person=rows("person_id data_key data_hash valid_from valid_to", *versions)
    )
    check(
        "compact_person_versions",
        "survivor_id valid_from",
        (2, JAN),
        (2, JAN),
        (3, JUN),
        (4, JUN),
        (5, None),
    )
    check(
        "repair_version_chains",
        "outcome new_valid_to",
        *[
            ("kept", MAR),
            ("repaired", date(2022, 6, 28)),
            ("dropped", None),
            ("repaired", JUN),
            ("skipped", None),
        ],
    )


def test_two_person_influence_matches_pagerank_recurrence(spark, data_dir):
    edges = rows(
        "person_contact_id person_id contact_id relationship_score",
        (1, 1, 2, 0.5),
        (2, 2, 2, 1.0),
    )
    source_rank = 0.5
    for _ in range(10):
        source_rank = 0.15 / 2 + 0.85 * (1 - source_rank) / 2
    actual = sorted(
        JOBS["contact_influence"](
            spark, write_tables(data_dir, fact_contact=edges)
        ).collect()
    )
    assert actual == [
        (1, pytest.approx(source_rank), 0),
        (2, pytest.approx(1 - source_rank), 1),
    ]

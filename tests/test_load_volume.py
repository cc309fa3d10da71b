"""Tests that loads keep shuffle and I/O volume low and that these optimizations do not change the results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from starloom import Load, Mart, Run, Runner, SourceColumn, SourceSpec
from starloom.functions.digests import pack, recode_columns, unpack
from starloom.jobs.model import CONTACT, CONTACT_FEED, PERSON, PERSON_FEED, RUN_TIME
from starloom.jobs.runs.registered import (
    log_load_times,
    resume_enabled_loads,
    scheduled_mart_runs,
)
from starloom.operators import bloom, joins
from starloom.operators.identity import with_ids
from starloom.operators.scd import MATCHES, SCD_STEPS
from starloom.plans import load as loads
from starloom.sources import scratch
from starloom.sources.layouts import LAYOUTS
from tests.stepwise import ReferenceTable
from tests.stops import refusing
from tests.support import (
    assert_same_rows,
    column,
    read_records,
    records,
    mask_generated_ids,
    write_registry,
    write_tables,
)

DEFAULTS = {"viewable": True, "created_at": RUN_TIME, "valid_from": RUN_TIME.date()}


def target_of_type(scd_type):
    namespace = f"type{scd_type}"
    return replace(
        PERSON,
        name=f"{namespace}.dim_person",
        history_table=f"{namespace}.archive",
        scd_type=scd_type,
    )


@pytest.fixture
def one_changed_person(data_dir):
    target_row = dict(
        person_id=1, data_key="k", data_hash="old", valid_from=date(2022, 1, 1)
    )
    source_row = dict(
        feed_id=1, data_key="k", data_hash="new", load_time=datetime(2022, 7, 5)
    )
    write_tables(data_dir, dim_person=[target_row], person_feed=[source_row])


@pytest.fixture
def comparisons(monkeypatch):
    """Capture the DataFrames written to Parquet that read directly from ``person_feed`` and contain ``data_key``."""
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        if (
            any("person_feed" in file for file in writer._df.inputFiles())
            and "data_key" in writer._df.columns
        ):
            captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured_dfs


def test_comparison_shuffles_each_row_once(
    mart, one_changed_person, comparisons, many_tasks, capsys
):
    Load(mart, PERSON, PERSON_FEED, Run()).apply()
    (comparison_df,) = comparisons
    comparison_df.collect()
    comparison_df.explain()
    # One shuffle each for keyed source rows, null-key source rows and target rows.
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("- Exchange")
        == 3
    )


def test_target_uses_zstd_compression(mart, mart_dir, one_changed_person):
    Load(mart, PERSON, PERSON_FEED, Run()).apply()
    files = Path(mart_dir).rglob("part-*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_packing_halves_digest_size_and_is_lossless(spark):
    values = [
        "0f" * 16,
        "0F" * 16,
        "",
        " ",
        "f",
        "0f",
        "0f ",
        "00",
        "01",
        "\x00",
        "\x01",
        "\x0f",
        "61",
        "a",
        "é🙂",
        None,
    ]
    df = spark.createDataFrame([(value,) for value in values], "text string").select(
        pack(col("text")).alias("packed")
    )
    packed, unpacked = zip(*df.select("packed", unpack(col("packed"))).collect())
    assert list(unpacked) == values
    assert (len(packed[0]), packed[-1], len(set(map(bytes, packed[:-1])))) == (
        17,
        None,
        len(values) - 1,
    )


@pytest.mark.parametrize(
    ("most_words", "most_passing"), [(bloom.MOST_WORDS, 2000), (1, 10_000)]
)
def test_bloom_filter_split_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    df = spark.range(10_000).selectExpr("id", "string(nullif(id, 1)) AS key")
    split_dfs = bloom.split_by_keys(
        df, df.filter("id % 10 = 0"), "key", 1000, col("id") > 0
    )
    candidate_ids, excluded_ids = (column(split_df, "id") for split_df in split_dfs)
    assert sorted(candidate_ids + excluded_ids) == list(range(10_000))
    assert [row_id for row_id in excluded_ids if row_id % 10 == 0] == [0]
    assert len(candidate_ids) < most_passing


def test_hot_key_detection_flags_only_frequent_non_null_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    df = spark.range(300_000).selectExpr(
        "id", "if(id < 500, 0, id) AS hot", "if(id < 500, NULL, id) AS missing"
    )
    assert [joins.has_hot_key(df, key) for key in df.columns] == [False, True, False]


@pytest.mark.parametrize("hot_key_rows", [0, joins.HOT_KEY_ROWS])
def test_large_batches_match_reference_across_scd_types(
    spark, awkward_dir, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(loads, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    mart = Mart(spark, awkward_dir)
    run = Run(RUN_TIME)
    targets = list(map(target_of_type, (1, 2, 3, 4, 6)))
    last_id = mart.table("dim_person").last_id()
    Runner(mart, run).execute(
        Load(mart, target, PERSON_FEED, run) for target in targets
    )
    feed = [
        {**row, "updated_at": row["load_time"]}
        for row in read_records(awkward_dir, "person_feed")
    ]
    for target in targets:
        expected = ReferenceTable(
            read_records(awkward_dir, "dim_person"), LAYOUTS["dim_person"].schema.names
        )
        expected.load(SCD_STEPS[target.scd_type], feed, DEFAULTS)
        assert_same_rows(
            mask_generated_ids(mart.read(target.name), "person_id", last_id),
            expected.rows,
            target.name,
        )
        if target.archives:
            assert_same_rows(mart.read(target.history_table), expected.archived)


def test_loads_with_different_column_mappings_do_not_share_comparison(
    mart, data_dir, one_changed_person
):
    uppercase_source = SourceSpec(
        "person_feed", {"data_hash": SourceColumn("data_hash", "upper(?)")}
    )
    write_registry(
        data_dir,
        (target_of_type(1), PERSON_FEED),
        (target_of_type(4), uppercase_source),
    )
    Runner(mart).run_group("DIM")
    assert [
        column(mart.read(f"type{scd_type}.dim_person"), "data_hash")
        for scd_type in (1, 4)
    ] == [["new"], ["NEW"]]


def test_next_run_completes_load_that_failed_after_archiving(
    mart, data_dir, one_changed_person
):
    write_registry(data_dir, (target_of_type(4), PERSON_FEED))
    with refusing(lambda path: "/type4.dim_person/" in path, OSError):
        assert column(Runner(mart).run_group("DIM"), "succeeded") == [False]
    assert column(Runner(mart).run_group("DIM"), "succeeded") == [True]
    assert [
        column(mart.read(f"type4.{name}"), "data_hash")
        for name in ("dim_person", "archive")
    ] == [["new"], ["old"]]


@pytest.fixture
def three_targets(mart, data_dir, one_changed_person):
    """Register three targets for one feed and return a function that lists each target's hashes."""
    targets = list(map(target_of_type, (1, 2, 3)))
    write_registry(data_dir, *((target, PERSON_FEED) for target in targets))
    return lambda: [column(mart.read(target.name), "data_hash") for target in targets]


def test_logged_run_compares_feed_once_for_all_targets(
    spark, data_dir, mart_dir, three_targets, comparisons
):
    assert (
        column(log_load_times(spark, data_dir, mart_dir), "event_status")
        == ["SUCCEEDED"] * 3
    )
    assert (three_targets(), len(comparisons)) == (
        [["new"], ["new", "old"], ["new"]],
        1,
    )


def test_scheduled_run_compares_new_files_once_for_all_targets(
    spark, data_dir, mart_dir, three_targets, comparisons
):
    assert (
        column(scheduled_mart_runs(spark, data_dir, mart_dir), "succeeded")
        == [True] * 3
    )
    assert (three_targets(), len(comparisons)) == (
        [["new"], ["new", "old"], ["new"]],
        1,
    )


def test_resumed_run_compares_feed_once_per_attempt(
    spark, data_dir, mart_dir, three_targets, comparisons
):
    assert (
        column(resume_enabled_loads(spark, data_dir, mart_dir), "loads_done") == [1] * 3
    )
    assert (three_targets(), len(comparisons)) == (
        [["new"], ["new", "old"], ["new"]],
        2,
    )


def make_contact_spec(time_col, scd_type):
    """Build a contact fact spec that selects the latest row per key, ordered by ``time_col``."""
    table_names = dict(
        name=f"{time_col}.fact_contact", history_table=f"{time_col}.archive"
    )
    return replace(
        CONTACT,
        **table_names,
        scd_type=scd_type,
        control=replace(CONTACT.control, time=time_col),
    )


@pytest.fixture
def one_contact_sent_out_of_order(data_dir):
    early = datetime(2022, 7, 5)
    late = datetime(2022, 7, 8)
    target_row = dict(
        person_contact_id=1, data_key="k", data_hash="old", valid_from=date(2022, 1, 1)
    )
    source_rows = [
        dict(
            feed_id=1,
            data_key="k",
            data_hash="active",
            load_time=early,
            last_activity_time=late,
        ),
        dict(
            feed_id=2,
            data_key="k",
            data_hash="loaded",
            load_time=late,
            last_activity_time=early,
        ),
    ]
    write_tables(data_dir, fact_contact=[target_row], contact_feed=source_rows)


def test_feed_is_shuffled_once_for_targets_with_different_time_columns(
    spark,
    mart,
    data_dir,
    mart_dir,
    one_contact_sent_out_of_order,
    many_tasks,
    monkeypatch,
    capsys,
):
    captured_dfs = []
    original_store_measured = scratch.store_measured

    def spy_store_measured(df, /, *args, **metrics):
        captured_dfs.append(df)
        return original_store_measured(df, *args, **metrics)

    monkeypatch.setattr(scratch, "store_measured", spy_store_measured)
    targets = [
        make_contact_spec("load_time", 1),
        make_contact_spec("last_activity_time", 2),
    ]
    write_registry(data_dir, *((target, CONTACT_FEED) for target in targets))
    assert (
        column(log_load_times(spark, data_dir, mart_dir), "event_status")
        == ["SUCCEEDED"] * 2
    )
    assert [column(mart.read(target.name), "data_hash") for target in targets] == [
        ["loaded"],
        ["active", "old"],
    ]
    (comparison_df,) = captured_dfs
    comparison_df.collect()
    comparison_df.explain()
    # One shuffle for keyed source rows, one for target rows, and one per time column for null-key source rows.
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("- Exchange")
        == 4
    )


@pytest.mark.parametrize("time", ["missing", "created_at", "data_hash"])
def test_invalid_time_column_fails_only_its_own_load(
    mart, data_dir, one_contact_sent_out_of_order, time
):
    write_registry(
        data_dir,
        (make_contact_spec(time, 2), CONTACT_FEED),
        (make_contact_spec("load_time", 1), CONTACT_FEED),
    )
    assert column(
        Runner(mart).run_group("FACT").filter("NOT succeeded"), "source_id"
    ) == [1]
    assert column(mart.read("load_time.fact_contact"), "data_hash") == ["loaded"]


@pytest.mark.parametrize("hot_key_rows", [0, joins.HOT_KEY_ROWS])
def test_grouped_loads_with_different_time_columns_match_separate_loads(
    spark, awkward_dir, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    grouped_mart = Mart(spark, awkward_dir)
    separate_mart = Mart(spark, awkward_dir)
    run = Run(RUN_TIME)
    targets = [
        make_contact_spec("load_time", 5),
        make_contact_spec("last_activity_time", 2),
    ]
    Runner(grouped_mart, run).execute(
        Load(grouped_mart, target, CONTACT_FEED, run) for target in targets
    )
    for target in targets:
        Load(separate_mart, target, CONTACT_FEED, run).apply()
    for name in (*(target.name for target in targets), "load_time.archive"):
        assert_same_rows(
            grouped_mart.read(name), records(separate_mart.read(name)), name
        )


def test_packing_during_id_assignment_preserves_ids_and_history(spark):
    histories = [None, [], [None], [("0f" * 16, None, b"\x00"), ("Not hex", 2, None)]]
    schema = "key string, history array<struct<Key: string, `a.b`: int, hash: binary>>"
    df = spark.createDataFrame(
        list(zip(["0f" * 16, "0F", "", None], histories)), schema
    )
    baseline_df, packed_df = (
        with_ids(df, "id", 7, ["key"], cols).orderBy("id")
        for cols in ((), ("key", "hash"))
    )
    assert (packed_df.dtypes, packed_df.collect()) == (
        baseline_df.dtypes,
        baseline_df.collect(),
    )


def test_packing_avoids_constraint_propagation_explosion(spark):
    df = spark.range(1).selectExpr(
        "string(id) AS key", *(f"id + {i} AS field{i}" for i in range(8))
    )
    filtered_df = df.localCheckpoint().filter("hash(*) > 0")
    packed_df = filtered_df.select(recode_columns(df.schema, ["key"], pack))
    before, after = (
        d._jdf.queryExecution().analyzed().validConstraints().size()
        for d in (filtered_df, packed_df)
    )
    assert packed_df.columns == df.columns
    assert after <= 2 * before


@pytest.fixture
def shuffled_bytes(monkeypatch, many_tasks):
    """Record the uncompressed shuffle bytes for each write to a person dimension. Treat every batch as large."""
    shuffle_sizes = []
    original_parquet = DataFrameWriter.parquet

    def sum_shuffle_bytes(node):
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    def spy_parquet(writer, path):
        if "dim_person/data/rows-" in path:
            writer._df.collect()
            shuffle_sizes.append(
                sum_shuffle_bytes(
                    writer._df._jdf.queryExecution().executedPlan().executedPlan()
                )
            )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(loads, "SMALL_BATCH_ROWS", 0)
    return shuffle_sizes


def test_scheduled_run_packs_hashes_in_new_rows_and_history(
    spark, mart, data_dir, mart_dir, shuffled_bytes
):
    # Use synthetic hashes long enough to dominate the shuffle size.
    history_hash = "0a" * 50_000
    new_hash = "0b" * 50_000
    target_row = dict(
        person_id=1,
        data_key="k",
        data_hash="old",
        history=[dict(data_hash=history_hash)],
    )
    source_rows = [
        dict(feed_id=1, data_key="k", data_hash="new"),
        dict(feed_id=2, data_key="l", data_hash=new_hash),
    ]
    write_tables(data_dir, dim_person=[target_row], person_feed=source_rows)
    write_registry(data_dir, (target_of_type(3), PERSON_FEED))
    assert column(scheduled_mart_runs(spark, data_dir, mart_dir), "succeeded") == [True]
    history_df = (
        mart.read("type3.dim_person").orderBy("data_key").select("history.data_hash")
    )
    assert [hashes for (hashes,) in history_df.collect()] == [
        [history_hash, "new"],
        [new_hash],
    ]
    assert 0 < sum(shuffled_bytes) < 0.55 * (len(history_hash) + 2 * len(new_hash))


def test_resumed_run_closes_version_without_shuffling_new_values(
    spark, mart, data_dir, mart_dir, shuffled_bytes
):
    # Use a synthetic title long enough to dominate the shuffle size.
    title = "t" * 100_000
    update = dict(data_hash="new", load_time=datetime(2022, 7, 5))
    old_row, recent_row = (
        dict(data_hash="old", title="old", valid_from=date(2022, month, 5))
        for month in (1, 7)
    )
    versions = [("k", old_row), ("l", old_row), ("l", recent_row)]
    target_rows = [
        dict(person_id=person_id, data_key=key, **row)
        for person_id, (key, row) in enumerate(versions)
    ]
    feed = [
        dict(feed_id=1, data_key="k", title=title, **update),
        dict(feed_id=2, data_key="l", title="new", **update),
    ]
    write_tables(data_dir, dim_person=target_rows, person_feed=feed)
    write_registry(data_dir, (target_of_type(2), PERSON_FEED))
    assert column(resume_enabled_loads(spark, data_dir, mart_dir), "loads_done") == [1]
    rows = (
        mart.read("type2.dim_person")
        .orderBy("person_id")
        .select("title", "valid_to")
        .collect()
    )
    assert rows == [
        ("old", date(2022, 7, 4)),
        ("old", date(2022, 7, 4)),
        ("new", None),
        (title, None),
    ]
    assert len(title) < sum(shuffled_bytes) < 1.1 * len(title)


def test_resumed_run_writes_unshared_batch_once(
    spark, mart, data_dir, mart_dir, one_changed_person, monkeypatch
):
    batch_paths = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        if MATCHES in writer._df.columns:
            batch_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    write_registry(data_dir, (target_of_type(4), PERSON_FEED))
    assert column(resume_enabled_loads(spark, data_dir, mart_dir), "loads_done") == [1]
    assert [
        column(mart.read(f"type4.{name}"), "data_hash")
        for name in ("dim_person", "archive")
    ] == [["new"], ["old"]]
    assert len(batch_paths) == 1


@pytest.fixture
def stored_comparisons(monkeypatch, many_tasks):
    """Record the shuffle records written, shuffle records read and output size in bytes for each comparison."""
    comparison_metrics = []
    original_parquet = DataFrameWriter.parquet

    def sum_metric(node, metric):
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return sum_metric(node.plan(), metric)
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        return node_value + sum(
            sum_metric(children.apply(i), metric) for i in range(children.size())
        )

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        if MATCHES in writer._df.columns:
            writer._df.collect()
            plan = writer._df._jdf.queryExecution().executedPlan().executedPlan()
            size = sum(
                file.stat().st_size
                for file in Path(path.removeprefix("file:")).glob("*.parquet")
            )
            comparison_metrics.append(
                (
                    sum_metric(plan, "shuffleRecordsWritten"),
                    sum_metric(plan, "recordsRead"),
                    size,
                )
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return comparison_metrics


def test_resumed_run_shuffles_and_stores_compared_rows_once(
    spark, tmp_path, stored_comparisons
):
    # Generate enough synthetic digests to make the per-file overhead negligible.
    keys = [sha256(b"%d" % i).hexdigest() for i in range(5000)]
    timestamp = datetime(2022, 7, 5)
    target_rows = [dict(person_contact_id=1, data_key=keys[0], data_hash="old")]
    source_rows = [
        dict(
            feed_id=feed_id,
            data_key=key,
            data_hash=key[::-1],
            load_time=timestamp,
            last_activity_time=timestamp,
        )
        for feed_id, key in enumerate(keys)
    ]
    targets = [
        make_contact_spec("load_time", 1),
        make_contact_spec("last_activity_time", 2),
    ]
    for num_targets in (1, 2):
        data_dir = str(tmp_path / f"delivered{num_targets}")
        write_tables(data_dir, fact_contact=target_rows, contact_feed=source_rows)
        write_registry(
            data_dir, *((target, CONTACT_FEED) for target in targets[:num_targets])
        )
        report_df = resume_enabled_loads(
            spark, data_dir, str(tmp_path / f"mart{num_targets}")
        )
        assert column(report_df, "target_rows") == [len(keys)] * num_targets
    rows_written, rows_read, (one_target_bytes, two_target_bytes) = zip(
        *stored_comparisons
    )
    assert (rows_written, rows_read, two_target_bytes < 1.3 * one_target_bytes) == (
        (5001, 5001),
        (5001, 5001),
        True,
    )


def test_shared_comparison_computes_row_age_from_each_targets_time_column(
    spark, mart, data_dir, mart_dir
):
    target_row = dict(
        person_contact_id=1, data_key="k", data_hash="old", valid_from=date(2022, 7, 4)
    )
    times = dict(
        load_time=datetime(2022, 7, 5, 23, 59),
        business_run_date=date(2022, 7, 6),
        last_activity_time=None,
    )
    source_row = dict(feed_id=1, data_key="k", data_hash="new", **times)
    write_tables(data_dir, fact_contact=[target_row], contact_feed=[source_row])
    write_registry(
        data_dir,
        *((make_contact_spec(time_col, 2), CONTACT_FEED) for time_col in times),
    )
    assert (
        column(resume_enabled_loads(spark, data_dir, mart_dir), "loads_done") == [1] * 3
    )
    hashes = [
        column(mart.read(f"{time_col}.fact_contact"), "data_hash") for time_col in times
    ]
    assert hashes == [["new"], ["new", "old"], ["new"]]

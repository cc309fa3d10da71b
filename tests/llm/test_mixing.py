from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from starloom.llm.mixing import mix_sources, take_mix
from starloom.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    index_by_id,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, column, read_records, records


def compute_exact_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: Fraction(
                remaining * weights[source], sum(weights[other] for other in uncapped)
            )
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mix_matches_targets(rows, mix_by_id):
    by_source = defaultdict(list)
    for row in rows:
        assert mix_by_id[row["doc_id"]]["size"] == len(split_words(row["text"]))
        by_source[row["source"]].append(mix_by_id[row["doc_id"]])
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        source_rows = by_source[source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= (max(row["size"] for row in source_rows) + 1) / 2
        )
        assert max(row["copies"] for row in source_rows) <= min(
            3, min(row["copies"] for row in source_rows) + 1
        )
        assert all(row["taken"] == row["size"] * row["copies"] for row in source_rows)
        ((source_size, actual_target),) = {
            (row["source_size"], row["target"]) for row in source_rows
        }
        assert (source_size, actual_target) == (
            sizes[source],
            pytest.approx(float(target)),
        )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    # The large source has more documents than histogram buckets, which forces its cutoff to be refined.
    counts = {
        "large": 20_000,
        "B": 40,
        "a": 3000,
        "": 1,
        None: 2500,
        "é": 700,
        "～": 900,
        "🙂": 2000,
    }
    rows = [
        {"source": source, "text": "w " * rng.randint(1, 9)}
        for source, count in counts.items()
        for _ in range(count)
    ]
    return documents(
        spark, [*rows, *EDGE_CASE_TEXTS, {"source": "wordless", "text": None}]
    )


def test_source_totals_are_within_half_a_document_of_targets(docs, many_tasks):
    assert_mix_matches_targets(
        records(docs),
        index_by_id(
            mix_sources(
                with_conflicting_columns(docs, "target", "origin", "draw"), (5, 2, 1)
            )
        ),
    )


def test_smaller_budget_selects_subset_of_larger_regardless_of_partitioning(docs):
    mixed_df = mix_sources(docs, (5, 2, 1), budgets=(0.2, 0.7))
    small_mix, large_mix = (
        index_by_id(mixed_df.filter(f"budget = {budget}")) for budget in (0.2, 0.7)
    )
    assert all(
        small_mix[doc_id]["copies"] <= large_mix[doc_id]["copies"]
        for doc_id in small_mix
    )
    total_words = sum(row["size"] for row in small_mix.values())
    assert sum(row["taken"] for row in small_mix.values()) == pytest.approx(
        0.2 * total_words, rel=0.01
    )
    sampled_df = take_mix(docs.repartition(5), (5, 2, 1), 0.7)
    assert column(sampled_df, "doc_id") == sorted(
        doc_id for doc_id, row in large_mix.items() for _ in range(row["copies"])
    )


def test_handles_named_weights_and_duplicate_rows(spark):
    duplicate_row = {"doc_id": None, "source": None, "text": "a b"}
    docs = with_conflicting_columns(
        documents(
            spark,
            [duplicate_row, duplicate_row, {"source": "unwanted", "text": "a b c d"}],
        ),
        "copies",
    )
    assert_same_rows(
        take_mix(docs, {None: 1}), records(docs.filter("source IS NULL")) * 2
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words(spark, texts):
    rows = records(mix_sources(documents(spark, texts), (5, 2, 1)))
    assert [(row["target"], row["taken"]) for row in rows] == [(0, 0)] * len(texts)


def test_report_matches_targets_on_sample_data(spark, sample_dir, capsys):
    report_df = source_mix(spark, sample_dir)
    assert_native_plan(report_df, capsys)
    assert_mix_matches_targets(
        read_records(sample_dir, "documents"), index_by_id(report_df)
    )

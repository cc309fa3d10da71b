from __future__ import annotations

from itertools import combinations

import pytest

from starloom.llm import jaccard
from starloom.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from starloom.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, column, read_records, records


def brute_force_clusters(rows):
    def build_shingles(words):
        return {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        }

    shingle_sets = [build_shingles(split_words(row["text"])) for row in rows]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if 5 * min_size >= 4 * max_size and 9 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 4 * (min_size + max_size):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    ids = [row["doc_id"] for row in rows]
    return [
        {
            "doc_id": doc_id,
            "class_id": min({ids[member] for member in members} - {None}, default=None),
            "n_links": count,
        }
        for doc_id, members, count in zip(ids, clusters, link_counts)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 30_000)
    chain_words = generate_text(3, 400).split()
    distinct_words = [f"w{i}" for i in range(14)]
    rows = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base_text, seed, seed % 4) for seed in range(60)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)),
        *(f"{base_text} {generate_text(seed, 40)}" for seed in range(100, 110)),
        *[
            long_text,
            apply_random_edits(long_text, 1, 100),
            apply_random_edits(long_text, 2, 1500),
            "one",
            "a b c",
            "a\tb  c\n",
        ],
        # Ten, eight and seven n-grams: the similarity of the first two is exactly at the threshold.
        *(" ".join(distinct_words[:count]) for count in (14, 12, 11)),
        *[{"doc_id": 500, "text": generate_text(4, 30)}] * 3,
        {"doc_id": 500, "text": generate_text(5, 30)},
        *[
            {"doc_id": None, "text": generate_text(5, 30)},
            {"doc_id": None, "text": generate_text(6, 30)},
        ],
    ]
    return documents(spark, rows)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.9, 0.9), (1.0, 0.99)]
)
def test_banding_meets_recall_with_fewest_bands(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert bands * rows_per_band <= 128
    assert (
        1 - (1 - threshold**rows_per_band) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**rows_per_band) ** bands
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(part_nodes=7, part_grams=20_000)],
)
def test_matches_brute_force_on_edge_cases(docs, similarity):
    assert_same_rows(
        jaccard_join(with_conflicting_columns(docs, "node", "class_id"), similarity),
        brute_force_clusters(records(docs)),
    )


def test_keeps_one_row_per_cluster(docs):
    input_df = with_conflicting_columns(docs, "first")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    cluster_ids = {row["class_id"] for row in brute_force_clusters(records(docs))} - {
        None
    }
    # Two separate clusters share ID 500.
    assert column(deduplicated_df, "doc_id") == [None, *sorted([*cluster_ids, 500])]


def test_large_cluster_is_merged_in_few_cells_without_missing_duplicates(
    spark, monkeypatch
):
    base_text = generate_text(1, 150)
    cluster_texts = [f"{base_text} ending{i}" for i in range(400)]
    # These pairs share LSH buckets with the large cluster, but each text matches only the other in its pair.
    paired_texts = [
        f"{base_text} {generate_text(seed, 40)}{suffix}"
        for seed in range(100, 115)
        for suffix in ("", " too")
    ]
    docs = documents(spark, cluster_texts + paired_texts)
    avg_cells_by_pass = []
    original_cells = jaccard._cells

    def spy_cells(texts, probes_df, similarity):
        avg_cells_by_pass.append(
            probes_df.selectExpr("inline(trips)")
            .selectExpr("avg(stop - start + 1)")
            .first()[0]
        )
        return original_cells(texts, probes_df, similarity)

    monkeypatch.setattr(jaccard, "_cells", spy_cells)
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(part_nodes=10))
    assert column(deduplicated_df, "doc_id") == sorted(
        {row["class_id"] for row in brute_force_clusters(records(docs))}
    )
    # Comparing against every partition of a bucket would take over 40 cells per probe.
    assert len(avg_cells_by_pass) == 2 and sum(avg_cells_by_pass) < 10


def test_empty_table(spark):
    assert records(jaccard_join(documents(spark, []))) == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir),
        brute_force_clusters(read_records(sample_dir, "documents")),
    )

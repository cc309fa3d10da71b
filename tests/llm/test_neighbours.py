from __future__ import annotations

import math
import random
from operator import mul

import pytest
from pyspark.sql.functions import col

from starloom.jobs.catalog import get_expected_sql
from starloom.llm import neighbours
from starloom.llm.neighbours import quantize, top_inner_products
from starloom.llm.queries import nearest_embeddings
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, records


def brute_force_neighbours(rows, k=5):
    valid_rows = [row for row in rows if None not in row and None not in row[1]]
    vectors = dict(sorted(valid_rows, reverse=True))
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        products = {
            vec_id: sum(map(mul, vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        scores = [
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for vec_id, score in products.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            dict(query_id=query_id, rank=rank, vec_id=vec_id, score=-neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def search(spark, rows, **options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>"),
        "cell",
        "group",
        "score",
    )
    return top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, **options
    )


def generate_vectors(seed, count):
    rng = random.Random(seed)
    return [[rng.randint(-9, 9) * (1 + i % 3) for _ in range(4)] for i in range(count)]


CASES = {
    "odd": [
        *enumerate(
            [
                [0, 0, 0, 0],
                [],
                None,
                [1, None],
                [7],
                *generate_vectors(1, 120),
                *[[5, 5, 5, 5]] * 60,
                [1] * 6,
            ]
        ),
        *[
            (None, [99, 99, 99, 99]),
            (10, [-99, 0, 0, 0]),
            (10, [-99, 0, 0, 0]),
            (-5, [1, 2, 3, 4]),
        ],
    ],
    "huge": list(
        enumerate(
            [
                [2**62, 3],
                [2**62, 1],
                [-(2**63), 0],
                [1, 2**40],
                [1, 2**40 + 1],
                [0, 2**20 + 1],
            ]
        )
    ),
    "fewer than k": [(0, [1]), (1, [-2]), (5, [0])],
    "only the query": [(0, [])],
    "no query": [(1, [1])],
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_matches_brute_force(spark, case):
    assert_same_rows(
        search(spark, CASES[case], pivots=12, lane_rows=8, slice_rows=50),
        brute_force_neighbours(CASES[case]),
    )


def test_bounds_prune_distant_clusters_without_losing_neighbours(spark, monkeypatch):
    plans = []
    original_plan = neighbours._CellSummaries.plan
    monkeypatch.setattr(
        neighbours._CellSummaries,
        "plan",
        lambda *args: plans.append(original_plan(*args)) or plans[-1],
    )
    noise = generate_vectors(2, 800)
    rows = [
        (i, [x + 900 * (axis == i % 4) for axis, x in enumerate(vector)])
        for i, vector in enumerate(noise)
    ]
    assert_same_rows(
        search(spark, rows, pivots=24, lane_rows=10), brute_force_neighbours(rows)
    )
    ((groups, routes),) = plans
    assert len(routes) < 0.4 * 24 * len(groups["group"].unique())


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.999, -0.001, 1.0],
        [],
        None,
        [0.5, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    actual = records(df.select(quantize(col("embedding")).alias("vector")))
    assert [row["vector"] for row in actual] == [
        [255, -1, 256],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_report_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sample_dir, "embeddings", get_expected_sql(nearest_embeddings))
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)

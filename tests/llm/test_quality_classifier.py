from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import struct

from starloom.llm.quality_classifier import score_quality, train_quality_classifier
from starloom.llm.queries import quality_scores
from starloom.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, records


def test_lasso_satisfies_optimality_conditions():
    rng, l1_penalty = np.random.default_rng(1), 0.01
    features = rng.random((3000, 12)) < 0.3
    labels = (
        rng.random(3000) < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ).astype(float)
    intercept, weights = lasso_logistic(features, labels, l1_penalty)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -l1_penalty, l1_penalty], abs=1e-4
    )
    assert np.abs(gradient[2:]).max() <= l1_penalty


def test_sparse_rule_ensemble_predicts_conjunction_on_held_out_rows(spark, capsys):
    rng = np.random.default_rng(2)
    feature_names = ["a", "b", "c", "d"]
    features = rng.random((4000, 4))
    true_labels = (features[:, 0] > 0.4) & (features[:, 1] <= 0.7)
    ensemble = fit_rule_ensemble(
        feature_names,
        features[:3000],
        (true_labels ^ (rng.random(4000) < 0.02))[:3000].astype(float),
    )
    assert 0 < len(ensemble.weights) <= 30
    assert " and " in str(ensemble)
    held_out_df = spark.createDataFrame(
        pa.table(list(features[3000:].T), names=feature_names)
    )
    scores_df = held_out_df.select(
        ensemble.probability(struct(*feature_names)).alias("score")
    )
    assert_native_plan(scores_df, capsys)
    assert (
        np.mean((scores_df.toArrow()["score"].to_numpy() > 0.5) == true_labels[3000:])
        >= 0.97
    )


def test_handles_edge_case_rows_and_labels(spark):
    # Synthetic uppercase texts represent low-quality documents.
    texts = [
        generate_text(seed, 60).upper() if seed % 2 else generate_text(seed, 60)
        for seed in range(200)
    ]
    rows = [
        *texts,
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *[{"doc_id": 0, "text": texts[0]}, {"doc_id": None}] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "label", "quality")
    labels = [
        *((i, 1 - i % 2) for i in range(150)),
        (0, 1),
        (151, None),
        (152, 7),
        (None, 1),
        (9999, 0),
    ]
    classifier = train_quality_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), 100
    )
    scored = records(score_quality(docs, classifier))
    assert len(scored) == len(rows)
    assert all(0 <= row["score"] <= 1 and row["label"] == "clash" for row in scored)
    assert all(
        (row["score"] >= 0.7) == row["text"].islower()
        for row in scored
        if row["text"] in texts
    )


@pytest.mark.parametrize(
    "texts, labels, scores",
    [([], [], []), (["a"], [], [0.5]), (["a"], [(0, 1)], [2 / 3])],
)
def test_falls_back_to_prior_with_too_few_labels(spark, texts, labels, scores):
    docs = documents(spark, texts)
    classifier = train_quality_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert [
        row["score"] for row in records(score_quality(docs, classifier))
    ] == pytest.approx(scores)


def test_report_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    results_by_id = index_by_id(quality_scores(spark, sample_dir))
    labels = read_records(sample_dir, "labels")
    for doc_id, row in results_by_id.items():
        assert (row["held_out"], row["predicted"]) == (
            crc32(str(doc_id).encode()) % 4 == 2,
            row["score"] >= 0.7,
        )
    held_out = [label for label in labels if results_by_id[label["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                results_by_id[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        >= 0.94
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    docs = [
        {**row, "lang": "xx", "source": "web"}
        for row in read_records(sample_dir, "documents")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(docs[::-1]), tmp_path / "documents.parquet")
    assert index_by_id(quality_scores(spark, str(tmp_path))) == results_by_id

"""Tests for the models that impute missing flags and scores, evaluated on held-out rows."""

from __future__ import annotations

import math
from statistics import fmean

import pytest

from starloom.jobs.quality.gaps import learn_internal_contact, learn_relationship_score
from tests.support import assert_same_rows, read_records, records, write_tables


def join_to_facts(predictions_df, input_dir):
    facts_by_id = {
        row["person_contact_id"]: row for row in read_records(input_dir, "fact_contact")
    }
    rows = [
        {**facts_by_id.pop(row["person_contact_id"]), **row}
        for row in records(predictions_df)
    ]
    assert not facts_by_id
    return rows


def expected_split(row, is_labelled):
    return (
        ("train" if row["person_contact_id"] % 5 else "test")
        if is_labelled
        else "unlabelled"
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_imputes_internal_contact_flags(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = join_to_facts(learn_internal_contact(spark, input_dir), input_dir)
    for row in rows:
        flag = row["internal_contact"]
        assert row["split"] == expected_split(row, flag is not None)
        assert 0 <= row["probability"] <= 1
        assert row["predicted"] == (row["probability"] >= 0.5)
        assert row["filled_flag"] == (row["predicted"] if flag is None else flag)
    if tables == "sample_dir":
        assert (
            fmean(
                row["predicted"] == row["internal_contact"]
                for row in rows
                if row["split"] == "test"
            )
            >= 0.83
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_imputes_relationship_scores(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = join_to_facts(learn_relationship_score(spark, input_dir), input_dir)
    for row in rows:
        is_valid = (
            row["relationship_score"] is not None
            and 0 <= row["relationship_score"] <= 1
        )
        assert row["split"] == expected_split(row, is_valid)
        assert 0 <= row["predicted_score"] <= 1
        assert (
            row["filled_score"]
            == row["relationship_score" if is_valid else "predicted_score"]
        )
    if tables == "sample_dir":
        train_mean = fmean(
            row["relationship_score"] for row in rows if row["split"] == "train"
        )
        test_rows = [row for row in rows if row["split"] == "test"]
        actual = [row["relationship_score"] for row in test_rows]
        error = math.dist(actual, [row["predicted_score"] for row in test_rows])
        assert error <= 0.65 * math.dist(actual, [train_mean] * len(actual))


@pytest.mark.parametrize(
    ("job", "label", "prediction"),
    [
        (learn_internal_contact, {"internal_contact": False}, "probability"),
        (learn_relationship_score, {"relationship_score": 0.0}, "predicted_score"),
    ],
)
def test_model_is_independent_of_test_labels_and_row_order(
    spark, awkward_dir, data_dir, job, label, prediction
):
    facts = read_records(awkward_dir, "fact_contact")
    relabelled = [
        fact if fact["person_contact_id"] % 5 else {**fact, **label}
        for fact in reversed(facts)
    ]
    write_tables(
        data_dir,
        fact_contact=relabelled,
        dim_person=read_records(awkward_dir, "dim_person"),
    )
    compare_cols = ("person_contact_id", prediction)
    assert_same_rows(
        job(spark, data_dir).select(*compare_cols),
        job(spark, awkward_dir).select(*compare_cols),
    )


@pytest.mark.parametrize("flags", [[True], [True, True], [True, False]], ids=str)
def test_models_fit_small_training_sets(spark, data_dir, flags):
    facts = [
        dict(
            person_contact_id=row_id,
            platform_id=row_id,
            internal_contact=flag,
            relationship_score=float(flag),
        )
        for row_id, flag in enumerate(flags, start=1)
    ]
    write_tables(data_dir, fact_contact=facts, dim_person=[])
    flag_predictions = join_to_facts(learn_internal_contact(spark, data_dir), data_dir)
    assert all(row["predicted"] == row["internal_contact"] for row in flag_predictions)
    score_predictions = join_to_facts(
        learn_relationship_score(spark, data_dir), data_dir
    )
    assert all(
        abs(row["predicted_score"] - row["relationship_score"]) < 0.1
        for row in score_predictions
    )

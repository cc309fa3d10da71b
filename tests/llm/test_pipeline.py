from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from starloom.llm.pieces import Decoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import column, records

# Fake credential, used only for testing.
SECRET = "password=0f3a9c5e71b2"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [
        f"{generate_text(0, 300)} {SECRET}",
        *(generate_text(seed, 200) for seed in range(1, 60)),
    ]
    clean_rows = [
        {"text": text, "source": ["a", "b", None][i % 3]}
        for i, text in enumerate(texts)
    ]
    rows_to_drop = [
        texts[1],
        apply_random_edits(texts[2], 1, 2),
        {**clean_rows[3], "doc_id": 3},
        "spam and eggs " * 50,
        *EDGE_CASE_TEXTS,
    ]
    directory = str(tmp_path_factory.mktemp("corpus"))
    with_conflicting_columns(
        documents(spark, clean_rows + rows_to_drop), "kept", "copies"
    ).write.parquet(f"{directory}/documents.parquet")
    return directory


def test_each_stage_produces_expected_output_and_full_run_matches(
    spark, corpus_dir, tmp_path
):
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], corpus_dir).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    input_df, filtered_df, deduplicated_df, masked_df, mixed_df, encoded_df = stage_dfs
    assert (
        filtered_df.schema
        == deduplicated_df.schema
        == masked_df.schema
        == mixed_df.schema
        == input_df.schema
    )
    assert column(filtered_df, "doc_id") == sorted([*range(62), 3])
    assert (
        column(deduplicated_df, "doc_id")
        == column(masked_df, "doc_id")
        == list(range(60))
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in records(masked_df)
        if row["n_chars"] == len(row["text"])
    }
    assert texts == {
        0: f"{generate_text(0, 300)} password=[SECRET]",
        **{seed: generate_text(seed, 200) for seed in range(1, 60)},
    }
    sources = column(mixed_df, "source")
    assert [sources.count(name) for name in ("a", "b", None)] == pytest.approx(
        [37.5, 15, 7.5], abs=1.5
    )

    rows = records(encoded_df)
    decoder = Decoder(Vocabulary.load())
    assert all(
        decoder.text(np.frombuffer(row["packed_ids"], "<u4")) == texts[row["doc_id"]]
        for row in rows
    )
    assert column(encoded_df, "doc_id") == column(mixed_df, "doc_id")
    assert column(corpus_pipeline.run(spark, corpus_dir), "ids_sha256") == column(
        encoded_df, "ids_sha256"
    )


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []

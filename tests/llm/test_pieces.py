from __future__ import annotations

import os
import struct
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm.pieces import (
    DEFAULT_MODEL,
    Decoder,
    Encoder,
    Vocabulary,
    decode_ids,
    encode_texts,
    round_trip,
)
from starloom.llm.queries import piece_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, records

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<s> </s><unk><0x41>",
    "▁a ▁ ▁▁b",
    " " * 37,
    "a  \n  b   ",
    "a" * 200_001,
    generate_text(1, 60_000),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL),
        add_bos=True,
        add_eos=True,
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n-=aeinst", max_size=200), min_size=1))
def test_encoder_matches_sentencepiece_on_arbitrary_text(library, encoder, texts):
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == library.encode(texts)


def test_encoder_matches_sentencepiece_on_vocabulary_and_repeated_spaces(
    library, vocabulary, encoder
):
    texts = [
        *vocabulary.ids,
        "".join(vocabulary.ids),
        *(f"a{' ' * count}b{' ' * count}" for count in range(70)),
    ]
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == library.encode(texts)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 3) | st.integers(0, 270) | st.integers(0, 31_999)))
def test_decoder_matches_sentencepiece_on_arbitrary_ids(library, decoder, ids):
    assert decoder.text(ids) == library.decode(ids)


def test_round_trip_handles_edge_cases_and_preserves_columns(
    spark, library, vocabulary
):
    docs = with_conflicting_columns(
        documents(spark, [*TEXTS, *[{"doc_id": None, "text": "twice"}] * 2]),
        "ids",
        "decoded",
    )
    round_trip_df = round_trip(docs, vocabulary)
    two_step_df = decode_ids(
        encode_texts(round_trip_df.withColumnRenamed("decoded", "at_once"), vocabulary),
        vocabulary,
    )
    rows = records(two_step_df)
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = library.encode(row["text"] or "")
        assert (row["ids"], row["n_tokens"], row["packed_ids"]) == (
            ids,
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
        )
        assert row["decoded"] == row["at_once"] == library.decode(ids)
        assert row["a.b"] == "clash"


def test_invalid_ids_decode_to_null(spark, vocabulary):
    df = spark.createDataFrame(
        [(None,), ([1, None],), ([-1],), ([32_000],), ([],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(df, vocabulary).collect()] == [
        None,
        None,
        None,
        None,
        "",
    ]


def test_empty_table(spark, vocabulary):
    assert records(round_trip(documents(spark, []), vocabulary)) == []


def test_report_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids).encode()).hexdigest(),
        }

    assert_same_rows(
        piece_round_trip(spark, sample_dir),
        list(map(build_expected_row, read_records(sample_dir, "documents"))),
    )

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from starloom.llm.queries import repeated_substrings
from starloom.llm.substrings import deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, records


def brute_force_substring_dedup(rows, length=50):
    def get_byte_windows(row):
        data = (row["text"] or "").encode()
        return data, [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]

    def get_rank(row):
        return float("inf") if row["doc_id"] is None else row["doc_id"]

    min_rank_by_window = {}
    for row in sorted(rows, key=get_rank, reverse=True):
        min_rank_by_window |= dict.fromkeys(get_byte_windows(row)[1], get_rank(row))
    for row in rows:
        (data, windows), doc_rank = get_byte_windows(row), get_rank(row)
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if min_rank_by_window[window] < doc_rank:
                duplicate_mask[start : start + length] = b"\x01" * length
        yield {
            "doc_id": row["doc_id"],
            "n_bytes": len(data),
            "spans": [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"\x01+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        }


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=80),
    st.integers(1, 20),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(values, limit):
    data = np.array(values, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [
        (bytes(values) * (limit + 1))[offset : offset + limit]
        for offset in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 20_000, "copies_per_lane": 2}])
def test_matches_brute_force_on_edge_cases(spark, sizes):
    passage = generate_text(1, 80)
    long_text = generate_text(2, 15_000)
    rows = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 9)} {passage} {generate_text(-seed * 77, 9)}"
            for seed in range(10, 25)
        ),
        *(apply_random_edits(passage, seed, 2) for seed in range(15)),
        *[
            long_text,
            apply_random_edits(long_text, 1, 40),
            "x" * 70_000,
            "y" + "x" * 50,
            "x" * 49,
        ],
        *["é漢🙂" * 9, "ü漢🙂" + "é漢🙂" * 9],
        *[passage[:30], passage[30:60], generate_text(3, 20) * 3],
        *[{"doc_id": 900, "text": generate_text(4, 30)}] * 2,
        *[{"doc_id": None, "text": generate_text(4, 40)}] * 2,
        {"doc_id": -(2**63), "text": passage[100:200]},
    ]
    docs_df = documents(spark, rows)
    result_df = deduplicate_substrings(
        with_conflicting_columns(docs_df, "block", "start", "kept"), **sizes
    )
    assert_same_rows(result_df, list(brute_force_substring_dedup(records(docs_df))))


@pytest.mark.parametrize("length", [1, 9, 14])
def test_custom_lengths_match_brute_force_on_repetitive_text(spark, length):
    rng = random.Random(length)
    docs_df = documents(
        spark, ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    )
    result_df = deduplicate_substrings(
        docs_df, length, block_bytes=900, copies_per_lane=4
    )
    assert_same_rows(
        result_df, list(brute_force_substring_dedup(records(docs_df), length))
    )


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(1, 50), generate_text(2, 50)]]
)
def test_handles_input_without_duplicates(spark, texts):
    docs_df = documents(spark, texts)
    assert_same_rows(
        deduplicate_substrings(docs_df),
        list(brute_force_substring_dedup(records(docs_df))),
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_substring_dedup(read_records(sample_dir, "documents"))
    ]
    assert_same_rows(repeated_substrings(spark, sample_dir), expected)

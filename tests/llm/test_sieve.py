from __future__ import annotations

import pytest

from starloom.llm import sieve
from tests.support import column


@pytest.mark.parametrize("bitmap_rows, most_doubtful", [(2**20, 101), (2, 700)])
def test_bitmap_split_preserves_all_rows_with_no_false_negatives(
    spark, monkeypatch, bitmap_rows, most_doubtful
):
    monkeypatch.setattr(sieve, "BITMAP_ROWS", bitmap_rows)
    candidate_ids, unmatched_ids = (
        column(df, "id")
        for df in sieve.split_by_key_bitmap(
            spark.range(1000), spark.range(0, 1000, 10), "id"
        )
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert set(range(0, 1000, 10)) <= set(candidate_ids)
    assert len(candidate_ids) <= most_doubtful

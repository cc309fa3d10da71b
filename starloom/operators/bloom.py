"""Use a Bloom filter to find the rows of a large table that cannot match a join, without shuffling them.

A size-bounded filter is built from the other side's join keys and broadcast. A row whose bits aren't
all set has no matching key. There are a few false positives, and more once the filter reaches its
maximum size, but the join finds no match for them, so its result is still exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from starloom.functions.text import quoted

# Each key sets three bits of a 64-bit word, giving a false positive rate of about 4%.
KEYS_PER_WORD = 8
MOST_WORDS = 2**21


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, count: int, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that satisfy ``condition`` and whose ``key`` may be in ``keys``, and the rest.

    ``count`` is the approximate number of keys. ``key`` must have the same type on both sides, and
    ``condition`` must never be null.
    """
    if "collate" in rows.select(quoted(key)).schema.simpleString():
        # Strings that compare equal under a collation may have different hashes.
        return rows, rows.limit(0)
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = expr(
        f"pmod(shiftright({hash_sql}, 18), {min(count // KEYS_PER_WORD + 1, MOST_WORDS)})"
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = condition & expr(f"(({bitmask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)

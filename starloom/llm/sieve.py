"""Pre-filter a join with a broadcast bitmap to avoid shuffling documents that can't match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from starloom.llm.columns import temp_column_name
from starloom.sources.scratch import materialize

# Maximum number of 64-bit rows in the bitmap, regardless of the number of keys.
BITMAP_ROWS = 2**20


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys`` on the column ``key``.

    Uses a broadcast bitmap of key hashes (a single-hash Bloom filter), so only the possible matches need the exact
    join. Beyond tens of millions of keys the bitmap saturates and every row becomes a possible match.
    """
    key_hash = xxhash64(key)
    bucket_col = temp_column_name()
    bits_col = temp_column_name()
    bucket = pmod(shiftright(key_hash, 6), lit(BITMAP_ROWS))
    bit_index = pmod(key_hash, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = materialize(
        keys.groupBy(bucket.alias(bucket_col)).agg(bit_or(mask).alias(bits_col))
    )
    joined = rows.join(broadcast(bitmap), bucket == col(bucket_col), "left")
    is_set = getbit(zeroifnull(bits_col), bit_index) == 1
    return joined.filter(is_set).drop(bucket_col, bits_col), joined.filter(
        ~is_set
    ).drop(bucket_col, bits_col)

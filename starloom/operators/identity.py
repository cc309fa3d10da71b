"""Surrogate ids and column defaults for new rows.

Rows are bucketed by a hash of their key and numbered within each bucket, which needs neither a
global sort nor a shared counter. Ids are deterministic regardless of input partitioning, so a task
that is retried after an executor is lost assigns the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from starloom.functions.dates import timestamp_sql
from starloom.functions.digests import pack, recode_columns, unpack
from starloom.functions.text import quoted
from starloom.sources.layouts import RUN_TIME_MARKER, Layout

ID_BUCKETS = 2**16
# Dense ids use fewer buckets because all bucket counts must be gathered in a single partition.
DENSE_ID_BUCKETS = 2**12


def with_ids(
    rows: DataFrame,
    name: str,
    after: int,
    unique_by: Sequence[str],
    packed: Sequence[str] = (),
) -> DataFrame:
    """Add unique ids above ``after`` in one pass. Ids are interleaved across buckets, which leaves small gaps.

    String columns in ``packed``, such as the key and hash, are packed for the shuffle. This doesn't affect the ids.
    """
    bucketed = _with_hash_bucket(rows, unique_by, ID_BUCKETS)
    if packed:
        shuffled = bucketed.select(
            recode_columns(bucketed.schema, packed, pack)
        ).repartition("_lane")
        bucketed = shuffled.select(recode_columns(bucketed.schema, packed, unpack))
    ranked = _rank_within_bucket(bucketed, unique_by)
    return ranked.withColumn(
        name, expr(f"{after} + (_rank - 1) * {ID_BUCKETS} + _lane + 1")
    ).drop("_lane", "_rank")


def with_dense_ids(
    rows: DataFrame, name: str, after: int, unique_by: Sequence[str]
) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``, at the cost of an extra pass to count the rows."""
    bucketed = _with_hash_bucket(rows, unique_by, DENSE_ID_BUCKETS)
    # One row per bucket, so at most DENSE_ID_BUCKETS rows are summed in one task and broadcast.
    offset = F.sum("count").over(Window.orderBy("_lane")) - col("count")
    bucket_offsets = (
        bucketed.groupBy("_lane").count().select("_lane", offset.alias("_offset"))
    )
    ranked = _rank_within_bucket(bucketed, unique_by).join(
        broadcast(bucket_offsets), "_lane"
    )
    return ranked.withColumn(name, expr(f"{after} + _offset + _rank")).drop(
        "_lane", "_rank", "_offset"
    )


def with_defaults(rows: DataFrame, layout: Layout, run_time: datetime) -> DataFrame:
    """Add the layout columns missing from ``rows``, filled with their default value or null."""
    existing_columns = {name.lower() for name in rows.columns}
    defaults = {
        name: sql.replace(RUN_TIME_MARKER, timestamp_sql(run_time))
        for name, sql in layout.defaults.items()
    }
    return rows.withColumns(
        {
            column.name: expr(defaults.get(column.name, "NULL")).cast(column.dataType)
            for column in layout.schema
            if column.name.lower() not in existing_columns
        }
    )


def _with_hash_bucket(
    rows: DataFrame, unique_by: Sequence[str], num_buckets: int
) -> DataFrame:
    keys_sql = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in unique_by)
    hash_prefix = f"left(md5(concat_ws('|', {keys_sql})), 4)"
    return rows.withColumn(
        "_lane", expr(f"CAST(conv({hash_prefix}, 16, 10) AS INT) % {num_buckets}")
    )


def _rank_within_bucket(bucketed: DataFrame, unique_by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy("_lane").orderBy(*map(quoted, unique_by))
    return bucketed.withColumn("_rank", row_number().over(window).cast("long"))

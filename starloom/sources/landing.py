"""Read-only landing tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.layouts import LAYOUTS

MAX_BATCH_BYTES = 2**40
# By default Spark skips files more than a week older than the newest one, such as restored files.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table, using its declared schema if it has one."""
    reader = spark.read.schema(LAYOUTS[name].schema) if name in LAYOUTS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a feed as a file stream, using its declared schema if it has one.

    ``batch_bytes`` limits the micro-batch size; a larger backlog is split across multiple micro-batches.
    """
    schema = (
        LAYOUTS[name].schema
        if name in LAYOUTS
        else read_table(spark, data_dir, name).schema
    )
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # The file source accepts a single file only as a glob pattern, so wrap the name in braces.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))

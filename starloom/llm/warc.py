"""Read, write and deduplicate WARC archives, storing each payload once and its duplicates as revisit records.

``deduplicate_archives`` reads and writes files directly. The other functions operate on *records*: rows matching
``RECORD_SCHEMA``. Tasks stream files through Arrow's file systems, so archives can be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import Any
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    format_string,
    length,
    lit,
    lpad,
    max_by,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from starloom.llm.columns import let
from starloom.llm.warc_format import HEADERS, serialize_record, parse_records
from starloom.operators.joins import lookup_join
from starloom.sources.files import HadoopFileSystem
from starloom.sources.scratch import ScratchDirectory, materialize

RECORD_SCHEMA = (
    "record_type string, record_id string, date string, url string, page_id long, payload_digest string, "
    "original_id string, original_url string, original_date string, http_head binary, payload binary"
)
_FIELDS = (*HEADERS, "http_head", "payload")
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_BATCH_RECORDS = 256
_MAX_BATCH_BYTES = 2**22


def payload_digest(payload: Column) -> Column:
    """Return a payload's SHA-1 digest in WARC format: ``sha1:`` followed by 32 Base32 characters."""

    def hex_to_base32(digest: Column) -> Column:
        # Every ten hex digits map to eight Base32 characters.
        parts = (
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*parts),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), let(sha1(payload), hex_to_base32))


def build_response_records(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``, with ``date`` as the capture time.

    Null html is treated as empty, a null url becomes ``about:blank``, and a null id stays null. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        lit("response").alias("record_type"),
        lit(date).alias("date"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        col("page_id").cast("long").alias("page_id"),
        payload_digest(payload).alias("payload_digest"),
        *(
            lit(None).cast("string").alias(name)
            for name in ("original_id", "original_url", "original_date")
        ),
        format_string(_HTTP_HEADER_TEMPLATE, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )
    return records.withColumn(
        "record_id", _record_id("page_id", "url", "date", "payload_digest")
    ).select(*_FIELDS)


def deduplicate(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Deduplicate responses with payloads of at least ``min_bytes`` by digest, converting duplicates to revisits.

    The response with the highest ``page_id`` is kept; null ids rank lowest, and the record id breaks ties. Exact
    duplicate rows share a record id and are treated identically. New revisits get a new id and a null payload;
    existing revisits are updated to reference the retained response. Only headers are aggregated, so a hot digest
    is reduced to one row per task. Empty input returns an empty DataFrame.
    """
    marked = _mark_revisits(
        _with_payload_metadata(records.select(*_FIELDS)), min_bytes, materialize
    )
    return marked.withColumn("payload", when(~col("refers"), col("payload"))).select(
        *_FIELDS
    )


def deduplicate_archives(
    spark: SparkSession, source: str, folder: str, min_bytes: int = 0
) -> int:
    """Deduplicate the archives in ``source`` into a new ``folder`` and return the number of records written.

    Applies the same rules as ``deduplicate``. Payloads are never shuffled, regardless of the number of duplicates:
    updated headers are sent to a task that streams their source file again. Even with a hot digest, a task only
    holds the headers of one file. Record order is preserved, and records other than responses and revisits are
    dropped. If there are no input archives, none are written.
    """
    target = _resolve_new_folder(spark, folder)
    paths = _list_archive_paths(spark, source)
    # The shuffle is tiny compared with the files it represents, so Spark would coalesce it into too few partitions.
    num_partitions = paths.count() or 1
    with ScratchDirectory(spark) as scratch:
        headers = scratch.store(
            _with_payload_metadata(_read_archive_files(paths)).drop(
                "http_head", "payload"
            )
        )
        revisits = (
            _mark_revisits(headers, min_bytes, scratch.store)
            .where("refers")
            .select("path", "place", *HEADERS)
        )
        files_by_path, revisits_by_path = (
            df.repartition(num_partitions, "path").groupBy("path")
            for df in (paths, revisits)
        )
        write_counts = files_by_path.cogroup(revisits_by_path).applyInArrow(
            lambda file, file_revisits: _rewrite_archive(target, file, file_revisits),
            "records long",
        )
        return _execute_and_commit(write_counts, folder)


def resolve_revisits(
    records: DataFrame, restore: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Join revisits to responses on payload digest and copy the ``restore`` columns from the response.

    Adds ``refers_to``, the matching response's ``page_id`` (the highest, if several match). It is null for responses.
    Unmatched revisits are kept, with nulls in these columns.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    original_response = max_by(
        struct("page_id", *restore), struct("page_id", "record_id")
    ).alias("original")
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit).select(struct("*").alias("revisit"))
    revisit_digests = revisits.select("revisit.payload_digest").distinct()
    referenced_responses = lookup_join(
        responses, revisit_digests, "payload_digest", "left_semi"
    )
    originals = materialize(
        referenced_responses.groupBy(col("payload_digest").alias("shared")).agg(
            original_response
        )
    )
    joined = revisits.join(
        originals, col("revisit.payload_digest") == col("shared"), "left"
    )
    resolved = col("revisit").withField("refers_to", col("original.page_id"))
    for name in restore:
        resolved = resolved.withField(name, col("original")[name])
    restored = joined.select(resolved.alias("revisit")).select("revisit.*")
    return responses.withColumn("refers_to", lit(None).cast("long")).unionByName(
        restored
    )


def write_archives(records: DataFrame, folder: str) -> int:
    """Write one ``.warc.gz`` file per non-empty partition and return the number of records written.

    ``folder`` must not exist yet and must be accessible to all executors. Each task writes to a hidden temporary
    file and renames it on completion, so a retry replaces the whole file. Spaces and control characters in header
    values are percent-encoded.
    """
    write_partition = partial(
        _write_partition, _resolve_new_folder(records.sparkSession, folder)
    )
    return _execute_and_commit(
        records.select(*_FIELDS).mapInArrow(write_partition, "records long"), folder
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all ``.warc`` and ``.warc.gz`` files in a folder.

    Each task buffers a few megabytes of records at a time, or a single record if that is larger.
    """
    return _read_archive_files(_list_archive_paths(spark, folder)).select(*_FIELDS)


def _with_payload_metadata(records: DataFrame) -> DataFrame:
    """Add the payload size and compute any missing payload digests, as required by ``_mark_revisits``."""
    digest = coalesce("payload_digest", payload_digest(col("payload")))
    return records.withColumns(
        {"payload_digest": digest, "payload_bytes": length("payload")}
    )


def _mark_revisits(
    records: DataFrame, min_bytes: int, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Flag duplicate records in the ``refers`` column and set their revisit headers."""
    is_revisit = col("record_type") == "revisit"
    is_eligible = ~is_revisit & (col("payload_bytes") >= min_bytes)
    original_response = F.max(
        when(is_eligible, struct("page_id", "record_id", "url", "date"))
    ).alias("original")
    digest_groups = records.groupBy(col("payload_digest").alias("shared")).agg(
        original_response, F.count("*").alias("captures")
    )
    # Materialize the duplicate digests so Spark knows their size. If small, they are broadcast and no record is shuffled.
    originals = materialize_fn(
        digest_groups.where("captures > 1 AND original IS NOT NULL").drop("captures")
    )
    joined = records.join(originals, col("payload_digest") == col("shared"), "left")
    is_duplicate = col("original").isNotNull() & ~col("record_id").eqNullSafe(
        col("original.record_id")
    )
    revisit_headers = {
        "record_type": lit("revisit"),
        "record_id": when(is_revisit, col("record_id")).otherwise(
            _record_id("record_id", "original")
        ),
        "original_id": col("original.record_id"),
        "original_url": col("original.url"),
        "original_date": col("original.date"),
    }
    updates = {
        name: when(is_duplicate, value).otherwise(col(name))
        for name, value in revisit_headers.items()
    }
    return joined.withColumns({**updates, "refers": is_duplicate})


def _record_id(*fields: str) -> Column:
    """Build a name-based UUID so that record ids are deterministic across task retries."""
    digest = md5(to_json(struct(*fields)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop path to an Arrow file system and path. Hadoop doesn't escape local paths and uses ``s3a`` for S3."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of each archive. Spark partitions the files by size without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )


def _iter_archive_records(path: str) -> Iterator[dict[str, Any]]:
    """Yield each record of an archive, adding the archive's ``path`` and the record's index as ``place``."""
    filesystem, file_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(file_path, compression=None) as archive:
        for index, record in enumerate(parse_records(archive)):
            yield record | {"path": path, "place": index}


def _read_archive_files(paths: DataFrame) -> DataFrame:
    spark_schema = DataType.fromDDL(f"{RECORD_SCHEMA}, path string, place long")
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record
            for batch in batches
            for path in batch["path"]
            for record in _iter_archive_records(path.as_py())
        ):
            buffer.append(record)
            buffered_bytes += len(record["payload"] or b"")
            if len(buffer) == _MAX_BATCH_RECORDS or buffered_bytes >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return paths.mapInArrow(read_partition, spark_schema)


def _resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's absolute path for use on executors. Raises ``FileExistsError`` if it already exists."""
    filesystem = HadoopFileSystem(spark)
    if filesystem.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    return filesystem.absolute(folder)


def _execute_and_commit(write_counts: DataFrame, folder: str) -> int:
    """Run the write tasks, create the ``_SUCCESS`` marker and return the total record count."""
    count = write_counts.agg(F.sum("records")).first()[0] or 0
    HadoopFileSystem(write_counts.sparkSession).create_text(
        f"{folder}/_SUCCESS", "", folder
    )
    return count


def _write_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, _MAX_BATCH_RECORDS)
        for batch in batches
        for offset in range(0, len(batch), _MAX_BATCH_RECORDS)
    )
    records = (record for chunk in chunks for record in chunk.to_pylist())
    if first_record := next(records, None):
        part_id = f"{TaskContext.get().partitionId():05d}"
        yield pa.record_batch(
            {"records": [_write_file(folder, part_id, chain([first_record], records))]}
        )


def _rewrite_archive(folder: str, file: pa.Table, revisits: pa.Table) -> pa.Table:
    path = file["path"][0].as_py()
    updates_by_index = {
        revisit["place"]: revisit | {"payload": None}
        for revisit in revisits.to_pylist()
    }
    records = (
        record | updates_by_index.get(record["place"], {})
        for record in _iter_archive_records(path)
    )
    return pa.table(
        {"records": [_write_file(folder, uuid5(NAMESPACE_URL, path).hex, records)]}
    )


def _write_file(folder: str, part_id: str, records: Iterable[dict[str, Any]]) -> int:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid4().hex}"
    count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_MAX_BATCH_BYTES
    ) as archive:
        for record in records:
            archive.write(serialize_record(record))
            count += 1
    filesystem.move(temp_path, f"{path}/part-{part_id}.warc.gz")
    return count

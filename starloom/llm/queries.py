"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings.

Each query returns a report of counts, flags and digests by id. Call the operators directly to get the underlying
texts, token ids and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
)

from starloom.llm import warc
from starloom.llm.jaccard import jaccard_join
from starloom.llm.license_scan import scan_licenses
from starloom.llm.mixing import mix_sources
from starloom.llm.neighbours import quantize, top_inner_products
from starloom.llm.pieces import Vocabulary, round_trip
from starloom.llm.quality_classifier import score_quality, train_quality_classifier
from starloom.llm.quality_rules import evaluate_quality
from starloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from starloom.llm.substrings import deduplicate_substrings
from starloom.sources.landing import read_table
from starloom.sources.scratch import materialize, new_folder, shared_folder

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_SCORE_THRESHOLD = 0.7


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list them as ``kind:start:end``, without exposing their values.

    ``base_sha256`` hashes the list of regex matches, and ``values_sha256`` hashes the same list with assignment
    spans narrowed to their values. ``spans`` also includes secrets detected by the Markov models.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def to_value_span(span: Column) -> Column:
        rank = array_position(lit(list(PATTERN_KINDS)), span["kind"])
        return struct(
            span["value_start"].alias("start"),
            rank,
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    pattern_spans = filter_by_kind(*PATTERN_KINDS)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
        sha2(
            format_spans(sort_array(transform(pattern_spans, to_value_span))), 256
        ).alias("values_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary.load(model_path)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at 80% Jaccard similarity of word 5-grams."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with sources weighted 5, 2 and 1 in turn."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and report each page's record.

    The archives are left in ``output_dir``, by default a new directory in the shared folder. Sizes and digests are
    computed from the payloads read back, so they verify the archive contents.
    """
    output_dir = output_dir or new_folder(shared_folder(spark), "starloom-archives")
    warc.write_archives(
        warc.deduplicate(
            warc.build_response_records(read_table(spark, data_dir, "pages"))
        ),
        output_dir,
    )
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": coalesce(
            warc.payload_digest(col("payload")), "payload_digest"
        ),
    }
    records = warc.read_archives(spark, output_dir).withColumns(payload_columns)
    headers = materialize(
        records.select("page_id", "record_id", "record_type", *payload_columns)
    )
    unprefixed_digest = substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    resolved = warc.resolve_revisits(headers, restore=("payload_bytes",))
    return resolved.select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents, and hash the rest."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five other embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. A quarter of the ids are ``held_out`` for evaluation."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    classifier = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, licence category and matching sentences. Lists are comma-separated."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences", ",").alias("license_sentences"),
    )

"""Corpus preprocessing pipeline: filter, deduplicate, mask, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but
the last preserve their input columns, regardless of name. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.mixing import take_mix
from starloom.llm.pieces import Vocabulary, round_trip
from starloom.llm.quality_rules import filter_by_quality
from starloom.llm.queries import SOURCE_WEIGHTS
from starloom.llm.secret_scan import mask_secrets
from starloom.sources.landing import read_table
from starloom.sources.scratch import ScratchDirectory, materialize

# By default an Arrow batch holds tens of megabytes of text. The JVM and each Python worker retain off-heap
# buffers of that size across stages.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def _apply_batch_limits(spark: SparkSession) -> None:
    """Apply ``BATCH_LIMITS``. They don't affect results, and stay set because the stages are evaluated lazily."""
    for key, value in BATCH_LIMITS.items():
        spark.conf.set(key, value)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts and perplexity outliers. Duplicate rows are kept or dropped together."""
    _apply_batch_limits(spark)
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates. Texts with no words form one group."""
    _apply_batch_limits(spark)
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each text and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, keeping its id, to weight sources 5, 2 and 1 in turn (null source last)."""
    return take_mix(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into little-endian 32-bit ids and add SHA-256 checksums. Null text is encoded as empty."""
    _apply_batch_limits(spark)
    return round_trip(docs, Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "packed_ids",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", mask),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table. Each stage reads its input from Parquet in the shared directory."""
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDirectory(spark) as scratch:
        for stage in initial_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        # The result is lazy, so its input must outlive the scratch directory.
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

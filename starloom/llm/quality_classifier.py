"""Train and apply a document quality classifier: a sparse rule ensemble over text statistics."""

from __future__ import annotations

import math
import string
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from starloom.llm.batches import columns_to_numpy, map_column_values
from starloom.llm.columns import temp_column_name, text_bytes
from starloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

# Punctuation common in prose. "!" and "?" have their own class; other ASCII punctuation counts as a symbol.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = [
    np.frombuffer(characters.encode(), np.uint8)
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _PROSE_PUNCTUATION,
        "!?",
        "".join(
            char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
        ),
    )
]


class TextStatistics(NamedTuple):
    """The classifier's input features. Character shares and word lengths are measured in bytes."""

    upper_share: float
    digit_share: float
    punctuation_share: float
    exclamation_share: float
    symbol_share: float
    words: float
    mean_word_length: float
    short_word_share: float
    vocabulary_richness: float
    top_word_share: float
    doubled_word_share: float
    words_per_line: float
    repeated_line_share: float
    finished_line_share: float


def text_statistics(text: bytes) -> TextStatistics:
    """Compute features over the full text. All are 0 for empty text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return TextStatistics(
        *(byte_counts[char_class].sum() / n_bytes for char_class in _CHARACTER_CLASSES),
        words=len(words),
        mean_word_length=word_lengths.sum() / n_words,
        short_word_share=np.count_nonzero(word_lengths <= 3) / n_words,
        vocabulary_richness=math.log1p(len(word_counts)) / math.log1p(n_words),
        top_word_share=max(word_counts.values(), default=0) / n_words,
        doubled_word_share=sum(map(eq, words, words[1:])) / n_words,
        words_per_line=len(words) / n_lines,
        repeated_line_share=(len(lines) - len(set(lines))) / n_lines,
        finished_line_share=sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_samples: int = 20_000
) -> RuleEnsemble:
    """Fit a rule ensemble to the ``quality`` labels of up to ``max_samples`` documents, sampled by id hash.

    Labels are dropped if they aren't 0 or 1, or if their ``doc_id`` is null or unmatched. Duplicate ids are reduced
    to their minimum label and one of their texts. With no labels, every text scores 0.5. Print the result to see
    its rules.
    """
    valid = labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).filter("label IN (0, 1)")
    matched = (
        valid.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_samples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = (
        texts.withColumn("measures", _text_statistics_column())
        .groupBy("doc_id", "label")
        .agg(F.min("measures").alias("of"))
    )
    sample = features.select("doc_id", "label", "of.*").toArrow().sort_by("doc_id")
    names = TextStatistics._fields
    return fit_rule_ensemble(
        names,
        np.column_stack(columns_to_numpy(sample, *names)),
        sample["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, classifier: RuleEnsemble) -> DataFrame:
    """Add ``score``, the predicted probability that each document is of good quality.

    Each row is scored on its full text alone, and null text is treated as empty. An existing ``score`` column is
    replaced and all others are preserved. Empty input gives empty output.
    """
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, _text_statistics_column())
        .withColumn("score", classifier.probability(col(temp_col)))
        .drop(temp_col)
    )


def _text_statistics_column() -> Column:
    schema = ", ".join(f"{name} double" for name in TextStatistics._fields)
    return map_column_values(text_bytes(), schema, lambda: text_statistics)

"""Filter documents with count-based heuristics and per-language perplexity bounds.

Gibberish has much higher perplexity than prose, and templated text much lower. A model trained on the corpus also
learns its markup and formatting, so perplexity is measured in two ``ENTROPY_UNITS``: per byte and per letter.
The latter penalises documents with a lot of markup around little text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    percentile,
    struct,
)

from starloom.llm.batches import map_column_values
from starloom.llm.columns import row_key, temp_column_name, text_bytes
from starloom.llm.jaccard import hash_word_ngrams
from starloom.llm.kneser_ney import NgramCostTable, LanguageModel, train_language_model
from starloom.llm.sieve import split_by_key_bitmap
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ENTROPY_UNITS = ("byte", "letter")
SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Digits and all non-ASCII bytes count as letters.
_NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, *ENTROPY_UNITS, "family"))
    + ", bits double, rare array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated trigrams.
    Its log perplexity must lie between the ``usual`` quantiles for its language. These bounds are widened by the
    fraction ``margin`` so that nothing is dropped from a clean corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    usual: tuple[float, float] = (0.1, 0.8)
    margin: float = 0.15


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Evaluate the quality rules for each row. By default, ``model`` is trained on all of ``docs``.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams); ``base_failed`` (failed a count-based rule); ``kept``; ``lang``; and the perplexity and its
    bounds for each unit, e.g. ``byte_perplexity``, ``byte_lowest`` and ``byte_highest``.

    Bounds are computed from all documents that pass the count-based rules, and are null for a language with none.
    Null text is treated as empty, and null languages form their own group. Rows with null or duplicate ids are
    still counted and evaluated. Other columns are ignored. Empty input gives empty output.
    """
    return _apply_quality_rules(docs, rules, model).drop("key")


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    key = temp_column_name()
    rejected = materialize(
        _apply_quality_rules(docs, rules, model)
        .filter("NOT kept")
        .select(col("key").alias(key))
        .distinct()
    )
    candidates, unmatched = split_by_key_bitmap(
        docs.withColumn(key, row_key("text", "lang")), rejected, key
    )
    return unmatched.drop(key).union(
        candidates.join(rejected, key, "left_anti").drop(key)
    )


def compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = (
        [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def _compute_text_metrics(arrays: NgramCostTable, text: bytes) -> tuple:
    # A single MinHash value, shared by exact duplicates and most near-duplicates.
    minhash = int(hash_word_ngrams(text, 5)[0]) >> 1
    return (
        *compute_text_counts(text),
        len(text) + 1,
        len(text.translate(None, _NON_ALPHANUMERIC_BYTES)) + 1,
        minhash,
        *arrays.cost(text),
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, model: LanguageModel | None
) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored = _score_documents(docs, model or train_language_model(docs)).withColumns(
        # Wrap the language in a struct to make the join key null-safe.
        {
            "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
            "language": struct("lang"),
        }
    )
    within_bounds = " AND ".join(
        f"{unit}_entropy BETWEEN {unit}_lowest AND {unit}_highest"
        for unit in ENTROPY_UNITS
    )
    aliases = {"entropy": "perplexity", "lowest": "lowest", "highest": "highest"}
    perplexities = [
        F.pow(2, f"{unit}_{suffix}").alias(f"{unit}_{aliases[suffix]}")
        for unit in ENTROPY_UNITS
        for suffix in aliases
    ]
    with_bounds = lookup_join(
        scored,
        _compute_entropy_bounds(scored.filter("NOT base_failed"), rules),
        "language",
    )
    passes_rules = expr(f"NOT base_failed AND {within_bounds}").alias("kept")
    return with_bounds.select(
        "key",
        "key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules,
        "lang",
        *perplexities,
    )


def _score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each row's counts and entropy in bits per unit. Only n-grams too rare to be broadcast are shuffled."""
    frequent = model.frequent
    metrics = map_column_values(
        text_bytes(),
        _METRICS_SCHEMA,
        lambda: partial(_compute_text_metrics, NgramCostTable(*frequent.value)),
    )
    doc_metrics = docs.select(
        row_key("text", "lang"), col("lang").cast("string"), metrics
    ).toDF("key", "lang", "of")
    doc_metrics = materialize(
        doc_metrics.select(
            "key", "lang", "of.*", monotonically_increasing_id().alias("row")
        )
    )
    rare_ngrams = doc_metrics.select("row", explode("rare").alias("gram"))
    costs = lookup_join(
        rare_ngrams, model.costs(rare_ngrams.select("gram").distinct()), "gram"
    )
    # Sum as decimals so the result is deterministic regardless of row order.
    rare_bits = costs.groupBy("row").agg(
        F.sum(col("bits").cast("decimal(18, 12)")).cast("double").alias("rare_bits")
    )
    entropies = (
        f"(bits + zeroifnull(rare_bits)) / {unit} AS {unit}_entropy"
        for unit in ENTROPY_UNITS
    )
    return materialize(
        lookup_join(doc_metrics, rare_bits, "row").selectExpr(
            "key", "lang", "family", *COUNT_COLUMNS, *entropies
        )
    )


def _compute_entropy_bounds(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the lower and upper entropy bounds for each language and unit.

    Each near-duplicate cluster counts once, so that a large one can't skew the bounds. However, the model memorises
    heavily duplicated text, so the lower bound also extends down to the lower quantile over all rows.
    """
    entropies = [f"{unit}_entropy" for unit in ENTROPY_UNITS]
    clusters = scored.groupBy("language", "family").agg(
        *(F.min(name).alias(name) for name in entropies)
    )
    # Rounding keeps the histogram that each task builds for the exact percentile small.
    quantile_aggs = [
        percentile(F.round(name, 3), list(rules.usual)).alias(unit)
        for name, unit in zip(entropies, ENTROPY_UNITS)
    ]
    quantiles = clusters.groupBy("language").agg(
        *quantile_aggs, lit(True).alias("once")
    )
    quantiles = quantiles.union(
        scored.groupBy("language").agg(*quantile_aggs, lit(False))
    )
    lower_bounds = [
        expr(f"min({unit}[0]) * {1 - rules.margin}D AS {unit}_lowest")
        for unit in ENTROPY_UNITS
    ]
    upper_bounds = [
        expr(f"max(if(once, {unit}[1], NULL)) * {1 + rules.margin}D AS {unit}_highest")
        for unit in ENTROPY_UNITS
    ]
    return quantiles.groupBy("language").agg(*lower_bounds, *upper_bounds)

"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so it needs no vocabulary or tokenizer and supports any writing system.
Each n-gram is packed into a single integer in big-endian order. Spark counts and smooths the n-grams of all
documents without pruning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from starloom.llm.batches import columns_to_numpy, hash_integers
from starloom.llm.columns import text_bytes
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDirectory, materialize

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
BEGIN, END = b"\xff", b"\xfe"
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_NGRAM_BATCH_SIZE = 2**21


def iter_ngrams(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each byte of the text and at its end marker, in batches of bounded size."""
    windows = np.ndarray(len(text) + 1, ">i8", BEGIN * 7 + text + END, strides=(1,))
    for start in range(0, len(windows), _NGRAM_BATCH_SIZE):
        yield windows[start : start + _NGRAM_BATCH_SIZE] & (256**order - 1)


class NgramCostTable(NamedTuple):
    """Lookup table of n-gram costs in ``bits``, sorted by the n-grams' ``hashes``.

    ``starts`` maps each hash prefix to its bucket offset. Hashes are uniform, so a lookup takes one or two probes.
    """

    order: int
    hashes: np.ndarray
    bits: np.ndarray
    shift: np.uint64
    starts: np.ndarray

    @classmethod
    def of(cls, order: int, ngrams: np.ndarray, bits: np.ndarray) -> NgramCostTable:
        sort_indices = np.argsort(hash_integers(ngrams))
        hashes = np.append(hash_integers(ngrams[sort_indices]), np.uint64(2**64 - 1))
        prefix_bits = len(ngrams).bit_length() + 1
        shift = np.uint64(64 - prefix_bits)
        starts = np.searchsorted(
            hashes, np.arange(2**prefix_bits, dtype=np.uint64) << shift
        ).astype(np.int32)
        return cls(order, hashes, np.append(bits[sort_indices], np.nan), shift, starts)

    def cost(self, text: bytes) -> tuple[float, np.ndarray]:
        """Return the total cost in bits of the text's n-grams found in the table, and the n-grams not found."""
        total_bits, missing_ngrams = 0.0, []
        for ngrams in iter_ngrams(text, self.order):
            hashes = hash_integers(ngrams)
            positions = self.starts.take((hashes >> self.shift).view(np.int64)).astype(
                np.int64
            )
            pending = np.flatnonzero(self.hashes.take(positions) < hashes)
            while len(pending):
                positions[pending] += 1
                pending = pending[
                    self.hashes.take(positions[pending]) < hashes[pending]
                ]
            is_found = self.hashes.take(positions) == hashes
            total_bits += self.bits.take(positions[is_found]).sum()
            missing_ngrams.append(ngrams[~is_found])
        return total_bits, np.concatenate(missing_ngrams)


@dataclass(frozen=True)
class LanguageModel:
    """A trained Kneser-Ney language model.

    ``contexts`` holds the full model: for each context of each ``length``, the discounted next-byte probabilities
    (``shares``) and the ``backoff`` weight of the next shorter context. ``frequent`` broadcasts the fields of an
    ``NgramCostTable`` so tasks can look up the most frequent n-grams; ``costs`` computes the same cost for any n-gram.
    """

    order: int
    contexts: DataFrame
    frequent: Broadcast[tuple]

    def costs(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with its cost in ``bits``, including n-grams not seen in training."""
        return _compute_ngram_costs(ngrams, self.contexts, self.order)


def train_language_model(
    docs: DataFrame, order: int = 4, broadcast_limit: int = 2**21
) -> LanguageModel:
    """Count and smooth the n-grams of all texts. Null text is treated as empty; an empty corpus gives a uniform model.

    At most ``broadcast_limit`` n-grams are broadcast, using up to 32 bytes each. This does not affect probabilities.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must be from 2 to 7")
    with ScratchDirectory(docs.sparkSession) as scratch:
        partial_counts = docs.select(text_bytes()).mapInArrow(
            partial(_count_ngrams, order), "gram long, n long"
        )
        counts = scratch.store(
            partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        adjusted_counts = counts.withColumn("length", lit(order)).unionByName(
            scratch.store(_count_continuations(counts, order))
        )
        contexts = materialize(_smooth_counts(adjusted_counts, order))
        frequent_costs = _compute_ngram_costs(
            _select_most_frequent(counts, broadcast_limit), contexts, order
        ).toArrow()
    cost_table = NgramCostTable.of(
        order, *columns_to_numpy(frequent_costs, "gram", "bits")
    )
    return LanguageModel(
        order, contexts, docs.sparkSession.sparkContext.broadcast(tuple(cost_table))
    )


def compute_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one n-gram order from the number of n-grams with each count from 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts every few megabytes, so Spark gets a row per distinct n-gram instead of one per byte."""

    def aggregate_counts(arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(arrays), return_counts=True)),
            names=["gram", "n"],
        )

    buffer, buffer_size = [], 0
    for ngrams in (
        ngrams
        for batch in batches
        for text in batch[0]
        for ngrams in iter_ngrams(text.as_py(), order)
    ):
        buffer.append(ngrams)
        buffer_size += len(ngrams)
        if buffer_size >= _NGRAM_BATCH_SIZE:
            yield aggregate_counts(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield aggregate_counts(buffer)


def _ngram_suffix(length_expr: str) -> Column:
    return expr(f"gram & (shiftleft(1L, 8 * ({length_expr})) - 1)")


def _count_continuations(counts: DataFrame, order: int) -> DataFrame:
    """Compute the continuation count of each lower-order n-gram: the number of distinct bytes that precede it."""
    exploded = counts.select(
        "gram", explode(sequence(lit(2), lit(order))).alias("length")
    )
    higher_order = exploded.withColumn("gram", _ngram_suffix("length")).distinct()
    lower_order = higher_order.select(
        _ngram_suffix("length - 1").alias("gram"), (col("length") - 1).alias("length")
    )
    return lower_order.groupBy("gram", "length").agg(F.count("*").alias("n"))


def _smooth_counts(adjusted_counts: DataFrame, order: int) -> DataFrame:
    """Smooth the counts into one row per context. Each row has at most 256 next bytes, regardless of frequency."""
    counts_of_counts = (
        adjusted_counts.filter("n <= 4").groupBy("length", "n").count().collect()
    )
    discount_table = [
        compute_discounts(
            {row.n: row["count"] for row in counts_of_counts if row.length == length}
        )
        for length in range(order + 1)
    ]
    discount = array(*(lit(list(row)) for row in discount_table))[col("length")][
        least("n", lit(3)).cast("int") - 1
    ]
    contexts = (
        adjusted_counts.withColumn("discount", discount)
        .groupBy("length", shiftright("gram", 8).alias("context"))
        .agg(
            F.sum("n").alias("total"),
            expr("sort_array(collect_list((gram & 255 AS byte, n, discount))) AS next"),
        )
    )
    return contexts.selectExpr(
        "length",
        "context",
        "aggregate(next, 0D, (mass, gram) -> mass + gram.discount) / total AS backoff",
        "map_from_arrays(next.byte, transform(next, gram -> (gram.n - gram.discount) / total)) AS shares",
    )


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent n-grams, using a histogram of counts to avoid a global sort."""
    count_bucket = floor(log2("n") * 4).alias("level")
    cumulative_count = 0
    for row in sorted(counts.groupBy(count_bucket).count().collect(), reverse=True):
        cumulative_count += row["count"]
        if cumulative_count > limit:
            return counts.filter(count_bucket > row.level)
    return counts


def _compute_ngram_costs(
    ngrams: DataFrame, contexts: DataFrame, order: int
) -> DataFrame:
    """Compute costs in bits by interpolating from the shortest context to the longest, skipping unseen contexts."""
    terms = ngrams.select("gram", explode(sequence(lit(1), lit(order))).alias("length"))
    terms = lookup_join(
        terms.withColumn("context", shiftright(_ngram_suffix("length"), 8)),
        contexts,
        ["length", "context"],
    )
    terms = terms.selectExpr(
        "gram", "length", "backoff", "try_element_at(shares, gram & 255) AS share"
    )
    probability = lit(1 / 256)
    for length in range(1, order + 1):
        discounted_prob, backoff = (
            F.max(when(col("length") == length, col(name)))
            for name in ("share", "backoff")
        )
        probability = (
            zeroifnull(discounted_prob) + coalesce(backoff, lit(1.0)) * probability
        )
    return terms.groupBy("gram").agg((-log2(probability)).alias("bits"))

"""Mix corpus sources to target weights in pure Spark SQL, without sorting or shuffling documents.

Each document has a sampling hash (``draw``) that determines its order within its source. A source is repeated in
full as often as its target allows, and the remainder is sampled with a threshold on the hash. The threshold comes
from a histogram of word counts by hash prefix, refined with more bits only in the bucket where the budget runs out.
All budgets use the same hashes, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.columns import WORD_PATTERN, temp_column_name, text_or_empty
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDirectory, materialize

Weights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS = 60
_BUCKET_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often each document is sampled. Returns each row once per ``budget``, a fraction of total words.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence of weights assigned round-robin
    to sources in code point order, nulls last. Each source's target is capped at ``max_repeats`` times its size,
    and the excess is redistributed to the others by weight. A source's sampled word count differs from its target
    by at most half a document plus half a word.

    Adds or replaces ``budget``, ``size`` (words), ``source_size``, ``target`` (per source, in words), ``copies`` and
    ``taken`` (size times copies). Null text has zero words, and a null source is treated as a separate source.
    Rows with the same ID and text are sampled together as one document. Empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not (weight_values and budgets)
        or min(*weight_values, *budgets, max_repeats) < 0
    ):
        raise ValueError(
            "weights and budgets must be given, and nothing may be negative"
        )
    # Wrap the source in a struct to get a null-safe join key that also sorts nulls last.
    source_key = struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("name")
    )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_sizes = scratch.store(
            docs.select(
                source_key.alias("origin"),
                word_count.alias("size"),
                sample_hash.alias("draw"),
            )
        )
        sources = _with_weights(
            doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
            weights,
            scratch,
        )
        targets = reduce(
            DataFrame.union,
            (
                _allocate_word_budget(sources, budget, max_repeats)
                for budget in set(budgets)
            ),
        )
        plans = materialize(
            targets.join(
                _compute_sampling_thresholds(doc_sizes, targets, scratch),
                ["origin", "budget"],
                "left",
            )
        )

    plan_alias = temp_column_name()
    plan = col(plan_alias)
    copies = plan["passes"] + when(sample_hash < plan["threshold"], 1).otherwise(0)
    output_columns = {
        "budget": plan["budget"],
        "size": word_count,
        "source_size": plan["source_size"],
        "target": plan["target"],
    }
    docs_with_plan = docs.join(
        plans.select(struct("*").alias(plan_alias)),
        source_key == plan["origin"],
        "left",
    )
    mixed = docs_with_plan.withColumns({**output_columns, "copies": copies}).drop(
        plan_alias
    )
    return mixed.withColumn("taken", col("size") * col("copies"))


def take_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus with its original columns, repeating each row by its ``mix_sources`` copy count."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    mixed = mix_sources(wrapped, weights, (budget,), max_repeats, seed)
    return mixed.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _with_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchDirectory
) -> DataFrame:
    """Add each source's ``weight``."""
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("origin.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return scratch.store(
            sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        )
    # Index sources within range partitions, so the single-task global window only processes one row per partition.
    index_columns = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_sources = scratch.store(sources.orderBy("origin").withColumns(index_columns))
    partition_stats = sorted_sources.groupBy("range").agg(
        count("*").alias("members"), F.min("place").alias("first")
    )
    offsets = partition_stats.selectExpr(
        "range", "sum(members) OVER (ORDER BY range) - members - first AS shift"
    )
    weight_index = ((col("place") + col("shift")) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    return scratch.store(
        lookup_join(sorted_sources, offsets, "range").select(
            "origin", "source_size", weight.alias("weight")
        )
    )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``passes`` and a remainder in words (``rest``).

    Uses water-filling: the words per unit of weight increase until no additional source reaches its cap.
    """
    word_cap = col("source_size") * max_repeats
    words_per_weight = 0.0
    prev_num_capped = None
    while True:
        is_capped = col("weight") * words_per_weight >= word_cap
        num_capped, capped_words, uncapped_weight, total_words = sources.agg(
            count_if(is_capped),
            _sum_where(word_cap, is_capped),
            _sum_where(col("weight"), ~is_capped),
            F.sum("source_size"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
    target = least(col("weight") * words_per_weight, word_cap.cast("double"))
    return sources.withColumns(
        {"budget": lit(float(budget)), "target": target}
    ).selectExpr(
        "* EXCEPT (weight)",
        "bigint(round(target)) div greatest(source_size, 1) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )


def _sum_where(value: Column, condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, value)))


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Find the hash ``threshold`` that samples about ``rest`` words, for each source and budget with a remainder."""
    unresolved = targets.filter("rest > 0").selectExpr(
        "origin", "budget", "rest", "0L AS bucket"
    )
    resolved = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed = doc_sizes.filter("size > 0").withColumn(
            "bucket", shiftright("draw", shift + _BUCKET_BITS)
        )
        histogram = (
            bucketed.join(unresolved, ["origin", "bucket"])
            .groupBy(
                "origin", "budget", "rest", shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("origin", "budget").orderBy("bucket")
        ) - col("words")
        boundary = histogram.withColumn("rest", col("rest") - preceding_words).filter(
            "rest > 0 AND rest <= words"
        )
        # Include a bucket with a single hash value if that is at least as close to the target as excluding it.
        threshold = "if(low = high, low + int(2 * rest >= words), NULL) AS threshold"
        boundary = scratch.store(
            boundary.selectExpr("origin", "budget", "rest", "bucket", threshold)
        )
        resolved.append(
            boundary.filter("threshold IS NOT NULL").select(
                "origin", "budget", "threshold"
            )
        )
        unresolved = boundary.filter("threshold IS NULL").drop("threshold")
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.union, resolved)

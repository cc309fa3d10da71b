"""Distinguish random strings from ordinary identifiers using two character-level Markov models, in pure Spark SQL."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    upper,
    xxhash64,
    zeroifnull,
)

from starloom.llm.columns import let, text_or_empty

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Fraction of each state's probability mass spread uniformly, to limit the influence of a single unusual character.
_SMOOTHING = 0.05

# Character sets commonly used for secret keys.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)
# Words commonly used in identifiers. They provide training data even if the corpus contains no source code.
CODE_WORDS = """
    abstract access account adapter address application array async authentication backup batch buffer builder cache
    callback character check class client column config connection context controller count create current customer
    database debug default delete display document download element event exception execute export factory field file
    filter format function get global group handler header helper http image index initialize input international
    item job json key layout length library list load local lookup manager maximum message method minimum model module
    name network next number object offset option output package parse path payload policy pool project property
    provider public query queue read request response result row schema security server service session set size
    source status stream string system table task text thread time type update user validate value version view
    window worker write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, in bits, of each state transition in random versus ordinary strings."""

    ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a whole string, in bits. Positive values suggest a random string."""
        ratio_table = split(
            lit(",".join(f"{ratio:.3f}" for ratio in self.ratios)), ","
        ).cast("array<double>")

        def add_transition(acc: Column, state: Column) -> Column:
            return struct(
                (acc["bits"] + ratio_table[acc["state"] * _NUM_STATES + state]).alias(
                    "bits"
                ),
                state.alias("state"),
            )

        # A token may be megabytes of encoded data, so split it into characters one chunk at a time.
        chunks = regexp_extract_all(token, lit("(?s).{1,1024}"), 0)
        initial = struct(lit(0.0).alias("bits"), lit(0).alias("state"))
        return aggregate(
            chunks,
            initial,
            lambda acc, chunk: aggregate(_encode_states(chunk), acc, add_transition),
        )["bits"]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to ``sample`` strings labeled by ``is_random``, dropping rows with a null in either column.

    The number of counts collected to the driver is at most quadratic in the alphabet size.
    """
    transitions = samples.dropna(subset=["sample", "is_random"]).select(
        "is_random", explode(_encode_transitions(col("sample")))
    )
    counts = transitions.groupBy(transitions.columns).count().collect()
    random_probs, ordinary_probs = (
        _compute_transition_probabilities(
            {
                transition: count
                for label, transition, count in counts
                if label == is_random
            }
        )
        for is_random in (True, False)
    )
    return RandomnessModel(
        tuple(
            math.log2(p_random / p_ordinary)
            for p_random, p_ordinary in zip(random_probs, ordinary_probs)
        )
    )


def build_training_samples(
    docs: DataFrame, num_sample_docs: int = 500, num_random_keys: int = 12_000
) -> DataFrame:
    """Generate labeled training strings for an unlabeled corpus.

    Positive samples are ``num_random_keys`` synthetic keys. Negative samples are identifiers in common naming styles,
    built from ``CODE_WORDS`` and the words of about ``num_sample_docs`` documents sampled by hash.
    """
    spark = docs.sparkSession
    num_buckets = max(math.ceil(docs.count() / num_sample_docs), 1)
    sampled_docs = docs.filter(pmod(xxhash64("doc_id", "text"), lit(num_buckets)) == 0)
    # Skip letter sequences with adjacent digits or mixed case, since they might be part of a key.
    plain_words = regexp_extract_all(
        text_or_empty(), lit(r"(?<![A-Za-z0-9])[A-Z]?[a-z]{2,40}(?![A-Za-z0-9])"), 0
    )
    corpus_words = (
        sampled_docs.select(explode(plain_words).alias("word"))
        .select(lower("word").alias("word"))
        .distinct()
    )
    code_words = spark.range(50 * len(CODE_WORDS)).select(
        _code_word(col("id")).alias("word"), xxhash64("id")
    )
    words = corpus_words.withColumn("draw", xxhash64("word")).union(code_words)
    identifiers = words.select(
        explode(_names(col("word"), col("draw"))).alias("sample")
    )
    return identifiers.withColumn("is_random", lit(False)).union(
        _keys(spark, num_random_keys).select("*", lit(True))
    )


def _encode_states(token: Column) -> Column:
    return transform(
        regexp_extract_all(token, lit("(?s)."), 0),
        lambda char: instr(lit(ALPHABET), char),
    )


def _encode_transitions(token: Column) -> Column:
    """Encode a string as an array of transition indices, beginning with the transition from the start state."""

    def to_transition_indices(states: Column) -> Column:
        return transform(
            states,
            lambda state, index: zeroifnull(get(states, index - 1)) * _NUM_STATES
            + state,
        )

    return let(_encode_states(token), to_transition_indices)


def _compute_transition_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Return the smoothed probability of each transition, conditioned on its source state."""
    probabilities = []
    for state in range(_NUM_STATES):
        row = [
            counts.get(state * _NUM_STATES + next_state, 0) + 1 / _NUM_STATES
            for next_state in range(_NUM_STATES)
        ]
        total = sum(row)
        probabilities += [
            (1 - _SMOOTHING) * count / total + _SMOOTHING / _NUM_STATES for count in row
        ]
    return probabilities


def _code_word(index: Column) -> Column:
    return split(lit(" ".join(CODE_WORDS)), " ")[
        pmod(index, lit(len(CODE_WORDS))).cast("int")
    ]


def _names(word: Column, seed: Column) -> Column:
    """Return the word and a synthetic identifier that combines it with another word and possibly a number."""
    code_word = _code_word(seed)
    number = pmod(shiftright(seed, 16), lit(2100)).cast("string")
    styles = [
        concat(code_word, initcap(word)),
        concat(initcap(word), initcap(code_word)),
        concat_ws("_", word, code_word),
        concat_ws("-", code_word, word),
        concat_ws("/", word, code_word, number),
        upper(concat_ws("_", word, code_word)),
        concat(word, lit("_"), code_word, number),
    ]
    return array(
        word, array(*styles)[pmod(shiftright(seed, 32), lit(len(styles))).cast("int")]
    )


def _keys(spark: SparkSession, count: int) -> DataFrame:
    """Generate 32-character pseudorandom keys by hashing, cycling through ``KEY_ALPHABETS``."""
    alphabet = lit(list(KEY_ALPHABETS))[(col("id") % len(KEY_ALPHABETS)).cast("int")]

    def sample_char(position: Column) -> Column:
        return substring(
            alphabet,
            pmod(xxhash64("id", position), length(alphabet)).cast("int") + 1,
            1,
        )

    return spark.range(count).select(
        array_join(transform(sequence(lit(1), lit(32)), sample_char), "")
    )

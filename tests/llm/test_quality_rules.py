from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from starloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    compute_discounts,
    train_language_model,
)
from starloom.llm.quality_rules import evaluate_quality, filter_by_quality
from starloom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import column, read_records, records

ORDER = 4


def grams(text):
    padded = b"\xff" * (ORDER - 1) + (text or "").encode() + b"\xfe"
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def fit_reference_model(texts):
    counts = {ORDER: Counter(ngram for text in texts for ngram in grams(text))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    ngrams_by_context = defaultdict(dict)
    for order_counts in counts.values():
        discounts = compute_discounts(Counter(order_counts.values()))
        for ngram, count in order_counts.items():
            ngrams_by_context[ngram[:-1]][ngram] = (count, discounts[min(count, 3) - 1])

    def probability(ngram):
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        continuations = ngrams_by_context[ngram[:-1]]
        count, discount = continuations.get(ngram, (0, 0))
        total_count, total_discount = (
            map(sum, zip(*continuations.values())) if continuations else (1, 1)
        )
        return (count - discount + total_discount * lower_order_prob) / total_count

    return probability


def compute_text_stats(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeat_starts = [
        start
        for start in range(len(words) - 2)
        if trigram_counts[tuple(words[start : start + 3])] > 1
    ]
    num_repeat_words = len(
        {i for start in repeat_starts for i in range(start, start + 3)}
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": num_repeat_words,
        "base_failed": len(words) < 50 or 100 * num_repeat_words > 50 * len(words),
    }


def test_computes_discounts_from_counts_of_counts():
    assert compute_discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert (
        compute_discounts({1: 5, 2: 1})
        == compute_discounts({1: 1, 2: 1, 3: 90, 4: 1})
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("broadcast_grams", [2**21, 200])
def test_perplexity_matches_reference_regardless_of_broadcast_limit(
    spark, broadcast_grams
):
    rng = random.Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60) for seed in range(9)),
        "".join(rng.choices("abcdef ", k=2000)),
    ]
    model = train_language_model(documents(spark, train_texts), ORDER, broadcast_grams)
    assert len(model.frequent.value[1]) <= broadcast_grams + 1
    eval_texts = [
        *train_texts,
        "qqq unseen ß",
        "a\n\n \na\na\r\n<b> & a",
        "a b c " * 40,
        generate_text(99, 20_000),
    ]
    probability = fit_reference_model(train_texts)
    for doc_id, row in index_by_id(
        evaluate_quality(documents(spark, eval_texts), model=model)
    ).items():
        ngram_counts = Counter(grams(eval_texts[doc_id]))
        bits = -sum(
            count * math.log2(probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        assert row["byte_perplexity"] == pytest.approx(
            2 ** (bits / ngram_counts.total())
        )
        assert compute_text_stats(eval_texts[doc_id]).items() <= row.items()
    continuations_df = spark.range(256).selectExpr(
        f"id + {int.from_bytes(b' ba') << 8} AS gram"
    )
    assert sum(
        2 ** -row["bits"] for row in records(model.costs(continuations_df))
    ) == pytest.approx(1)


def test_rejects_high_and_low_perplexity_outliers_per_language(spark):
    rng = random.Random(2)

    def generate_noise():
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(90)
        )

    clean_rows = [
        *(generate_text(seed, 150) for seed in range(80)),
        *[{"doc_id": None, "text": generate_text(100, 150)}] * 40,
        # Noise is not an outlier in a language where every text is noisy.
        *({"text": generate_noise(), "lang": None} for _ in range(20)),
    ]
    templated = " ".join(
        f"{'z' * 40}{word}" for word in generate_text(101, 150).split()
    )
    low_quality_rows = [
        generate_noise(),
        templated,
        generate_text(102, 150).replace(" ", " #$% "),
        {"text": "short", "lang": "yy"},
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + low_quality_rows), "kept", "bits", "language"
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert column(filtered_df, "doc_id") == [*[None] * 40, *range(80), *range(120, 140)]


def test_many_near_duplicates_do_not_cause_rejections(spark):
    near_duplicates = [
        apply_random_edits(generate_text(100, 150), seed, seed % 2)
        for seed in range(400)
    ]
    result_df = evaluate_quality(
        documents(
            spark, [*(generate_text(seed, 150) for seed in range(50)), *near_duplicates]
        )
    )
    assert column(result_df, "kept") == [True] * 450


def test_empty_table(spark):
    assert records(evaluate_quality(documents(spark, []))) == []


def test_report_separates_high_and_low_quality_documents_on_sample_data(
    spark, sample_dir
):
    results_by_id = index_by_id(quality_verdicts(spark, sample_dir))
    for row in read_records(sample_dir, "documents"):
        assert (
            compute_text_stats(row["text"]).items()
            <= results_by_id[row["doc_id"]].items()
        )
    assert {row["kept"] for row in results_by_id.values() if row["base_failed"]} == {
        False
    }
    kept_flags_by_label = defaultdict(list)
    for label in read_records(sample_dir, "labels"):
        if not results_by_id[label["doc_id"]]["base_failed"]:
            kept_flags_by_label[label["quality"]].append(
                results_by_id[label["doc_id"]]["kept"]
            )
    assert sum(kept_flags_by_label[1]) >= 0.97 * len(kept_flags_by_label[1])
    assert sum(kept_flags_by_label[0]) <= 0.3 * len(kept_flags_by_label[0])

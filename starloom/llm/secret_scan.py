"""Detect and mask credentials in text using only Spark SQL expressions, without a shuffle.

Three regex patterns match known secret formats. Any other long token is flagged if it is much more likely under
a Markov model of random strings than under one of ordinary identifiers.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    exists,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starloom.llm.columns import let, prefix_scan, text_or_empty
from starloom.llm.markov import (
    RandomnessModel,
    build_training_samples,
    train_randomness_model,
)

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# Patterns for credential assignments, AWS access key ids, long hexadecimal numbers and generic long tokens.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_NUMBER_PATTERN = r"[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
MIN_ASSIGNED_LENGTH = 6


def scan_secrets(
    docs: DataFrame, model: RandomnessModel | None = None, min_bits: float = 16.0
) -> DataFrame:
    """Add ``secrets``, the spans detected in each full text, sorted by start and then in ``SECRET_KINDS`` order.

    Each span has a ``kind``, a ``start`` and ``end`` (zero-based character offsets, end exclusive), and a
    ``value_start``, which differs from ``start`` only for assignments. Only spans of different kinds can overlap.
    A token is ``random`` if it contains a letter and its log-likelihood ratio under ``model`` is at least
    ``min_bits``. By default, the model is trained on ``build_training_samples(docs)``.

    Null text is treated as empty. Rows are scanned independently, regardless of id. An existing ``secrets`` column
    is replaced and all others are preserved. Empty input gives empty output.
    """
    model = model or train_randomness_model(build_training_samples(docs))
    return docs.withColumn("secrets", _find_secrets(text_or_empty(), model, min_bits))


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    min_bits: float = 16.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value that ``scan_secrets`` detects with ``mask``, preserving all rows and columns.

    Overlapping or adjacent values share one mask. Null texts and texts without secrets are unchanged.
    """
    model = model or train_randomness_model(build_training_samples(docs))
    text = col("text").cast("string")

    def apply_mask(secrets: Column) -> Column:
        return when(size(secrets) > 0, _mask_text(text, secrets, mask)).otherwise(text)

    return docs.withColumn(
        "text", let(_find_secrets(text_or_empty(), model, min_bits), apply_mask)
    )


def _find_secrets(text: Column, model: RandomnessModel, min_bits: float) -> Column:
    def extract_assigned_value(match: Column) -> Column:
        value = regexp_extract(match, ASSIGNMENT_PATTERN, 2)
        return when(length(value) >= MIN_ASSIGNED_LENGTH, value)

    def extract_random_token(token: Column) -> Column:
        return when(
            token.rlike("[A-Za-z]") & (model.log_ratio(token) >= min_bits), token
        )

    spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, extract_assigned_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_NUMBER_PATTERN),
        _find_match_spans(text, "random", LONG_TOKEN_PATTERN, extract_random_token),
    )
    return transform(sort_array(spans), lambda span: span.dropFields("rank"))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    extract_value: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches of ``pattern``.

    ``extract_value`` returns the secret at the end of a match, or null to discard the match. Spark doesn't expose
    match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            lit(kind).alias("kind"),
            (end - length(extract_value(match))).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        spans = F.filter(
            zip_with(matches, ends, build_span),
            lambda span: span["value_start"].isNotNull(),
        )
        return when(
            exists(matches, lambda match: extract_value(match).isNotNull()), spans
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _mask_text(text: Column, secrets: Column, mask: str) -> Column:
    """Join the text before, between and after the secret values, using ``mask`` as the separator."""
    value_spans = sort_array(
        transform(secrets, lambda span: _range(span["value_start"], span["end"]))
    )

    def find_gaps(sorted_spans: Column) -> Column:
        starts = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        gaps = zip_with(
            starts, array_append(sorted_spans["start"], length(text)), _range
        )
        return F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == size(sorted_spans)),
        )

    def join_gaps(utf32_text: Column) -> Column:
        return array_join(
            transform(
                let(value_spans, find_gaps), lambda gap: _slice_utf32(utf32_text, gap)
            ),
            mask,
        )

    return let(encode(make_valid_utf8(text), "UTF-32"), join_gaps)


def _range(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _slice_utf32(utf32_text: Column, span: Column) -> Column:
    """Extract a character range from UTF-32 bytes. The fixed width avoids scanning from the start of the text."""
    span_bytes = substring(
        utf32_text, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
    )
    # The decoder strips a leading byte order mark, so prepend one to preserve any BOM in the text itself.
    return decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")

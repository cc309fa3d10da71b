"""Detect license notices by sentence matching (German, Manabe and Inoue, 2010), in pure Spark SQL.

Each text is split into sentences. Sentences containing legal terms are normalized and mapped to known sentence
IDs. Ordered rules then map sequences of IDs to licenses. No shuffle is required.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_union,
    arrays_zip,
    coalesce,
    concat,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from starloom.llm.columns import let, text_or_empty, with_struct_fields
from starloom.llm.license_rules import (
    CATEGORY_PATTERNS,
    NORMALIZATION_RULES,
    LEGAL_STEMS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)

# A sentence ends at a period (except in "v. 2"), at a blank line, or before a line that starts a notice.
# Other line breaks are not boundaries, since notices are usually wrapped, often within comments.
_SENTENCE_END = (
    r"\.(?<!\b[vV]\.)\s"
    r"|\n[ \t\r#*/;-]*+(?:\n|(?=Copyright|Licen[sc]ed |Licen[sc]e:|Released |Permission |Redistribution|This ))"
)
_SPDX_TAG = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]*[\w+](?: (?:OR|AND|WITH) [\w.+-]*[\w+]){0,16})"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each document's full text and add license columns, replacing existing columns with the same names.

    - ``licenses``: the sorted SPDX identifiers found in license notices and SPDX tags.
    - ``license_category``: the most restrictive match in ``CATEGORY_PATTERNS``; otherwise ``unknown`` if the text
      contains licensing language, and ``none`` if it doesn't.
    - ``license_sentences``: the IDs of the matched sentences in document order, as evidence.

    Null text is treated as empty. Rows are scanned independently, using only their text. Empty input returns no rows.
    """
    text = text_or_empty()
    legal_sentences = F.filter(split(text, _SENTENCE_END), _contains_legal_terms)
    matched_ids = array_compact(
        transform(
            legal_sentences,
            lambda sentence: let(_normalize_sentence(sentence), _classify_sentence),
        )
    )
    spdx_tags = when(
        text.contains("SPDX-"), regexp_extract_all(text, lit(_SPDX_TAG))
    ).otherwise(array())

    def detect_licenses(sentence_ids: Column) -> Column:
        def build_result(licenses: Column) -> Column:
            category = _categorize_licenses(licenses, sentence_ids).alias(
                "license_category"
            )
            return struct(
                licenses.alias("licenses"),
                category,
                sentence_ids.alias("license_sentences"),
            )

        matched_licenses = when(
            size(sentence_ids) > 0, _match_license_rules(sentence_ids)
        ).otherwise(array())
        return let(sort_array(array_union(matched_licenses, spdx_tags)), build_result)

    return with_struct_fields(
        docs,
        let(
            when(_contains_legal_terms(text), matched_ids).otherwise(array()),
            detect_licenses,
        ),
    )


def _contains_legal_terms(text: Column) -> Column:
    return let(
        lower(text),
        lambda lower_text: reduce(
            or_, (lower_text.contains(stem) for stem in LEGAL_STEMS)
        ),
    )


def _normalize_sentence(sentence: Column) -> Column:
    cleaned = trim(regexp_replace(lower(sentence), r"(?!(?<=\d)\.\d)[^\p{L}\d]+", " "))
    return reduce(
        lambda text, rule: regexp_replace(text, *rule), NORMALIZATION_RULES, cleaned
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return the ID of the first pattern that matches a normalized sentence, or null if none matches."""
    return coalesce(
        *(
            when(sentence.rlike(pattern), sentence_id)
            for sentence_id, pattern in SENTENCE_PATTERNS.items()
        )
    )


def _match_license_rules(sentence_ids: Column) -> Column:
    """Return the licenses whose rules match. Each rule replaces its matched sentence IDs with ``=<license_id>;``."""
    patterns = lit([pattern.replace(".", r"\.") for _, pattern in LICENSE_RULES]).alias(
        "pattern"
    )
    markers = lit([f"={license_id};" for license_id, _ in LICENSE_RULES]).alias("mark")
    rewritten = aggregate(
        arrays_zip(patterns, markers),
        concat(array_join(sentence_ids, ";"), lit(";")),
        lambda acc, rule: regexp_replace(acc, rule["pattern"], rule["mark"]),
    )
    return regexp_extract_all(rewritten, lit("=([^;]+);"))


def _categorize_licenses(licenses: Column, sentence_ids: Column) -> Column:
    def has_matching_license(pattern: str) -> Column:
        return exists(licenses, lambda license_id: license_id.rlike(pattern))

    categories = (
        when(has_matching_license(pattern), name)
        for name, pattern in CATEGORY_PATTERNS.items()
    )
    return coalesce(
        *categories,
        when(size(licenses) + size(sentence_ids) > 0, "unknown"),
        lit("none"),
    )

"""Strict JSON parsing and typed accessors. Type mismatches return null; values are never coerced."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    isnotnull,
    isnull,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from starloom.sources.scratch import materialize

MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Prevents one thread from restoring the setting while another still depends on it.
_CONF_LOCK = RLock()


@contextmanager
def repeated_names_allowed(spark: SparkSession) -> Iterator[None]:
    """Allow duplicate object keys within the block, as JSON permits. The last value for a key is used."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF)
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, previous_value)


def parses_json(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result with duplicate JSON keys allowed, then restore the session config."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with repeated_names_allowed(spark):
            return materialize(job(spark, *args, **kwargs))

    return wrapper


def parse(json_col: str) -> Column:
    """Parse ``json_col`` as a variant, returning null unless the whole string is exactly one JSON value.

    Spark's parser ignores content after the first value. No trailing content is valid in both an
    array and an object, so the value is parsed wrapped in each. Parser limits apply: numbers over
    1000 digits, or nesting of roughly that depth, are treated as malformed.
    """
    return expr(
        f"""CASE WHEN try_parse_json(concat('[', {json_col}, ']')) IS NOT NULL
                 THEN variant_get(try_parse_json(concat('{{"value":', {json_col}, '}}')), '$.value') END"""
    )


def is_malformed_json(json_col: str) -> Column:
    """Check whether ``json_col`` is non-null and not valid JSON."""
    return isnotnull(json_col) & isnull(parse(json_col))


def _get_typed_value(document: Column | str, path: str, sql_type: str) -> Column:
    actual_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(actual_type == sql_type, try_variant_get(document, path, sql_type))


def get_string(document: Column | str, path: str) -> Column:
    """Return the JSON string at ``path``."""
    return _get_typed_value(document, path, "STRING")


def get_boolean(document: Column | str, path: str) -> Column:
    """Return the JSON boolean at ``path``."""
    return _get_typed_value(document, path, "BOOLEAN")


def get_integer(document: Column | str, path: str) -> Column:
    """Return the number at ``path`` if it has no fraction or exponent and fits in 64 bits."""
    return _get_typed_value(document, path, "BIGINT")


def get_array(document: Column | str, path: str = "$") -> Column:
    """Return the JSON array at ``path`` as an array of variants."""
    return try_variant_get(document, path, "array<variant>")


def get_object(document: Column | str, path: str = "$") -> Column:
    """Return the JSON object at ``path`` as a map from keys to variants."""
    return try_variant_get(document, path, "map<string,variant>")


def as_json(value: Column | str) -> Column:
    """Serialize a struct or array to JSON, omitting null fields and writing timestamps with microsecond precision."""
    return to_json(
        value,
        {
            "ignoreNullFields": "true",
            "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
        },
    )

"""Point-in-time queries over versioned rows.

A version is valid from ``valid_from`` to ``valid_to``, inclusive. It is open-ended if ``valid_to`` is
null, and never valid if ``valid_from`` is null. When versions of a key overlap, the one with the latest
start date takes precedence, with ties broken by the highest id.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    struct,
    when,
)

from starloom.functions.dates import is_valid_on
from starloom.operators.dedup import get_latest_per_key
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

# Maximum number of versions per key to collect into a single array.
LISTED_VERSIONS = 64

HAS_VALID_DATE_RANGE = (
    "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)"
)
# Blocks of 2^level days, up to the full date range.
_BLOCK_LEVELS_EXPR = "explode(sequence(0, 31)) AS _level"
_OPEN_END_DAY = 2**31 - 1


def get_versions_as_of(
    versions: DataFrame, key: str, identity: str, day: date
) -> DataFrame:
    """Return each key's version as of ``day``, with the number of versions valid on that day as ``candidates``."""
    valid_versions = versions.filter(isnotnull(key) & is_valid_on(day))
    return get_latest_per_key(
        valid_versions, [key], ["valid_from", identity], candidates=count("*")
    )


def attach_versions(
    facts: DataFrame,
    day: str,
    id_columns: Mapping[str, str],
    versions: DataFrame,
    key: str,
    identity: str,
) -> DataFrame:
    """Join each fact to the version valid on its ``day``, given the id of any version of the same key.

    ``id_columns`` maps each output column name to the column holding the id. Each output column is a struct
    of all ``versions`` columns except the key, or null. No facts are dropped or duplicated.

    A range join on key and date would compare every fact with every version of its key. Instead, each
    id gets a small array of its key's versions, so a fact needs only one equi-join on the id. Keys with
    more than ``LISTED_VERSIONS`` versions fall back to ``_resolve_version_per_day``, which is also exact.
    """
    version_struct = struct(
        "valid_from", identity, *versions.drop("valid_from", identity, key).columns
    ).alias("_version")
    keyed = versions.withColumns({"_key": col(key), "_id": col(identity)}).filter(
        "_key IS NOT NULL"
    )
    ids = keyed.select("_key", "_id")
    valid_versions = keyed.filter(HAS_VALID_DATE_RANGE).select(
        "_key", "_id", version_struct
    )

    skewed_keys = (
        valid_versions.groupBy("_key").count().filter(col("count") > LISTED_VERSIONS)
    )
    skewed_ids = materialize(lookup_join(ids, skewed_keys, "_key", "left_semi"))
    skew_lookup = None
    if not skewed_ids.isEmpty():
        fact_refs = facts.select(
            explode(array(*id_columns.values())).alias("_id"), col(day).alias("_day")
        )
        key_days = (
            lookup_join(fact_refs, skewed_ids, "_id", "inner")
            .select("_key", "_day")
            .distinct()
        )
        skew_lookup = materialize(
            _resolve_version_per_day(
                key_days, lookup_join(valid_versions, skewed_ids, "_id", "left_semi")
            )
        )
        valid_versions = lookup_join(valid_versions, skewed_ids, "_id", "left_anti")

    versions_by_id = lookup_join(
        ids,
        valid_versions.groupBy("_key").agg(collect_list("_version").alias("_list")),
        "_key",
    )
    as_of_version = expr(
        f"array_max(filter(_list, v -> v.valid_from <= {day} AND (v.valid_to >= {day}) IS NOT FALSE))"
    )
    for name, column in id_columns.items():
        facts = lookup_join(
            facts, versions_by_id.withColumnRenamed("_id", column), column
        ).withColumn(name, as_of_version)
        if skew_lookup is not None:
            facts = lookup_join(
                facts, skew_lookup.withColumnRenamed("_day", day), ["_key", day]
            )
            facts = facts.withColumn(name, coalesce(name, "_version"))
        facts = facts.drop("_key", "_list", "_version")
    return facts


def _resolve_version_per_day(key_days: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the effective ``_version`` for each ``_key`` and ``_day`` in ``key_days``.

    Dates are bucketed into aligned blocks of 1, 2, 4, ... days. A range is covered by at most two blocks
    of each size and a day falls in exactly one, so the range join becomes an equi-join on blocks. This
    scales to any number of versions per key.
    """
    day_blocks = key_days.selectExpr("*", _BLOCK_LEVELS_EXPR).selectExpr(
        "*", "shiftright(bigint(unix_date(_day)), _level) AS _block"
    )
    candidates = lookup_join(
        day_blocks,
        _resolve_version_per_block(versions),
        ["_key", "_level", "_block"],
        "inner",
    )
    return candidates.groupBy("_key", "_day").agg(F.max("_version").alias("_version"))


def _resolve_version_per_block(versions: DataFrame) -> DataFrame:
    """Return the highest-precedence version per key and block.

    At each block size, a version is a candidate for the first and last block that it fully covers.
    """
    ranges = versions.groupBy(
        "_key",
        expr("bigint(unix_date(_version.valid_from)) AS _from"),
        expr(f"bigint(coalesce(unix_date(_version.valid_to), {_OPEN_END_DAY})) AS _to"),
    ).agg(F.max("_version").alias("_version"))
    block_bounds = ranges.selectExpr("*", _BLOCK_LEVELS_EXPR).selectExpr(
        "*",
        "shiftright(_from - 1, _level) + 1 AS _first",
        "shiftright(_to + 1, _level) - 1 AS _last",
    )
    blocks = block_bounds.filter("_first <= _last").selectExpr(
        "*", "explode(array(_first, _last)) AS _block"
    )
    return blocks.groupBy("_key", "_level", "_block").agg(
        F.max("_version").alias("_version")
    )


def count_daily_versions(
    versions: DataFrame,
    key: str,
    group: str,
    first: date,
    last: date,
    key_conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the valid ``versions`` per ``group`` and ``data_date``, from ``first`` to ``last``.

    Each entry in ``key_conditions`` adds a count of the distinct keys with a valid version that meets
    its condition. Days with no valid versions are omitted.

    To avoid exploding versions into days, each emits +1 on its first day and -1 on the day after its
    last. The counts are running sums of these deltas, over at most one row per day.
    """
    count_columns = list(key_conditions)
    overlaps_range = f"valid_from <= DATE '{last}' AND (valid_to IS NULL OR valid_to >= DATE '{first}')"
    deltas = versions.filter(f"{HAS_VALID_DATE_RANGE} AND {overlaps_range}").selectExpr(
        "*",
        f"""stack(2, greatest(valid_from, DATE '{first}'), 1,
                     date_add(least(valid_to, DATE '{last}'), 1), -1) AS (_day, _step)""",
    )
    key_deltas = deltas.groupBy(key, group, "_day").agg(
        F.sum("_step").alias("versions"),
        *(
            F.sum(when(condition, col("_step")).otherwise(0)).alias(name)
            for name, condition in key_conditions.items()
        ),
    )

    def get_key_count_delta(name: str) -> Column:
        running_count = F.sum(name).over(Window.partitionBy(key, group).orderBy("_day"))
        return (
            (running_count > 0).cast("int") - (running_count > col(name)).cast("int")
        ).alias(name)

    group_deltas = (
        key_deltas.select(
            group, "_day", "versions", *map(get_key_count_delta, count_columns)
        )
        .groupBy(group, "_day")
        .agg(*(F.sum(name).alias(name) for name in ["versions", *count_columns]))
    )
    day_window = Window.partitionBy(group).orderBy("_day")
    running_totals = [
        F.sum(name).over(day_window).alias(name)
        for name in ["versions", *count_columns]
    ]
    intervals = group_deltas.select(
        group, "_day", lead("_day").over(day_window).alias("_until"), *running_totals
    )
    day_offsets = "explode(sequence(0, datediff(_until, _day) - 1)) AS _offset"
    return (
        intervals.filter("versions > 0")
        .selectExpr("*", day_offsets)
        .selectExpr(
            "date_add(_day, _offset) AS data_date", group, "versions", *count_columns
        )
    )

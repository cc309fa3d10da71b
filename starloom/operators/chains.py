"""Audit, repair, compact and build the SCD Type 2 version history of each business key.

Version rows have ``data_key``, ``data_hash``, ``valid_from`` and ``valid_to`` columns. Rows are reduced to one
per key and day before applying a window partitioned by key, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from starloom.operators.dedup import get_latest_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
)

_HAS_KEY_AND_START = "data_key IS NOT NULL AND valid_from IS NOT NULL"


def audit(versions: DataFrame, id_col: str) -> DataFrame:
    """Return one row per key with overlaps, gaps, missing start dates, inverted ranges or multiple open versions.

    Overlaps and gaps are counted between consecutive rows with valid date ranges. Rows that start on the
    same day always overlap, so only the last of them needs to be compared with the next start date.
    """
    flagged = versions.filter("data_key IS NOT NULL").selectExpr(
        "*",
        "(valid_to < valid_from) IS TRUE AS _inverted",
        "valid_from IS NOT NULL AND (valid_to < valid_from) IS NOT TRUE AS _sound",
    )
    daily_stats = flagged.groupBy(
        "data_key", expr("if(_sound, valid_from, NULL) AS _day")
    ).agg(
        expr("count(*) AS versions"),
        expr("count_if(valid_to IS NULL) AS open_rows"),
        expr("count_if(valid_from IS NULL) AS undated"),
        expr("count_if(_inverted) AS inverted"),
        max_by("valid_to", id_col).alias("_end"),
    )
    next_start = lead("_day").over(
        Window.partitionBy("data_key").orderBy(asc_nulls_last("_day"))
    )
    with_gaps = daily_stats.withColumn("_next", next_start).withColumn(
        "_between", expr("datediff(_next, _end) - 1")
    )
    key_stats = with_gaps.groupBy("data_key").agg(
        *(
            F.sum(name).alias(name)
            for name in ("versions", "open_rows", "undated", "inverted")
        ),
        expr(
            """sum(if(_day IS NULL, 0, versions - 1))
               + count_if(_next IS NOT NULL AND (_between < 0) IS NOT FALSE) AS overlap_pairs"""
        ),
        expr("count_if(_between > 0) AS gap_pairs"),
        expr("sum(greatest(_between, 0)) AS gap_days"),
    )
    return key_stats.filter(
        "open_rows > 1 OR undated + inverted + overlap_pairs + gap_pairs > 0"
    )


def repair_validity_ranges(versions: DataFrame, id_col: str) -> DataFrame:
    """Add a ``new_valid_to`` column that removes gaps and overlaps between each key's versions.

    ``outcome`` is ``skipped`` if the key or start date is null, ``dropped`` if a row with a higher id
    (given in ``survivor_id``) starts on the same day, and otherwise ``kept`` or ``repaired``.
    """
    survivors = (
        versions.filter(_HAS_KEY_AND_START)
        .groupBy("data_key", "valid_from")
        .agg(F.max(id_col).alias("_kept"))
    )
    survivors = survivors.withColumn(
        "_next",
        lead("valid_from").over(Window.partitionBy("data_key").orderBy("valid_from")),
    )
    new_valid_to = f"""CASE WHEN _kept IS NULL THEN valid_to
                            WHEN _kept != {id_col} THEN NULL
                            WHEN _next IS NOT NULL THEN date_sub(_next, 1)
                            WHEN valid_to < valid_from THEN valid_from
                            ELSE valid_to END"""
    outcome = f"""CASE WHEN _kept IS NULL THEN 'skipped'
                       WHEN _kept != {id_col} THEN 'dropped'
                       WHEN new_valid_to <=> valid_to THEN 'kept'
                       ELSE 'repaired' END"""
    return (
        lookup_join(versions, survivors, ["data_key", "valid_from"])
        .withColumn("new_valid_to", expr(new_valid_to))
        .select(
            *versions.columns,
            "new_valid_to",
            expr(outcome).alias("outcome"),
            expr("_kept AS survivor_id"),
        )
    )


def group_unchanged_versions(versions: DataFrame, id_col: str) -> DataFrame:
    """Group contiguous versions with the same hash into runs (gaps and islands).

    Returns, for each id, the ``survivor_id`` (the run's last row), the run's validity range and its ``run_length``.
    """
    projected = versions.select(
        id_col, "data_key", "data_hash", "valid_from", "valid_to"
    )
    version_struct = struct("data_hash", "valid_from", "valid_to")
    ordered_versions = OrderedGroups.of(
        projected.filter(_HAS_KEY_AND_START), ["data_key"], ["valid_from", id_col]
    ).scan(
        _position=sum_before(lit(1)),
        _before=last_before(version_struct),
        _after=first_after(version_struct),
    )
    start_marker = expr(
        """if(_before.data_hash = data_hash AND datediff(valid_from, _before.valid_to) = 1,
              NULL, struct(_position, valid_from))"""
    )
    end_marker = expr(
        f"""if(_after.data_hash = data_hash AND datediff(_after.valid_from, valid_to) = 1,
               NULL, struct(_position, valid_to, {id_col}))"""
    )
    with_run_bounds = ordered_versions.scan(
        _start=last_before(start_marker), _end=first_after(end_marker)
    ).rows.withColumns(
        {
            "_start": coalesce(start_marker, "_start"),
            "_end": coalesce(end_marker, "_end"),
        }
    )
    runs = with_run_bounds.selectExpr(
        id_col,
        f"_end.{id_col} AS survivor_id",
        "data_key",
        "_start.valid_from",
        "_end.valid_to",
        "_end._position - _start._position + 1 AS run_length",
    )
    ungrouped = projected.filter(f"NOT ({_HAS_KEY_AND_START})")
    return runs.union(
        ungrouped.selectExpr(id_col, id_col, "data_key", "valid_from", "valid_to", "1L")
    )


def build_versions_from_states(
    states: DataFrame, key_col: str, date_col: str, order: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions from dated states, without gaps or overlaps.

    Uses the latest state by ``order`` for each ``key_col`` and ``date_col``. Each hash change starts a new
    version with a ``version_no``, ``valid_from`` and ``valid_to``; the last version is open-ended.
    """
    window_spec = Window.partitionBy(key_col).orderBy(date_col)
    daily_states = get_latest_per_key(states, [key_col, date_col], order).withColumn(
        "_hash", lag("data_hash").over(window_spec)
    )
    changes = daily_states.filter("(_hash = data_hash) IS NOT TRUE").drop("_hash")
    return changes.withColumns(
        {
            "version_no": row_number().over(window_spec).cast("long"),
            "valid_from": col(date_col),
            "valid_to": date_sub(lead(date_col).over(window_spec), 1),
        }
    )


def get_current_ids(versions: DataFrame, id_col: str) -> DataFrame:
    """Return the highest id among each key's open versions as ``current_id``, omitting keys that have none."""
    open_versions = versions.filter("valid_to IS NULL AND data_key IS NOT NULL")
    return open_versions.groupBy("data_key").agg(F.max(id_col).alias("current_id"))

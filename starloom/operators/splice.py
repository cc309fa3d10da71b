"""Insert late-arriving source rows into existing SCD type 2 history.

All rows have ``data_key``, ``data_hash`` and ``load_time``; versions also have ``valid_from`` and ``valid_to``.
Rows are reduced to one per day before windowing, so the number of days bounds each window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from starloom.operators.chains import build_versions_from_states
from starloom.operators.joins import lookup_join
from starloom.operators.merge import get_loaded_fields, new, old, apply_updates
from starloom.operators.scd import DELIVERY
from starloom.operators.validity import HAS_VALID_DATE_RANGE

HOST = "split_from"
ORIGIN = "origin"
GAP_END = "gap_end"
OBSTACLE = "obstacle"

_CHANGE_TRACKING_COLUMNS = ["data_key", "data_hash", "load_time"]
_LOAD_DAY = "to_date(load_time) AS _day"


def find_late_deliveries(
    deliveries: DataFrame, versions: DataFrame, archive: DataFrame, identity: str
) -> DataFrame:
    """Return late-arriving deliveries that a regular load would apply out of order.

    A key's last delivery of a day is late if it is newer than everything applied on that day, but older
    than something applied since. ``HOST`` is the id of the version that covers its date. If no version
    does, ``HOST`` is null and ``GAP_END`` is the day before the next version starts or the next state was
    applied. If several do, ``OBSTACLE`` is ``overlapping_versions``: the match is ambiguous until the
    overlap is repaired.
    """
    day_window = Window.partitionBy("data_key").orderBy("_day")
    later_days_window = (
        Window.partitionBy("data_key")
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known_state_date = expr("if(_begun OR _applied IS NOT NULL, _day, NULL)")
    timeline = _build_daily_timeline(
        deliveries, versions, archive, identity
    ).withColumns(
        {
            "_covering": zeroifnull(F.sum("_change").over(day_window)),
            # Each id is XORed in when its version starts and out after it ends, so if exactly one
            # version covers the day, the result is its id.
            "_id": bit_xor("_ids").over(day_window),
            "_known_until": F.max("_applied").over(later_days_window),
            "_next_known": F.min(known_state_date).over(later_days_window),
        }
    )
    return timeline.filter(
        "_row.load_time < _known_until AND (_row.load_time > _applied) IS NOT FALSE"
    ).selectExpr(
        "_row.*",
        f"if(_covering = 1, _id, NULL) AS {HOST}",
        f"if(_covering = 0, date_sub(_next_known, 1), NULL) AS {GAP_END}",
        f"if(_covering > 1, 'overlapping_versions', NULL) AS {OBSTACLE}",
    )


def _build_daily_timeline(
    deliveries: DataFrame, versions: DataFrame, archive: DataFrame, identity: str
) -> DataFrame:
    """Aggregate by key and day: the last delivery, versions starting or just ended, and the latest applied time."""
    valid_versions = versions.filter(HAS_VALID_DATE_RANGE)
    events = [
        deliveries.dropna(subset=_CHANGE_TRACKING_COLUMNS).selectExpr(
            "data_key",
            _LOAD_DAY,
            "struct(*) AS _row",
            f"struct(load_time, {DELIVERY}) AS _order",
        ),
        valid_versions.selectExpr(
            "data_key", "valid_from AS _day", f"{identity} AS _id", "1 AS _change"
        ),
        valid_versions.selectExpr(
            "data_key",
            "date_add(valid_to, 1) AS _day",
            f"{identity} AS _id",
            "-1 AS _change",
        ),
        *(
            df.selectExpr("data_key", _LOAD_DAY, "load_time AS _applied")
            for df in (versions, archive)
        ),
    ]
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), events)
    daily_groups = events.dropna(subset=["data_key", "_day"]).groupBy(
        "data_key", "_day"
    )
    return daily_groups.agg(
        max_by("_row", "_order").alias("_row"),
        F.sum("_change").alias("_change"),
        bit_xor("_id").alias("_ids"),
        expr("bool_or(_change = 1) AS _begun"),
        F.max("_applied").alias("_applied"),
    )


def fill_gaps(late_rows: DataFrame) -> DataFrame:
    """Build a version, with no id yet, for each hash change among the ``late_rows`` that fall in a gap."""
    gap_rows = late_rows.filter(isnotnull(GAP_END)).selectExpr(
        "*", _LOAD_DAY, f"(data_key, {GAP_END}) AS _gap"
    )
    return build_versions_from_states(
        gap_rows, "_gap", "_day", ["load_time"]
    ).selectExpr(
        *_get_loaded_fields(late_rows),
        "valid_from",
        f"coalesce(valid_to, {GAP_END}) AS valid_to",
        HOST,
        f"'late' AS {ORIGIN}",
    )


def _get_loaded_fields(late_rows: DataFrame) -> list[str]:
    return get_loaded_fields(late_rows.drop(HOST, GAP_END, OBSTACLE))


def split_versions(
    late_rows: DataFrame, versions: DataFrame, archive: DataFrame, identity: str
) -> DataFrame:
    """Split each parent version (``HOST``) of ``late_rows`` into segments that exactly cover its date range.

    The range is divided among the parent's late deliveries, archived states and own values, each effective
    from the date of its ``load_time``. Days before the first of these keep the parent's values, as do all
    days with the parent's hash. ``ORIGIN`` records the source of a segment's values: ``late``, ``archived``
    or ``stored``. The last segment keeps the parent's id, so the ids of open rows stay stable; the others
    have no id yet. Parents that would be unchanged produce no rows.
    """
    late_rows, fields = late_rows.filter(isnotnull(HOST)), _get_loaded_fields(late_rows)
    parents = lookup_join(
        versions,
        late_rows.select(col(HOST).alias(identity)).distinct(),
        identity,
        "left_semi",
    ).alias("old")
    is_earlier = expr("(new.load_time < old.load_time) IS NOT FALSE")
    join_conditions = [
        old(identity) == new(identity),
        old("data_key") == new("data_key"),
        is_earlier,
    ]
    archived = (
        archive.dropna(subset=_CHANGE_TRACKING_COLUMNS)
        .alias("new")
        .join(parents, join_conditions, "left_semi")
    )

    def select_states(
        df: DataFrame,
        parent_col: str,
        origin: str,
        day: str = _LOAD_DAY,
        time: str = "load_time",
    ) -> DataFrame:
        return df.selectExpr(
            f"{parent_col} AS {HOST}",
            *fields,
            f"'{origin}' AS {ORIGIN}",
            day,
            f"{time} AS _time",
        )

    # The fallback state for the leading days has a null timestamp, so any real state on that day takes precedence.
    timeline = (
        select_states(late_rows, HOST, "late")
        .union(select_states(archived, identity, "archived"))
        .union(
            select_states(
                parents,
                identity,
                "stored",
                "greatest(least(to_date(load_time), valid_to), valid_from)",
            )
        )
        .union(select_states(parents, identity, "stored", "valid_from", time="NULL"))
    )
    parent_ranges = parents.selectExpr(
        f"{identity} AS {HOST}", "valid_from AS _from", "valid_to AS _to"
    )
    in_range = lookup_join(timeline, parent_ranges, HOST, "inner").filter(
        "_day >= _from AND (_day <= _to) IS NOT FALSE"
    )
    segments = build_versions_from_states(
        in_range, HOST, "_day", ["_time", ORIGIN, *fields]
    ).alias("new")

    hash_changed = ~new("data_hash").eqNullSafe(old("data_hash"))
    is_only_segment = (new("version_no") == 1) & isnull(new("valid_to"))
    joined = segments.join(parents, new(HOST) == old(identity)).filter(
        hash_changed | ~is_only_segment
    )
    validity_columns = {"valid_from": new("valid_from"), "valid_to": new("valid_to")}
    metadata_columns = {
        identity: when(isnull(new("valid_to")), old(identity)),
        HOST: new(HOST),
        ORIGIN: when(hash_changed, new(ORIGIN)).otherwise("stored"),
    }
    return apply_updates(
        joined,
        versions.drop(identity).columns,
        fields,
        hash_changed,
        validity_columns,
        **metadata_columns,
    )


def repoint_facts(
    facts: DataFrame,
    segments: DataFrame,
    identity: str,
    id_columns: Sequence[str],
    day: str,
) -> DataFrame:
    """Remap the foreign keys in ``id_columns`` from each split version to the segment covering the fact's ``day``.

    Returns only the facts that changed. A version has at most one segment per day, which bounds
    the size of its collected array.
    """
    segment_struct = struct(identity, "valid_from", "valid_to")
    segments_by_parent = (
        segments.filter(f"{identity} != {HOST}")
        .groupBy(HOST)
        .agg(collect_list(segment_struct))
    )
    matching_segment = f"get(filter(_pieces, piece -> {day} >= piece.valid_from AND {day} <= piece.valid_to), 0)"
    df = facts.withColumn("_before", struct(*id_columns))
    for column in id_columns:
        new_id = expr(f"coalesce({matching_segment}.{identity}, {column})")
        df = (
            lookup_join(df, segments_by_parent.toDF(column, "_pieces"), column)
            .withColumn(column, new_id)
            .drop("_pieces")
        )
    return df.filter(col("_before") != struct(*id_columns)).select(*facts.columns)

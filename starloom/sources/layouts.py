"""Schemas, identity columns and defaults for the tables that the mart reads and writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.functions.text import quoted

ID = LongType()
SHORT = ShortType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

RUN_TIME_MARKER = ":run_time"


@dataclass(frozen=True)
class Layout:
    """A table's schema, defaults and partitioning.

    Attributes:
        schema: the table schema. Parquet stores all columns as nullable.
        identity: the column that receives a generated id on insert.
        defaults: SQL expressions for columns omitted from an insert; ``:run_time`` is the run timestamp.
        closed_by: the column that is set when a row is closed. Closed rows are stored in separate partitions.
        spread_by: the key used to hash rows into ``buckets`` partitions. Each may have any number of files.
    """

    schema: StructType
    identity: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    closed_by: str | None = None
    spread_by: str | None = None
    buckets: int = 8

    def __post_init__(self) -> None:
        if missing := {
            self.identity,
            self.closed_by,
            self.spread_by,
            *self.defaults,
        } - {None, *self.schema.names}:
            raise ValueError(f"the schema has no column {', '.join(sorted(missing))}")

    @classmethod
    def of(cls, df: DataFrame, bucket_by: str | None = None) -> Layout:
        """Infer a layout from the schema of ``df``, bucketed by ``bucket_by`` if that column exists."""
        return cls(
            df.schema,
            spread_by={name.lower(): name for name in df.columns}.get(
                (bucket_by or "").lower()
            ),
        )

    def with_columns(self, **types: DataType) -> Layout:
        """Return a copy of this layout with the given columns appended, skipping any that already exist."""
        added = [
            column
            for column in columns(**types)
            if column.name.lower() not in map(str.lower, self.schema.names)
        ]
        return replace(self, schema=StructType([*self.schema, *added]))

    def bucket(self, alias: str | None = None) -> Column:
        """Return the bucket id. It uses Spark's shuffle hash, so after a join on the key each task has few buckets."""
        return expr(
            f"pmod(hash({_qualify_column(alias, self.spread_by)}), {self.buckets})"
            if self.spread_by
            else "0"
        )

    def partition(self, alias: str | None = None) -> Column:
        """Return an expression for a row's partition name. ``alias`` selects one side of a join."""
        is_closed = expr(
            f"{_qualify_column(alias, self.closed_by)} IS NOT NULL"
            if self.closed_by
            else "false"
        )
        return concat_ws(
            "-", when(is_closed, "closed").otherwise("open"), self.bucket(alias)
        )

    def partitions(
        self, buckets: Iterable[int] | None = None, open_only: bool = False
    ) -> set[str]:
        """Return the partition names for ``buckets``, or for all buckets by default."""
        buckets = (
            range(self.buckets if self.spread_by else 1) if buckets is None else buckets
        )
        return {
            f"{status}-{bucket}"
            for bucket in buckets
            for status in (["open"] if open_only else ["open", "closed"])
        }

    def to_document(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Layout:
        return cls(**{**document, "schema": StructType.fromJson(document["schema"])})


def _qualify_column(alias: str | None, column: str) -> str:
    return f"{alias}.{quoted(column)}" if alias else quoted(column)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def array_of_structs(**types: DataType) -> ArrayType:
    """Build an array-of-structs type with the given fields, as used for embedded history."""
    return ArrayType(columns(**types))


_NAME_COLUMNS = dict(
    full_name=STRING,
    first_name=STRING,
    last_name=STRING,
    title=STRING,
    photo_url=STRING,
)
_SCORE_AND_AFFILIATION_COLUMNS = dict(score=DOUBLE, platform_id=ID, organization_id=ID)
_CONTACT_PAIR_COLUMNS = dict(person_id=ID, contact_id=ID, internal_contact=BOOLEAN)
_ACTIVITY_COLUMNS = dict(
    relationship_score=DOUBLE,
    last_activity_time=TIMESTAMP,
    business_run_date=DATE,
    platform_id=ID,
)
_CHANGE_TRACKING_COLUMNS = dict(data_key=STRING, data_hash=STRING, load_time=TIMESTAMP)
_VERSION_COLUMNS = dict(
    created_at=TIMESTAMP, updated_at=TIMESTAMP, valid_from=DATE, valid_to=DATE
)
_PERSON_COLUMNS = dict(
    person_id=ID,
    **_NAME_COLUMNS,
    viewable=BOOLEAN,
    **_SCORE_AND_AFFILIATION_COLUMNS,
    **_CHANGE_TRACKING_COLUMNS,
    **_VERSION_COLUMNS,
)
_TARGET_COLUMNS = dict(
    target_label=STRING,
    target_type=STRING,
    target_data=STRING,
    history_data=STRING,
    process_priority=STRING,
    scd_type=ID,
    ctrl_field=STRING,
    data_field=STRING,
    meta_field=STRING,
)
_SOURCE_COLUMNS = dict(
    source_label=STRING,
    source_data=STRING,
    source_enabled=BOOLEAN,
    field_map=STRING,
    transformation=STRING,
)
_NEW_VERSION_DEFAULTS = {
    "created_at": RUN_TIME_MARKER,
    "valid_from": f"CAST({RUN_TIME_MARKER} AS DATE)",
}

LAYOUTS = {
    # Feeds: raw landing data, where a redelivered row has the same feed_id.
    "person_feed": Layout(
        columns(
            feed_id=ID,
            **_NAME_COLUMNS,
            **_SCORE_AND_AFFILIATION_COLUMNS,
            **_CHANGE_TRACKING_COLUMNS,
        )
    ),
    "contact_feed": Layout(
        columns(
            feed_id=ID,
            **_CONTACT_PAIR_COLUMNS,
            **_ACTIVITY_COLUMNS,
            **_CHANGE_TRACKING_COLUMNS,
        )
    ),
    "crm_feed": Layout(
        columns(
            feed_id=ID,
            digest=STRING,
            member_ref=STRING,
            fingerprint=STRING,
            given_name=STRING,
            family_name=STRING,
            job_title=STRING,
            avatar=STRING,
            rating=STRING,
            platform_name=STRING,
            employer_name=STRING,
            linked_refs=ArrayType(STRING),
            extra_json=STRING,
            changed_at=TIMESTAMP,
        )
    ),
    # Reference tables without a primary key, and static dimensions.
    "ref_platform": Layout(
        columns(
            platform_id=ID,
            platform_name=STRING,
            platform_type=STRING,
            in_service=BOOLEAN,
        )
    ),
    "ref_organization": Layout(
        columns(
            organization_id=ID,
            organization_name=STRING,
            short_name=STRING,
            seat_town=STRING,
        )
    ),
    "dim_platform": Layout(
        columns(platform_id=ID, platform_name=STRING, platform_type=STRING)
    ),
    "dim_organization": Layout(
        columns(organization_id=ID, organization_name=STRING, short_name=STRING)
    ),
    "dim_date": Layout(
        columns(
            data_date=DATE,
            year=SHORT,
            month=SHORT,
            month_name=STRING,
            day_of_mon=SHORT,
            day_of_week=STRING,
            week_of_year=SHORT,
            day_of_year=SHORT,
        )
    ),
    # Targets, with one row per version of a data_key, and their supporting tables.
    "dim_person": Layout(
        columns(
            **_PERSON_COLUMNS,
            history=array_of_structs(
                **_NAME_COLUMNS,
                **_SCORE_AND_AFFILIATION_COLUMNS,
                **_CHANGE_TRACKING_COLUMNS,
                updated_at=TIMESTAMP,
            ),
        ),
        identity="person_id",
        defaults={"viewable": "true", **_NEW_VERSION_DEFAULTS},
        closed_by="valid_to",
        spread_by="data_key",
    ),
    "hist_person": Layout(columns(**_PERSON_COLUMNS)),
    "person_id_map": Layout(columns(person_id=ID, survivor_id=ID)),
    "fact_contact": Layout(
        columns(
            person_contact_id=ID,
            **_CONTACT_PAIR_COLUMNS,
            viewable_contact=BOOLEAN,
            **_ACTIVITY_COLUMNS,
            **_CHANGE_TRACKING_COLUMNS,
            **_VERSION_COLUMNS,
        ),
        identity="person_contact_id",
        defaults={"viewable_contact": "true", **_NEW_VERSION_DEFAULTS},
        closed_by="valid_to",
        spread_by="data_key",
    ),
    # Control tables: the registry, pending registration requests, and the run log.
    "ctrl_target": Layout(
        columns(target_id=ID, **_TARGET_COLUMNS), identity="target_id"
    ),
    "ctrl_source": Layout(
        columns(source_id=ID, target_id=ID, **_SOURCE_COLUMNS), identity="source_id"
    ),
    "ctrl_request": Layout(
        columns(
            request_id=ID, request_kind=STRING, **_TARGET_COLUMNS, **_SOURCE_COLUMNS
        )
    ),
    "ctrl_log": Layout(
        columns(
            event_id=ID,
            event_time=TIMESTAMP,
            event_status=STRING,
            event_message=STRING,
            event_query=STRING,
        ),
        identity="event_id",
        defaults={"event_time": RUN_TIME_MARKER},
    ),
}

"""Target specs, source specs and calendar settings shared by the data mart jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from starloom.functions.text import normalize_code_sql
from starloom.operators.scd import ControlColumns
from starloom.plans.specs import (
    SELF_PLACEHOLDER,
    Field,
    SourceColumn,
    SourceSpec,
    SummarySpec,
    TargetSpec,
)

# Fixed default run time, so that job results are reproducible.
RUN_TIME = datetime(2022, 7, 12, 6)

# Date range covered by the date dimension.
FIRST_DAY, CALENDAR_DAYS = date(2022, 1, 1), 365
LAST_DAY = FIRST_DAY + timedelta(days=CALENDAR_DAYS - 1)

# Dimensions are loaded before the facts that reference them.
LOAD_GROUPS = ("DIM", "FACT")
FEEDS = ("person_feed", "crm_feed", "contact_feed")

CONTROL = ControlColumns(
    "data_key", "data_hash", "load_time", "valid_from", "valid_to", "history"
)
CONTROL_FIELDS = (Field("data_key"), Field("data_hash"), Field("load_time"))
UPDATED_AT = Field("updated_at", "load_time")

PERSON = TargetSpec(
    "dim_person",
    scd_type=1,
    data_fields=(
        Field("person_id", "IDENTITY"),
        Field("full_name", for_key=True, for_hash=True, for_xref=True),
        Field("first_name", for_key=True, for_hash=True),
        Field("last_name", for_key=True, for_hash=True),
        Field("title", for_hash=True, for_xref=True),
        Field("photo_url"),
        Field("score"),
        Field("platform_id", for_key=True, for_hash=True, for_xref=True),
        Field("organization_id", for_xref=True),
        *CONTROL_FIELDS,
    ),
    meta_fields=(UPDATED_AT,),
    control=CONTROL,
    history_table="hist_person",
    group="DIM",
    priority="1",
)

CONTACT = TargetSpec(
    "fact_contact",
    scd_type=1,
    data_fields=(
        Field("person_contact_id", "IDENTITY"),
        Field("person_id"),
        Field("contact_id"),
        Field("internal_contact", for_key=True, for_hash=True),
        Field("relationship_score", for_key=True, for_hash=True),
        Field("last_activity_time", for_key=True, for_hash=True),
        Field("business_run_date"),
        Field("platform_id", for_key=True, for_hash=True),
        *CONTROL_FIELDS,
    ),
    meta_fields=(UPDATED_AT,),
    control=CONTROL,
    history_table="hist_contact",
    group="FACT",
    priority="1",
)

# Foreign keys from the contact fact to the person dimension.
PERSON_ROLES = ("person_id", "contact_id")
HAS_SCORE = "relationship_score BETWEEN 0 AND 1"

DAILY_CONTACTS = SummarySpec(
    "fact_daily_contact",
    group_by=("person_id", "business_run_date"),
    aggregates={
        "deliveries": "count(*)",
        "contacts": "count(DISTINCT contact_id)",
        "internal_contacts": "count(DISTINCT contact_id) FILTER (WHERE internal_contact)",
        "mean_score": f"avg(relationship_score) FILTER (WHERE {HAS_SCORE})",
        "last_activity_time": "max(last_activity_time)",
        "load_time": "max(load_time)",
    },
)

CONTACT_DAY = TargetSpec(
    "contact_day",
    scd_type=1,
    data_fields=(
        Field("period_start"),
        Field("platform_id"),
        *(Field(name, "sum(?)") for name in ("contacts", "scored", "score_sum")),
        Field("last_activity_time", "max(?)"),
    ),
    group_by=("period_start", "platform_id"),
    group="FACT",
    priority="2",
)
OPEN_CONTACTS = SourceSpec(
    "open_contacts",
    field_map={
        "period_start": SourceColumn("business_run_date"),
        "contacts": SourceColumn("person_contact_id", "1"),
        "scored": SourceColumn("relationship_score", f"if({HAS_SCORE}, 1, 0)"),
        "score_sum": SourceColumn("relationship_score", f"if({HAS_SCORE}, ?, NULL)"),
    },
    query="SELECT * FROM fact_contact WHERE valid_to IS NULL AND business_run_date IS NOT NULL",
)
CONTACT_MONTH = replace(CONTACT_DAY, name="contact_month", priority="3")
DAYS_BY_MONTH = SourceSpec(
    CONTACT_DAY.name,
    {"period_start": SourceColumn("period_start", "trunc(?, 'MONTH')")},
)
CONTACT_ROLLUPS = ((CONTACT_DAY, OPEN_CONTACTS), (CONTACT_MONTH, DAYS_BY_MONTH))

PERSON_FEED = SourceSpec("person_feed")
CONTACT_FEED = SourceSpec("contact_feed")

# A valid CRM change record has a member key, a timestamp and a recognized operation.
CRM_IS_CHANGE = f"""{normalize_code_sql("member_ref")} != '' AND changed_at IS NOT NULL
    AND {normalize_code_sql("digest")} IN ('insert', 'update', 'delete')"""
CRM_IS_DELETE = f"{normalize_code_sql('digest')} = 'delete'"
# Digits with an optional minus sign and fractional part. Uses ``{0,1}`` because the field map reserves ``?``.
_DECIMAL_PATTERN = r"^-{0,1}[0-9]+(\.[0-9]+){0,1}\z"

CRM_FEED = SourceSpec(
    "crm_feed",
    field_map={
        "first_name": SourceColumn("given_name", "nullif(trim(?), '')"),
        "last_name": SourceColumn("family_name", "nullif(trim(?), '')"),
        "title": SourceColumn("job_title"),
        "photo_url": SourceColumn("avatar"),
        "score": SourceColumn(
            "rating", f"if(trim(?) RLIKE r'{_DECIMAL_PATTERN}', trim(?), NULL)"
        ),
        "data_key": SourceColumn(
            "member_ref", f"nullif({normalize_code_sql(SELF_PLACEHOLDER)}, '')"
        ),
        "data_hash": SourceColumn("fingerprint"),
        "load_time": SourceColumn("changed_at"),
        "is_deleted": SourceColumn("digest", CRM_IS_DELETE),
    },
)

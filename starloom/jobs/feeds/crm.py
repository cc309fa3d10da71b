"""Parse the CRM feed's string values, JSON column and link arrays."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, isnull, when

from starloom.functions.documents import (
    get_boolean,
    get_integer,
    get_array,
    get_object,
    parse,
    parses_json,
    get_string,
)
from starloom.functions.text import normalize_code
from starloom.jobs.model import CRM_FEED, PERSON, UPDATED_AT
from starloom.operators.joins import allow_skew_split
from starloom.operators.scd import DELIVERY
from starloom.plans.mapping import map_source
from starloom.plans.specs import Field
from starloom.sources.landing import read_table
from starloom.sources.layouts import LAYOUTS
from starloom.sources.mart import Mart

MAPPED_FIELDS = (
    "first_name",
    "last_name",
    "title",
    "photo_url",
    "score",
    "data_key",
    "data_hash",
    "load_time",
)
CRM_PERSON = replace(
    PERSON,
    data_fields=(Field("person_id", "IDENTITY"), *map(Field, MAPPED_FIELDS)),
    meta_fields=(
        Field("full_name", "nullif(concat_ws(' ', first_name, last_name), '')"),
        UPDATED_AT,
    ),
)


def map_crm_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every CRM row to the person dimension's column names and types, as a load would.

    Use this to preview changes to the field mapping. Names are trimmed, keys are lowercased, and a
    rating that is not a plain number produces a null score instead of an error.
    """
    mapped_df = map_source(
        read_table(spark, data_dir, CRM_FEED.name),
        CRM_FEED,
        CRM_PERSON,
        LAYOUTS[PERSON.name].schema,
    )
    return mapped_df.selectExpr(
        f"{DELIVERY} AS feed_id", "full_name", *MAPPED_FIELDS, "updated_at"
    )


@parses_json
def extract_crm_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed attributes from the JSON column of each distinct CRM row.

    ``json_state`` classifies the document as ``object``, ``missing`` or ``invalid``. A missing attribute or
    type mismatch produces null in that column only, so bad documents never fail the job.
    """
    json_df = (
        read_table(spark, data_dir, CRM_FEED.name)
        .select("feed_id", "extra_json")
        .distinct()
    )
    state = (
        when(isnull("extra_json"), "missing")
        .when(isnull(get_object("extra")), "invalid")
        .otherwise("object")
    )
    return json_df.withColumn("extra", parse("extra_json")).select(
        "feed_id",
        state.alias("json_state"),
        get_boolean("extra", "$.visible").alias("visible"),
        get_string("extra", "$.office.town").alias("town"),
        get_integer("extra", "$.office.floor").alias("floor_no"),
        array_size(get_array("extra", "$.tags")).alias("tag_count"),
        get_string("extra", "$.tags[0]").alias("first_tag"),
    )


def match_linked_members(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Join each CRM row to the current person records whose keys appear in its ``linked_refs`` array.

    Returns one row per CRM row and person, with the ``first_position`` of the key in the array. The arrays
    are exploded to allow an equi-join instead of a nested loop join.
    """
    mart = Mart(spark, data_dir, mart_dir)
    exploded_df = mart.read(CRM_FEED.name).selectExpr(
        "feed_id", "posexplode(linked_refs) AS (position, link)"
    )
    links_df = exploded_df.groupBy(
        "feed_id", normalize_code("link").alias("data_key")
    ).agg(F.min("position").alias("first_position"))
    matched_df = allow_skew_split(links_df, ["data_key"]).join(
        mart.read(PERSON.name).filter("valid_to IS NULL"), "data_key"
    )
    return matched_df.select(
        "feed_id", "person_id", "data_key", "full_name", "first_position"
    )

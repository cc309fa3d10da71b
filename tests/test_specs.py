"""Tests for registry serialization of specs and for source-to-target mapping."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from starloom import ControlColumns, Field, SourceColumn, SourceSpec, TargetSpec
from starloom.jobs.model import CONTROL, CRM_FEED, PERSON
from starloom.operators.scd import DELIVERY
from starloom.plans.mapping import map_source
from starloom.plans.specs import SpecError
from starloom.sources.layouts import ID, DOUBLE, STRING, columns

SCHEMA = columns(id=ID, name=STRING, size=DOUBLE, label=STRING)


@pytest.fixture
def source(spark):
    return spark.sql(
        "SELECT 1L AS feed_id, ' ana ' AS given, 'own' AS name, '2.5' AS size"
    )


def apply_mapping(df, data_fields, meta_fields=(), **field_map):
    return map_source(
        df,
        SourceSpec("source", field_map),
        TargetSpec("target", 1, data_fields, meta_fields),
        SCHEMA,
    )


def test_specs_round_trip_through_registry_format():
    options = dict(
        keeps_versions=True, incremental=True, strict=True, derives_digests=True
    )
    for target in (
        PERSON,
        replace(PERSON, control=replace(CONTROL, deleted="gone"), **options),
    ):
        assert TargetSpec.from_row(target.to_request()) == target
    source = replace(CRM_FEED, query="SELECT 1", enabled=None)
    assert SourceSpec.from_row(source.to_request(PERSON)) == source


@pytest.mark.parametrize(
    "text", [None, "", "{", "7", '"[]"', "[NaN]", '{"DATA_KEY_FIELD": 5}', "[5, null]"]
)
def test_invalid_json_is_treated_as_empty(text):
    target = TargetSpec.from_row(
        {
            **PERSON.to_request(),
            "ctrl_field": text,
            "data_field": text,
            "meta_field": text,
        }
    )
    assert (target.control, target.loaded_fields) == (ControlColumns(), [])
    assert (
        SourceSpec.from_row(
            {**CRM_FEED.to_request(PERSON), "field_map": text}
        ).field_map
        == {}
    )


def test_generated_fields_and_fields_without_expression_are_not_loaded():
    fields = [
        {"FIELD_NAME": "a"},
        *(
            {"FIELD_NAME": "b", "FIELD_TRANS": sql}
            for sql in ("Identity", "AUTOINCREMENT")
        ),
    ]
    target = TargetSpec.from_row(
        {**PERSON.to_request(), "data_field": json.dumps(fields)}
    )
    assert [field.name for field in target.loaded_fields] == ["updated_at"]


def test_unknown_scd_type_is_rejected():
    with pytest.raises(SpecError, match="unknown type 7"):
        assert replace(PERSON, scd_type=7).steps


def test_field_map_is_applied_before_target_expressions(source):
    mapped_df = apply_mapping(
        source,
        [Field("ID", "IDENTITY"), Field("NAME", "upper(?)"), Field("SIZE")],
        [Field("LABEL", "concat(name, '!')")],
        NAME=SourceColumn("given", "concat(trim(?), length(?))"),
    )
    assert mapped_df.first().asDict() == {
        "name": "ANA5",
        "size": 2.5,
        "label": "ana5!",
        DELIVERY: 1,
    }


def test_field_map_entry_without_expression_is_ignored(source):
    assert (
        apply_mapping(source, [Field("name")], name=SourceColumn("given", ""))
        .first()
        .name
        == "own"
    )


def test_target_expressions_can_only_reference_data_fields(source):
    with pytest.raises(AnalysisException, match="given"):
        apply_mapping(source, [Field("name")], [Field("label", "given")])


def test_duplicate_rows_get_same_generated_delivery_id(spark):
    mapped_df = apply_mapping(
        spark.sql("SELECT explode(array('a', 'a', 'b', NULL)) AS name"), [Field("name")]
    )
    assert mapped_df.select(DELIVERY).dropna().distinct().count() == 3


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ([], "no field"),
        ([Field("name"), Field("NAME")], "more than once"),
        ([Field("given")], "no column given"),
    ],
)
def test_field_list_is_validated_against_target_schema(source, fields, complaint):
    with pytest.raises(SpecError, match=complaint):
        apply_mapping(source, fields)

"""Target and source specs, and their conversion to and from registry rows.

Expressions in a spec are Spark SQL and can call any function in the session. Treat the registry as
code: anyone with write access to it can run code on the cluster.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from starloom.operators.scd import SCD_STEPS, VERSIONED_STEPS, ControlColumns

# Keys used in the registry's JSON columns.
CONTROL_ATTRIBUTES = {
    "key": "DATA_KEY_FIELD",
    "hash": "DATA_HASH_FIELD",
    "time": "DATA_TIME_FIELD",
    "valid_from": "VALID_FROM_FIELD",
    "valid_to": "VALID_TO_FIELD",
    "history": "HISTORY_FIELD",
    "deleted": "DELETED_FIELD",
}
OPTION_ATTRIBUTES = {
    "keeps_versions": "KEEP_VERSIONS",
    "incremental": "INCREMENTAL",
    "strict": "STRICT",
    "derives_digests": "DERIVE_DIGESTS",
}
FLAG_ATTRIBUTES = {
    "for_key": "FIELD_FOR_KEY",
    "for_hash": "FIELD_FOR_HASH",
    "for_xref": "FIELD_FOR_XREF",
}
NAME_ATTRIBUTE = "FIELD_NAME"
EXPRESSION_ATTRIBUTE = "FIELD_TRANS"
GROUPS_ATTRIBUTE = "GROUP_BY_FIELDS"
# Expressions that mark a field as generated by the table, and therefore not loaded.
GENERATED_KEYWORDS = ("IDENTITY", "AUTOINCREMENT")
# Placeholder for the field or column that an expression belongs to.
SELF_PLACEHOLDER = "?"


class SpecError(ValueError):
    """Raised when a spec is invalid and cannot be executed."""


@dataclass(frozen=True)
class Field:
    """A column of a target table.

    Attributes:
        expression: SQL over the mapped data fields, with ``?`` for this field. Empty means no transformation.
        for_key, for_hash, for_xref: whether the field is used in derived keys, derived hashes and cross-references.
    """

    name: str
    expression: str = ""
    for_key: bool = False
    for_hash: bool = False
    for_xref: bool = False

    @property
    def is_loaded(self) -> bool:
        return not (
            self.expression.isascii() and self.expression.upper() in GENERATED_KEYWORDS
        )


@dataclass(frozen=True)
class SourceColumn:
    """The source mapping for a data field: a source column and a SQL expression with ``?`` for that column."""

    name: str
    expression: str = SELF_PLACEHOLDER


@dataclass(frozen=True)
class TargetSpec:
    """A dimension or fact table and its slowly changing dimension (SCD) settings.

    Attributes:
        data_fields: fields that come from the source.
        meta_fields: fields computed from the data fields.
        history_table: the table where SCD types 4 and 5 archive replaced rows.
        group: the load group, such as ``DIM`` or ``FACT``.
        keeps_versions: make SCD type 6 close rows before embedding history, so it also retains row versions.
        incremental: load only source rows that are newer than the high-water mark.
        strict: fail the load if multiple source rows would update one target row, instead of using the latest.
        derives_digests: compute the key and hash from the flagged fields instead of reading them from the source.
        group_by: make the target an aggregate grouped by these fields, including null groups. Its other
            fields are SQL aggregates. No history is kept: each load overwrites the table with its source's groups.
    """

    name: str
    scd_type: int
    data_fields: Sequence[Field]
    meta_fields: Sequence[Field] = ()
    control: ControlColumns = ControlColumns()
    history_table: str | None = None
    group: str | None = None
    priority: str | None = None
    keeps_versions: bool = False
    incremental: bool = False
    strict: bool = False
    derives_digests: bool = False
    group_by: Sequence[str] = ()
    id: int | None = None

    @property
    def steps(self) -> tuple[str, ...]:
        if self.scd_type not in SCD_STEPS:
            raise SpecError(f"{self.name} has the unknown type {self.scd_type}")
        return (
            VERSIONED_STEPS
            if self.scd_type == 6 and self.keeps_versions
            else SCD_STEPS[self.scd_type]
        )

    @property
    def archives(self) -> bool:
        return "archive" in self.steps

    @property
    def loaded_fields(self) -> list[Field]:
        return [
            field_spec
            for field_spec in (*self.data_fields, *self.meta_fields)
            if field_spec.is_loaded
        ]

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> TargetSpec:
        """Parse a ``ctrl_target`` row. Missing, malformed or wrongly typed JSON is treated as empty."""
        config = _parse_json(row["ctrl_field"], dict)
        control = {
            role: config[name]
            for role, name in CONTROL_ATTRIBUTES.items()
            if isinstance(config.get(name), str)
        }
        group_columns = config.get(GROUPS_ATTRIBUTE)
        return cls(
            name=row["target_data"],
            scd_type=row["scd_type"],
            data_fields=_fields(row["data_field"]),
            meta_fields=_fields(row["meta_field"]),
            control=ControlColumns(**control),
            history_table=row["history_data"],
            group=row["target_type"],
            priority=row["process_priority"],
            group_by=(
                tuple(map(str, group_columns))
                if isinstance(group_columns, list)
                else ()
            ),
            id=row.get("target_id"),
            **{
                option: config.get(name) is True
                for option, name in OPTION_ATTRIBUTES.items()
            },
        )

    def to_request(self) -> dict[str, Any]:
        """Build the ``ctrl_request`` row that registers this target."""
        control = {
            name: getattr(self.control, role)
            for role, name in CONTROL_ATTRIBUTES.items()
        }
        options = {
            name: getattr(self, option) for option, name in OPTION_ATTRIBUTES.items()
        }
        return {
            "request_kind": "TARGET",
            "target_label": self.name,
            "target_type": self.group,
            "target_data": self.name,
            "history_data": self.history_table,
            "process_priority": self.priority,
            "scd_type": self.scd_type,
            "ctrl_field": json.dumps(
                {**control, **options, GROUPS_ATTRIBUTE: list(self.group_by)}
            ),
            "data_field": json.dumps(
                [_serialize_field(field_spec) for field_spec in self.data_fields]
            ),
            "meta_field": json.dumps(
                [_serialize_field(field_spec) for field_spec in self.meta_fields]
            ),
        }


@dataclass(frozen=True)
class SourceSpec:
    """A table or query that feeds a target.

    Attributes:
        field_map: source mappings for data fields that aren't read directly from a column of the same name.
        query: a SELECT to read instead of the table. Ignored if null or empty.
    """

    name: str
    field_map: Mapping[str, SourceColumn] = field(default_factory=dict)
    query: str | None = None
    enabled: bool | None = True
    id: int | None = None

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> SourceSpec:
        """Parse a ``ctrl_source`` row, skipping field mappings that lack a string name or expression."""
        field_map = {
            name: SourceColumn(entry[NAME_ATTRIBUTE], entry[EXPRESSION_ATTRIBUTE])
            for name, entry in _parse_json(row["field_map"], dict).items()
            if _has_string_attributes(entry)
        }
        return cls(
            row["source_data"],
            field_map,
            row["transformation"],
            row["source_enabled"],
            id=row.get("source_id"),
        )

    def to_request(self, target: TargetSpec) -> dict[str, Any]:
        """Build the ``ctrl_request`` row that registers this source for ``target``."""
        field_map = {
            name: {NAME_ATTRIBUTE: column.name, EXPRESSION_ATTRIBUTE: column.expression}
            for name, column in self.field_map.items()
        }
        return {
            "request_kind": "SOURCE",
            "target_data": target.name,
            "source_label": self.name,
            "source_data": self.name,
            "source_enabled": self.enabled,
            "field_map": json.dumps(field_map),
            "transformation": self.query,
        }


@dataclass(frozen=True)
class SummarySpec:
    """A summary table with one column per aggregate, upserted on ``group_by`` so it outlives the source data."""

    name: str
    group_by: Sequence[str]
    aggregates: Mapping[str, str]


def _parse_json(text: str | None, expected_type: type) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return expected_type()
    return value if isinstance(value, expected_type) else expected_type()


def _has_string_attributes(entry: Any) -> bool:
    attributes = (NAME_ATTRIBUTE, EXPRESSION_ATTRIBUTE)
    return isinstance(entry, dict) and all(
        isinstance(entry.get(attribute), str) for attribute in attributes
    )


def _fields(fields_json: str | None) -> tuple[Field, ...]:
    return tuple(
        Field(
            entry[NAME_ATTRIBUTE],
            entry[EXPRESSION_ATTRIBUTE],
            **{
                flag: entry.get(attribute) is True
                for flag, attribute in FLAG_ATTRIBUTES.items()
            },
        )
        for entry in _parse_json(fields_json, list)
        if _has_string_attributes(entry)
    )


def _serialize_field(field_spec: Field) -> dict[str, Any]:
    flags = {
        attribute: getattr(field_spec, flag)
        for flag, attribute in FLAG_ATTRIBUTES.items()
    }
    return {
        NAME_ATTRIBUTE: field_spec.name,
        EXPRESSION_ATTRIBUTE: field_spec.expression,
        **flags,
    }

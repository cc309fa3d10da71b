"""Identify the loads in a run that can share a single source-to-target comparison."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql.types import TimestampType

from starloom.plans.load import Load
from starloom.sources.layouts import DATE, TIMESTAMP
from starloom.sources.mart import base_name
from starloom.sources.scratch import SharedResultCache


def with_shared_results(loads: Iterable[Load], cache: SharedResultCache) -> list[Load]:
    """Return ``loads`` with ``cache`` attached to those that have the same inputs.

    This only affects how much is computed at once: a cached result is reused only if Spark finds the plans equivalent.
    A load with no shared inputs compares and materializes only what its own SCD type needs.
    """
    loads, written_tables = list(loads), set()
    indices_by_inputs = defaultdict(list)
    indices_by_rules = defaultdict(list)
    for index, load in enumerate(loads):
        # An incremental load records which files it has processed, so it must not reuse a stale file listing.
        if not load.target.incremental:
            # If the target can't be opened, only that load should fail, when it runs.
            with suppress(Exception):
                input_signature = _get_input_signature(load)
                indices_by_inputs[input_signature].append(index)
                if not load.writes & written_tables and _has_temporal_time_field(load):
                    indices_by_rules[input_signature, _get_rule_signature(load)].append(
                        index
                    )
        written_tables |= load.writes
    for indices in indices_by_inputs.values():
        if len(indices) > 1:
            for index in indices:
                loads[index] = replace(loads[index], shared=cache)
    for indices in indices_by_rules.values():
        time_columns = sorted(
            {loads[index].target.control.time.lower() for index in indices}
        )
        if len(time_columns) > 1:
            for index in indices:
                loads[index] = replace(loads[index], times=time_columns)
    return loads


def _get_input_signature(load: Load) -> Hashable:
    """Return a key identifying the load's source and target data."""
    source = load.source.query or base_name(load.source.name)
    return load.mart, source, tuple(load.mart.table(load.target.name).folders)


def _get_rule_signature(load: Load) -> Hashable:
    """Return a key for the mapping and matching rules, excluding the time column used to pick the latest record."""
    target = load.target
    mapping = (
        frozenset(load.source.field_map.items()),
        tuple(target.loaded_fields),
        target.derives_digests,
    )
    return (
        mapping,
        replace(target.control, time=""),
        target.keeps_versions,
        tuple(target.group_by),
    )


def _has_temporal_time_field(load: Load) -> bool:
    """Check that the time field is a loaded date or timestamp. Anything else could fail all loads sharing the pass."""
    time_column = load.target.control.time.lower()
    schema = load.mart.table(load.target.name).layout.schema
    temporal_columns = {
        column.name.lower()
        for column in schema
        if column.dataType in (DATE, TIMESTAMP, TimestampType())
    }
    return time_column in temporal_columns and any(
        field.name.lower() == time_column for field in load.target.loaded_fields
    )

"""Edge-case tests for column expressions. The malformed documents are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime
from itertools import product

from pyspark.sql.functions import struct

from starloom.execution import create_local_dataframe
from starloom.functions.dates import slot_start
from starloom.functions.digests import digest
from starloom.functions.documents import (
    get_boolean,
    get_integer,
    is_malformed_json,
    parse,
    repeated_names_allowed,
    get_string,
)
from starloom.functions.text import normalize_code
from starloom.jobs.feeds.keys import person_rows_as_json
from starloom.sources.layouts import STRING, TIMESTAMP, columns
from tests.support import read_records


def assert_evaluates_to(spark, expression, expected, data_type=STRING):
    """Check ``expression`` against ``expected``, which maps each input ``value`` to its expected result."""
    df = create_local_dataframe(
        spark, [{"value": value} for value in expected], columns(value=data_type)
    )
    with repeated_names_allowed(spark):
        assert dict(df.select("value", expression).collect()) == expected


def test_valid_json_requires_exactly_one_value(spark):
    valid = [
        None,
        "null",
        " 7\n",
        '"a"',
        "[]",
        '{"a": 1, "a": 2}',
        "1e400",
        "1" * 60,
        '{"": {"a": [null]}}',
    ]
    invalid = [
        "",
        " ",
        "{",
        "[1]]",
        "{}}",
        "1, 2",
        '1, "a": 2',
        "[1] x",
        "{} {}",
        "{'a': 1}",
        "NaN",
        "01",
        "[1,]",
    ]
    invalid += ['"a\tb"', "1]", "1}", '"', '"]', "tru", "{} // note"]
    assert_evaluates_to(
        spark,
        is_malformed_json("value"),
        {**dict.fromkeys(valid, False), **dict.fromkeys(invalid, True)},
    )


def test_json_getters_do_not_coerce_types(spark):
    document = parse("value")
    typed_values = struct(
        get_string(document, "$.a"),
        get_boolean(document, "$.a"),
        get_integer(document, "$.a"),
    )
    all_null = (None, None, None)
    expected = {
        '{"a": "true"}': ("true", None, None),
        '{"a": "4"}': ("4", None, None),
        '{"a": true}': (None, True, None),
        '{"a": -4}': (None, None, -4),
        '{"a": 1, "a": 2}': (None, None, 2),
        '{"a": 4.0}': all_null,
        '{"a": 4e0}': all_null,
        '{"a": 9223372036854775808}': all_null,
        '{"a": ["x"]}': all_null,
        '{"A": "x"}': all_null,
    }
    assert_evaluates_to(spark, typed_values, expected)


def test_normalize_code_only_trims_spaces_and_lowercases_ascii(spark):
    expected = {
        " Ab ": "ab",
        "\tAb": "\tab",
        "ÉI": "Éi",
        "  ": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, normalize_code("value"), expected)


def test_slots_start_at_even_hours_regardless_of_time_zone(spark):
    expected = {
        datetime(2022, 3, 13, 3, 59, 59, 999999): datetime(2022, 3, 13, 2),
        datetime(2022, 7, 1, 4): datetime(2022, 7, 1, 4),
        datetime(1969, 12, 31, 23): datetime(1969, 12, 31, 22),
        None: None,
    }
    assert_evaluates_to(spark, slot_start("value"), expected, TIMESTAMP)


def test_distinct_rows_have_distinct_digests(spark):
    texts = [None, "", "-", "a", "A", "a ", "1:a", "0:", "|", "a|", "é", "é"]
    df = create_local_dataframe(
        spark,
        [{"a": a, "b": b} for a, b in product(texts, repeat=2)],
        columns(a=STRING, b=STRING),
    )
    digests = {value for (value,) in df.select(digest(["a", "b"])).collect()}
    assert len(digests) == len(texts) ** 2
    assert {len(value) for value in digests} == {64}


def test_rows_round_trip_through_json(spark, awkward_dir, sample_dir):
    for data_dir in (awkward_dir, sample_dir):
        source_rows = {
            row.pop("feed_id"): row for row in read_records(data_dir, "person_feed")
        }
        serialized_rows = person_rows_as_json(spark, data_dir).collect()
        assert sorted(row.feed_id for row in serialized_rows) == sorted(source_rows)
        for row in serialized_rows:
            values = json.loads(row.row_json)
            if "load_time" in values:
                values["load_time"] = datetime.fromisoformat(values["load_time"])
            if not math.isfinite(source_rows[row.feed_id]["score"] or 0):
                values["score"] = float(values["score"])
            expected = {
                name: value
                for name, value in source_rows[row.feed_id].items()
                if value is not None
            }
            assert repr(values) == repr(expected)
            assert (row.attribute_count, row.attribute_names) == (
                len(expected),
                ",".join(sorted(expected)),
            )

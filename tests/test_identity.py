"""Tests that generated IDs are unique and independent of partitioning."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starloom.operators.identity import with_defaults, with_dense_ids, with_ids
from starloom.sources.layouts import LAYOUTS


@pytest.fixture
def keys(spark):
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS key", "id AS delivery"
    )


@pytest.mark.parametrize("number", [with_ids, with_dense_ids])
def test_ids_are_unique_and_do_not_depend_on_partitioning(keys, number):
    single_partition_ids, repartitioned_ids = (
        dict(
            number(df, "id", 500, ["key", "delivery"])
            .select("delivery", "id")
            .collect()
        )
        for df in (keys.coalesce(1), keys.orderBy("key").repartition(7))
    )
    assert single_partition_ids == repartitioned_ids
    assert len(set(single_partition_ids.values())) == 3000
    assert min(single_partition_ids.values()) > 500


def test_dense_ids_are_consecutive(keys):
    result_df = with_dense_ids(keys, "id", 500, ["key", "delivery"])
    assert sorted(row.id for row in result_df.collect()) == list(range(501, 3501))


def test_defaults_apply_only_to_missing_columns(spark):
    # This timestamp falls in a DST gap in the test time zone, which must not affect the result.
    run_time = datetime(2022, 3, 13, 2, 30)
    row = with_defaults(
        spark.sql("SELECT boolean(NULL) AS VIEWABLE"), LAYOUTS["dim_person"], run_time
    ).first()
    assert (row.VIEWABLE, row.created_at, row.valid_from, row.valid_to) == (
        None,
        run_time,
        date(2022, 3, 13),
        None,
    )

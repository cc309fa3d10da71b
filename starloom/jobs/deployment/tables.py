"""Create the mart's empty tables and static dimensions."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from starloom.execution import run_concurrently
from starloom.jobs.model import CALENDAR_DAYS, FIRST_DAY
from starloom.operators.calendar import build_calendar
from starloom.sources.layouts import LAYOUTS
from starloom.sources.mart import Mart

EMPTY_TABLES = ("ctrl_target", "ctrl_source", "ctrl_log", "dim_person", "fact_contact")
SNAPSHOT_SOURCES = {
    "dim_platform": "ref_platform",
    "dim_organization": "ref_organization",
}


def create_tables(mart: Mart) -> None:
    """Create or replace the control tables, targets and static dimensions."""
    run_concurrently(
        mart.spark,
        *(partial(mart.create, name, LAYOUTS[name]) for name in EMPTY_TABLES),
        *(partial(refresh_snapshot, mart, name) for name in SNAPSHOT_SOURCES),
        partial(refresh_calendar, mart),
    )


def refresh_calendar(mart: Mart) -> DataFrame:
    """Overwrite the date dimension with the mart's default date range."""
    return mart.save("dim_date", build_calendar(mart.spark, FIRST_DAY, CALENDAR_DAYS))


def refresh_snapshot(mart: Mart, name: str) -> DataFrame:
    """Overwrite a dimension with a full snapshot of its reference table, keeping only the declared columns."""
    return mart.save(name, mart.read(SNAPSHOT_SOURCES[name]))


def setup_mart(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Deploy an empty mart: registry, run log, both targets and the three static dimensions.

    The targets are created with their identity columns and defaults. Existing tables with the same names are
    replaced, so this also resets a mart. Returns the ``row_count`` of each stored table.
    """
    mart = Mart(spark, data_dir, mart_dir)
    create_tables(mart)
    count_dfs = [
        mart.read(name).selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in (*EMPTY_TABLES, "dim_date", *SNAPSHOT_SOURCES)
    ]
    return reduce(DataFrame.union, count_dfs)


def build_dim_date(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    start: date = FIRST_DAY,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Create or replace the date dimension, covering ``days`` days from ``start``.

    Returns the dimension with ``fact_rows``, the fact count per business date, to help identify days with
    no data.
    """
    mart = Mart(spark, data_dir, mart_dir)
    dates_df = mart.save("dim_date", build_calendar(spark, start, days))
    facts_df = mart.read("fact_contact").filter(
        f"business_run_date BETWEEN DATE '{start}' AND DATE '{start}' + {days - 1}"
    )
    daily_counts_df = facts_df.groupBy(
        col("business_run_date").alias("data_date")
    ).count()
    # Safe to broadcast: the daily counts have at most ``days`` rows.
    joined_df = dates_df.join(broadcast(daily_counts_df), "data_date", "left")
    return joined_df.selectExpr(*dates_df.columns, "zeroifnull(count) AS fact_rows")


def refresh_dim_platform(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Overwrite the platform dimension with a full snapshot of its reference table, and return it.

    The source has no merge key, so all rows are copied as is, including duplicates and nulls.
    """
    return refresh_snapshot(Mart(spark, data_dir, mart_dir), "dim_platform")


def refresh_dim_organization(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Overwrite the organization dimension with a full snapshot of its reference table, and return it.

    The source has no merge key, so all rows are copied as is, including duplicates and nulls.
    """
    return refresh_snapshot(Mart(spark, data_dir, mart_dir), "dim_organization")

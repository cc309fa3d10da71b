"""Build the date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession


def build_calendar(spark: SparkSession, start_date: date, num_days: int) -> DataFrame:
    """Return one row per day from ``start_date``. Weekdays start at ``'0'`` for Sunday; weeks follow ISO 8601."""
    dates = spark.range(num_days, numPartitions=1).selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS data_date"
    )
    return dates.selectExpr(
        "data_date",
        "smallint(year(data_date)) AS year",
        "smallint(month(data_date)) AS month",
        "monthname(data_date) AS month_name",
        "smallint(day(data_date)) AS day_of_mon",
        "string(dayofweek(data_date) - 1) AS day_of_week",
        "smallint(weekofyear(data_date)) AS week_of_year",
        "smallint(dayofyear(data_date)) AS day_of_year",
    )

"""Load health and outage reports based on the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, to_date

from starloom.functions.text import ascii_lower
from starloom.operators.ordering import OrderedGroups, sum_before
from starloom.plans.runlog import FAILED
from starloom.sources.mart import Mart

# Captures a statement's target table: the token after the first INTO keyword.
_TARGET_TABLE_PATTERN = r"(?i)(?<![^ \t\r\n])into[ \t\r\n]+([^ \t\r\n]*)"


def load_log_daily_health(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Summarize the run log by target table and date.

    Returns step and failure counts and the day's ``last_error``. ``silent_failures`` counts failures with no message.
    """
    events = _read_log_events(Mart(spark, data_dir, mart_dir)).withColumn(
        "explained", expr("(event_message != '') IS TRUE")
    )
    return events.groupBy("target_table", to_date("event_time").alias("log_date")).agg(
        expr("count(*) AS steps_run"),
        expr("count_if(failed) AS failures"),
        expr("count_if(failed AND NOT explained) AS silent_failures"),
        expr(
            "max_by(event_message, if(failed AND explained, struct(event_time, event_id), NULL)) AS last_error"
        ),
    )


def load_outages(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find each table's streaks of consecutive failed steps, with the recovery time if there is one.

    This is a gaps-and-islands problem: a streak's failures and the success that ends it all have the same
    number of preceding successes, so a single running count serves as the grouping key.
    """
    events = _read_log_events(Mart(spark, data_dir, mart_dir)).filter(
        "target_table != '' AND failed IS NOT NULL"
    )
    events = events.select("target_table", "event_time", "event_id", "failed")
    ordered_events = OrderedGroups.of(
        events, ["target_table"], ["event_time", "event_id"]
    )
    events_with_counts = ordered_events.scan(
        successes=sum_before(expr("int(NOT failed)"))
    ).rows
    streaks = events_with_counts.groupBy("target_table", "successes").agg(
        expr("min(struct(event_time, event_id)) AS first"),
        expr("max(if(failed, event_time, NULL)) AS last_failed_at"),
        expr("count_if(failed) AS failures"),
        expr("max(if(failed, NULL, event_time)) AS recovered_at"),
    )
    return streaks.filter("failures > 0").selectExpr(
        "first.event_id AS first_event_id",
        "target_table",
        "first.event_time AS started_at",
        "last_failed_at",
        "failures",
        "recovered_at",
    )


def _read_log_events(mart: Mart) -> DataFrame:
    """Read log events that have a timestamp, adding ``target_table`` (empty if none) and a ``failed`` flag."""
    target_table = ascii_lower(regexp_extract("event_query", _TARGET_TABLE_PATTERN, 1))
    events = mart.read("ctrl_log").filter("event_time IS NOT NULL")
    return events.withColumns(
        {
            "target_table": coalesce(target_table, lit("")),
            "failed": col("event_status") == FAILED,
        }
    )

"""Date and time helpers. Timestamps are timezone-naive, so results don't depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnull, timestamp_add, to_date

# Hours between scheduled runs. Each such interval is a load *slot*.
SLOT_HOURS = 2


def timestamp_sql(timestamp: datetime) -> str:
    """Format a datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def slot_start(timestamp: Column | str) -> Column:
    """Return the start of the load slot containing ``timestamp``. Slots are aligned to midnight."""
    hour = F.hour(timestamp)
    return timestamp_add(
        "HOUR", hour - hour % SLOT_HOURS, to_date(timestamp).cast("timestamp_ntz")
    )


def day_before(timestamp: Column | str) -> Column:
    """Return the day before ``timestamp``, which is the end date of a version superseded at that time."""
    return date_sub(to_date(timestamp), 1)


def is_valid_on(
    as_of_date: date, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> Column:
    """Check whether a version is valid on ``as_of_date``. Bounds are inclusive; a null start date never matches."""
    return (col(valid_from) <= as_of_date) & (
        isnull(valid_to) | (col(valid_to) >= as_of_date)
    )

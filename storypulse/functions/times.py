"""Expressions for publication timestamps. Values are timezone-naive and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, month, substring_index, weekday, when, year

_TIME_SHAPE = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for malformed or invalid values."""
    return when(text.rlike(_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the year, month (1 to 12), day of week (Monday is 0) and hour, keyed by column name."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "dayofweek": weekday(timestamp),
        "hour": hour(timestamp),
    }


def format_minute(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``.

    Avoids ``date_format``, which converts via the session time zone and shifts times in a daylight-saving gap.
    """
    return substring_index(timestamp.cast("string"), ":", 2)


def date_range(timestamp: Column) -> list[Column]:
    """Return aggregate expressions for a group's ``first_date`` and ``last_date``."""
    return [
        F.min(timestamp).cast("date").alias("first_date"),
        F.max(timestamp).cast("date").alias("last_date"),
    ]

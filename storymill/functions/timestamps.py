"""Date and time expressions. Timestamps are UTC ``timestamp_ntz`` values, independent of the session time zone."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, timestamp_add, trunc, weekday

EPOCH = dt.datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
_SATURDAY = 5  # F.weekday counts from Monday = 0


def timestamp(moment: dt.date | dt.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates map to midnight, and timezone-aware datetimes are converted to UTC."""
    if isinstance(moment, dt.datetime) and moment.tzinfo is not None:
        moment = moment.astimezone(dt.UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return timestamp(EPOCH) + seconds.cast("interval second")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC timestamp."""
    return timestamp_add("MICROSECOND", micros, timestamp(EPOCH))


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to epoch microseconds. Avoids ``timestamp_diff``, which uses the session time zone."""
    seconds = (moment - timestamp(EPOCH)).cast("interval second").cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def format_interval(length: dt.timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{int(length.total_seconds())} seconds"


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def age_hours(epoch_seconds: Column, as_of: Column) -> Column:
    """Return the fractional hours from ``epoch_seconds`` to ``as_of``; negative if ``as_of`` is earlier."""
    return (epoch_micros(as_of) / MICROS_PER_SECOND - epoch_seconds) / 3600


def is_weekend(moment: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(moment.cast("date")) >= _SATURDAY


def date_in(column: str, dates: Iterable[dt.date | None]) -> Column:
    """Return whether a date or timestamp column falls on one of ``dates``. A None entry matches null.

    Built as a single SQL expression because ``isin`` makes about a dozen JVM calls per date.
    """
    dates = set(dates)
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in sorted(dates - {None})
    )
    matches_date = expr(
        f"CAST(`{column}` AS DATE) IN ({date_literals})" if date_literals else "false"
    )
    return matches_date | col(column).isNull() if None in dates else matches_date


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def posting_date() -> Column:
    """Return the date on which a story was posted."""
    return col("posted_at").cast("date")


def posting_week() -> Column:
    """Return the Monday of the week in which a story was posted."""
    return trunc(posting_date(), "week")

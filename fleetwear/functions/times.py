"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwear.functions.values import as_column


def utc_now() -> Column:
    """Return the query start time in UTC, the time zone used by all tables."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(as_column(time).cast("date"), "week")


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(as_column(time).cast("date"), "month")


def descending_time_key(time: Column | str) -> Column:
    """Return a sort key that orders timestamps from latest to earliest."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - as_column(time)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the interval between two timestamps, or null if ``end`` is null or before ``start``."""
    start, end = as_column(start), as_column(end)
    return F.when(end >= start, end - start)


def to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return interval.cast("decimal(20, 6)").cast("double")


def format_duration(interval: Column) -> Column:
    """Format an interval as a string like '1 days 02:00:03.000000'."""
    days, hours, minutes, seconds = (
        F.extract(F.lit(unit), interval) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")
    )
    text = F.format_string(
        "%d days %02d:%02d:%09.6f", days, hours, minutes, seconds.cast("double")
    )
    return F.when(interval.isNotNull(), text)

"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``unix_seconds`` first convert a ``timestamp_ntz`` to the session time zone,
which shifts readings that fall in the spring DST gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the start of the hour.

    This uses a tumbling window, so any ``select`` or ``groupBy`` that includes it drops rows with a null timestamp.
    """
    return F.window(time, "1 hour")["start"]


def date_of(time: str) -> Column:
    """Cast the named timestamp column to a date."""
    return F.col(time).cast("date")


def week_start(time: str) -> Column:
    """Truncate the named timestamp or date column to the Monday of its week."""
    return F.trunc(date_of(time), "week")


def month_start(time: str) -> Column:
    """Truncate the named timestamp or date column to the first day of its month."""
    return F.trunc(date_of(time), "month")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours for timestamp arithmetic."""
    return F.expr("INTERVAL '1' HOUR") * count


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes for timestamp arithmetic."""
    return F.expr("INTERVAL '1' MINUTE") * count


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return (end - start).cast("interval hour").cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return (end - start).cast("interval minute").cast("bigint")

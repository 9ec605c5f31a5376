"""Window specifications shared by the operators.

Windows are only applied to rows already aggregated by time. A meter has at most 8,784 hourly rows per year
regardless of its reading volume, so a high-volume meter cannot skew a window partition.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from kilocast.functions.clock import hours


def meter_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by ``meter_id`` and ``extra_keys``."""
    return Window.partitionBy("meter_id", *extra_keys)


def ordered_meter_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by ``meter_id`` and ``extra_keys``, ordered by ``hour_ts``."""
    return meter_window(*extra_keys).orderBy("hour_ts")


def cumulative_frame(ordered_window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(ordered_window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(ordered_window: WindowSpec) -> WindowSpec:
    """Set the frame to the whole partition. Keeping the ordering lets totals and running aggregates share a pass."""
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous_hour_value(column: str, ordered_window: WindowSpec) -> Column:
    """Return the column's value one wall-clock hour earlier, or null if the partition has no row for that hour."""
    is_consecutive = F.lag("hour_ts").over(ordered_window) + hours(1) == F.col(
        "hour_ts"
    )
    return F.when(is_consecutive, F.lag(column).over(ordered_window))

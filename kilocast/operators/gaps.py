"""Gap and outage detection in the readings, at minute resolution.

Readings are first aggregated into per-hour minute bitmasks, so no window has to sort a meter's raw rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.clock import MINUTES_PER_HOUR, minutes, minutes_between
from kilocast.functions.minute_masks import (
    contains_minute,
    last_minute,
    minute_bit,
    mask_before_minute,
    run_start_mask,
)
from kilocast.functions.windows import (
    unbounded_frame,
    ordered_meter_window,
    cumulative_frame,
    meter_window,
)
from kilocast.operators.rollup import group_by_meter_hour
from kilocast.schemas import HOUR_KEY, POWER


def minute_grid_gaps(readings: DataFrame) -> DataFrame:
    """Find every maximal run of missing minutes between two readings of the same meter."""
    hour = F.col("hour_ts")
    present_mask = F.col("present")
    minute = F.col("minute")
    run_starts = (
        group_by_meter_hour(readings)
        .agg(F.bit_or(minute_bit(F.minute("ts"))).alias("present"))
        .withColumn(
            "last_before_hour",
            F.lag(hour + minutes(last_minute(present_mask))).over(
                ordered_meter_window()
            ),
        )
        .withColumn(
            "minute", F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_HOUR - 1)))
        )
        .filter(contains_minute(run_start_mask(present_mask), minute))
    )
    previous_in_hour = hour + minutes(
        last_minute(mask_before_minute(present_mask, minute))
    )
    return (
        run_starts.select(
            "meter_id",
            (F.coalesce(previous_in_hour, "last_before_hour") + minutes(1)).alias(
                "gap_start"
            ),
            (hour + minutes(minute - 1)).alias("gap_end"),
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .withColumn(
            "n_minutes", minutes_between(F.col("gap_start"), F.col("gap_end")) + 1
        )
    )


def empty_reading_runs(readings: DataFrame) -> DataFrame:
    """Find every maximal run of minutes in which a meter has rows, but all have null active power.

    Runs are detected within each hour first, then adjacent runs are merged across hour boundaries.
    """
    window = meter_window().orderBy("run_start")
    is_contiguous = F.lag("run_end").over(window) + minutes(1) == F.col("run_start")
    return (
        _empty_runs_within_hours(readings)
        .withColumn("starts_run", F.when(is_contiguous, 0).otherwise(1))
        .withColumn("run_no", F.sum("starts_run").over(cumulative_frame(window)))
        .groupBy("meter_id", "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_minutes").alias("n_minutes"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("run_no")
    )


def _empty_runs_within_hours(readings: DataFrame) -> DataFrame:
    """Find runs of empty minutes within each hour, using a bitmask to exclude minutes that also have a value."""
    has_value = F.col(POWER).isNotNull()
    minute = F.col("minute")
    hour_window = Window.partitionBy(*HOUR_KEY).orderBy("minute")
    return (
        group_by_meter_hour(
            readings, F.when(~has_value, F.minute("ts")).alias("minute")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_or(F.when(has_value, minute_bit(F.minute("ts"))).otherwise(0)).alias(
                "valued"
            ),
        )
        .withColumn("valued", F.bit_or("valued").over(unbounded_frame(hour_window)))
        .filter(~contains_minute(F.col("valued"), minute))
        .withColumn("piece", minute - F.row_number().over(hour_window))
        .groupBy(*HOUR_KEY, "piece")
        .agg(
            (F.col("hour_ts") + minutes(F.min(minute))).alias("run_start"),
            (F.col("hour_ts") + minutes(F.max(minute))).alias("run_end"),
            F.count("*").alias("n_minutes"),
            F.sum("n_rows").alias("n_rows"),
        )
    )

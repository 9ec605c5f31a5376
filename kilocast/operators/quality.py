"""Data quality checks before modelling: time range, duplicates, completeness, empty readings and daily profile.

The checks aggregate *counts*: rows with a meter, a timestamp ``ts`` and additive counters. A single check is fastest
on ``per_reading_counts``. Multiple checks should share ``hourly_reading_counts``, which is far smaller.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.clock import date_of, hour_start, minutes_between, month_start
from kilocast.functions.minute_masks import minute_bit
from kilocast.operators.rollup import group_by_meter_hour
from kilocast.schemas import MEASURES, POWER

DAYS_OF_MONTH = list(range(1, 32))
_COMPLETENESS = ["fully_empty", "partially_empty", "fully_filled"]
_COUNTERS = ["n_rows", "n_empty", "power_sum", *_COMPLETENESS]


def per_reading_counts(readings: DataFrame) -> DataFrame:
    """Return one row of counters per reading. A reading is empty if its active power is null."""
    n_present = sum(F.col(name).isNotNull().cast("int") for name in MEASURES)
    completeness = (
        n_present == 0,
        n_present.between(1, len(MEASURES) - 1),
        n_present == len(MEASURES),
    )
    return readings.select(
        "meter_id",
        "ts",
        F.lit(1).alias("n_rows"),
        F.col(POWER).isNull().cast("int").alias("n_empty"),
        F.col(POWER).alias("power_sum"),
        *(
            condition.cast("int").alias(name)
            for name, condition in zip(_COMPLETENESS, completeness)
        ),
    )


def hourly_reading_counts(readings: DataFrame) -> DataFrame:
    """Pre-aggregate the counters by meter, hour and seconds offset, adding ``last_ts`` and ``n_timestamps``.

    A meter with a constant seconds offset yields one row per hour. Each group's minutes fit in one bitmask,
    which gives an exact distinct timestamp count without shuffling individual timestamps.
    """
    seconds = F.extract(F.lit("SECOND"), "ts").alias("seconds")
    counts = group_by_meter_hour(per_reading_counts(readings), seconds).agg(
        F.min("ts").alias("ts"),
        F.max("ts").alias("last_ts"),
        F.bit_count(F.bit_or(minute_bit(F.minute("ts")))).alias("n_timestamps"),
        *_sums(*_COUNTERS),
    )
    return counts.drop("hour_ts", "seconds")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def reading_profile(counts: DataFrame) -> DataFrame:
    """Profile each meter's time range, duplicates, minute grid coverage and nulls from ``hourly_reading_counts``.

    ``grid_diff`` is rows minus expected minutes, so duplicates can mask gaps; use ``minute_grid_gaps`` to find them.
    """
    n_rows = F.sum("n_rows")
    n_timestamps = F.sum("n_timestamps")
    n_minutes_grid = minutes_between(F.min("ts"), F.max("last_ts")) + 1
    return counts.groupBy("meter_id").agg(
        n_rows.alias("n_rows"),
        F.min("ts").alias("min_time"),
        F.max("last_ts").alias("max_time"),
        n_timestamps.alias("n_distinct_timestamps"),
        (n_rows - n_timestamps).alias("duplicate_diff"),
        n_minutes_grid.alias("n_minutes_grid"),
        (n_rows - n_minutes_grid).alias("grid_diff"),
        *_sums(*_COMPLETENESS),
        F.sum("n_empty").alias("n_null_target"),
    )


def daily_empty_rate(counts: DataFrame) -> DataFrame:
    """Compute the empty row rate per meter and day, numbered chronologically. Missing rows are not counted."""
    return _empty_rate_by_period(counts, "reading_date", date_of("ts"))


def monthly_empty_rate(counts: DataFrame) -> DataFrame:
    """Compute the empty row rate per meter and month, numbered chronologically. Missing rows are not counted."""
    return _empty_rate_by_period(counts, "month_start", month_start("ts"))


def _empty_rate_agg() -> Column:
    return (F.sum("n_empty") / F.sum("n_rows")).alias("empty_rate")


def _empty_rate_by_period(
    counts: DataFrame, period_name: str, period: Column
) -> DataFrame:
    return (
        counts.groupBy("meter_id", period.alias(period_name))
        .agg(*_sums("n_rows", "n_empty"), _empty_rate_agg())
        .withColumn(
            "period_no",
            F.row_number().over(Window.partitionBy("meter_id").orderBy(period_name)),
        )
        .select("meter_id", period_name, "period_no", "n_rows", "n_empty", "empty_rate")
    )


def empty_rate_matrix(counts: DataFrame) -> DataFrame:
    """Pivot the fleet-wide empty row rate to one row per month and one column per day, for a heat map."""
    return (
        counts.groupBy(date_of("ts").alias("date"))
        .agg(_empty_rate_agg())
        .withColumn("day", F.dayofmonth("date"))
        .groupBy(month_start("date").alias("month_start"))
        .pivot("day", DAYS_OF_MONTH)
        .agg(F.first("empty_rate"))
        .toDF("month_start", *(f"day_{day:02d}" for day in DAYS_OF_MONTH))
    )


def hour_of_day_profile(counts: DataFrame) -> DataFrame:
    """Compute each meter's mean active power by hour of day, weighting all readings equally."""
    n_readings = F.sum(F.col("n_rows") - F.col("n_empty"))
    return counts.groupBy("meter_id", F.hour("ts").alias("hour_of_day")).agg(
        n_readings.alias("n_readings"),
        F.try_divide(F.sum("power_sum"), n_readings).alias("avg_power"),
    )


def approx_distinct_readings(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Compute each month's exact row count and approximate distinct counts of meters, readings and meter-hours.

    Only small HyperLogLog sketches are shuffled, per task and month. The default size has a standard error of 0.8%.
    """

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), sketch_bits)
        )

    return (
        readings.withColumn("hour_ts", hour_start("ts"))
        .groupBy(month_start("ts").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            approx_distinct("meter_id").alias("est_meters"),
            approx_distinct("meter_id", "ts").alias("est_readings"),
            approx_distinct("meter_id", "hour_ts").alias("est_meter_hours"),
        )
    )

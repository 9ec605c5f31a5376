"""Deduplication and upserts for duplicate, late-arriving and corrected readings.

The latest record is selected by aggregation rather than a window, so any number of duplicates of a reading
are combined map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.clock import date_of, hour_start
from kilocast.functions.minute_masks import minute_bit
from kilocast.schemas import (
    HOUR_KEY,
    MEASURES,
    POWER,
    READING_KEY,
    READING_UPDATES_SCHEMA,
    RECEIVED_READINGS_SCHEMA,
)
from kilocast.sources.scratch import materialize

# Among updates to the same reading, the one that sorts highest by these columns takes precedence.
UPDATE_PRECEDENCE = ["received_at", "update_id"]
# Aggregating structs sorts rows by the grouping keys. Leading with the timestamp avoids ties on a skewed meter.
_TIME_FIRST_KEY = ["ts", "meter_id"]


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last received row per meter and timestamp, with the original row count in ``n_copies``.

    Ties on ``received_at`` are broken by the greatest measures, so the result doesn't depend on input order.
    """
    return (
        readings.groupBy(*_TIME_FIRST_KEY)
        .agg(
            F.max(F.struct("received_at", *MEASURES)).alias("kept"),
            F.count("*").alias("n_copies"),
        )
        .select(*READING_KEY, "kept.*", "n_copies")
        .select(*RECEIVED_READINGS_SCHEMA.names, "n_copies")
    )


def _meter_hour_key() -> dict[str, Column]:
    """Return a reading's meter-hour key columns. Unlike ``hour_start``, these keep rows with a null timestamp."""
    return {"_meter": F.col("meter_id"), "_day": date_of("ts"), "_hour": F.hour("ts")}


def find_duplicate_candidate_hours(readings: DataFrame) -> DataFrame:
    """Find the meter-hours with multiple rows in the same minute. Only these can contain duplicate timestamps."""
    n_minutes = F.coalesce(F.bit_count(F.bit_or(minute_bit(F.minute("ts")))), F.lit(1))
    by_hour = readings.withColumns(_meter_hour_key()).groupBy(*_meter_hour_key())
    return (
        by_hour.agg((F.count("*") > n_minutes).alias("is_crowded"))
        .filter("is_crowded")
        .drop("is_crowded")
    )


def split_by_hours(
    readings: DataFrame, candidate_hours: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the readings into those within ``candidate_hours`` and the rest, using a null-safe join.

    ``candidate_hours`` is the output of ``find_duplicate_candidate_hours``.
    """
    join_cond = [key.eqNullSafe(F.col(name)) for name, key in _meter_hour_key().items()]
    return readings.join(candidate_hours, join_cond, "left_semi"), readings.join(
        candidate_hours, join_cond, "left_anti"
    )


def find_duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Find the timestamps that a meter reported more than once; ``n_variants`` above 1 means conflicting values.

    The readings are scanned twice: to find the candidate hours, and then to compare only the rows in those hours.
    """
    candidates, _ = split_by_hours(
        readings, materialize(find_duplicate_candidate_hours(readings))
    )
    variants = candidates.groupBy(*READING_KEY, *MEASURES).agg(
        F.count("*").alias("n_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        variants.groupBy(*READING_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.min(POWER).alias("min_kw"),
            F.max(POWER).alias("max_kw"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .filter(F.col("n_rows") > 1)
    )


def _has_reading_key() -> Column:
    return F.col("meter_id").isNotNull() & F.col("ts").isNotNull()


def find_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with a null meter or timestamp."""
    return updates.filter(~_has_reading_key()).distinct()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the last received update per meter and timestamp, breaking ties by the highest ``update_id``."""
    return (
        updates.filter(_has_reading_key())
        .groupBy(*_TIME_FIRST_KEY)
        .agg(F.max(F.struct(*UPDATE_PRECEDENCE, *MEASURES)).alias("winner"))
        .select(*READING_KEY, "winner.*")
        .select(*READING_UPDATES_SCHEMA.names)
    )


def filter_unapplied_updates(latest_updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the updates that are newer than the last update applied to their reading in ``stored``, if any."""
    applied = stored.filter(F.col("update_id").isNotNull()).select(
        *READING_KEY, F.struct(*UPDATE_PRECEDENCE).alias("applied")
    )
    return (
        latest_updates.join(applied, READING_KEY, "left")
        .filter(
            F.col("applied").isNull()
            | (F.struct(*UPDATE_PRECEDENCE) > F.col("applied"))
        )
        .drop("applied")
    )


def upsert_readings(readings: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the updates into the readings, replacing all existing rows with the same meter and timestamp."""
    unchanged = readings.join(latest_updates, READING_KEY, "left_anti")
    return unchanged.unionByName(latest_updates, allowMissingColumns=True)


def get_affected_hours(incoming: DataFrame) -> DataFrame:
    """Return the distinct meter-hours of the incoming updates or readings."""
    return (
        incoming.filter(_has_reading_key())
        .select("meter_id", hour_start("ts").alias("hour_ts"))
        .distinct()
    )


def filter_readings_by_hours(readings: DataFrame, meter_hours: DataFrame) -> DataFrame:
    """Keep the readings that fall within the given meter-hours."""
    with_hour = readings.withColumn("hour_ts", hour_start("ts"))
    return with_hour.join(meter_hours, HOUR_KEY, "left_semi").select(*readings.columns)

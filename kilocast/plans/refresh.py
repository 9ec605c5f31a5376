"""Incremental refresh of the warehouse tables for late-arriving and corrected readings.

Each step reads only the partitions near a change and writes only the affected rows. All steps are idempotent,
so an interrupted refresh can be completed by rerunning it.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.clock import DAYS_PER_WEEK, week_start
from kilocast.operators import repair
from kilocast.operators.features import affected_features
from kilocast.operators.rollup import hourly_rollup
from kilocast.schemas import HISTORY_ROWS, HOUR_KEY
from kilocast.session import run_concurrently
from kilocast.sources.scratch import materialized, scratch_tables
from kilocast.sources.warehouse import Warehouse

# For most meters, this many weeks cover the 168-row feature lookback window.
_NEIGHBOR_WEEKS = 2


def apply_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert updates into the readings table, then recompute the affected hourly and feature rows."""
    upsert_readings(warehouse, updates)
    refresh_features(warehouse, refresh_hourly(warehouse, updates))


def upsert_readings(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert the latest update for each reading, unless a newer one has already been applied.

    Updates with a null meter ID or timestamp are written to the quarantine table.
    """

    def upsert_valid() -> None:
        existing = warehouse.readings.read_touched(repair.get_affected_hours(updates))
        warehouse.readings.upsert(
            repair.filter_unapplied_updates(
                repair.get_latest_updates(updates), existing
            )
        )

    def quarantine_invalid() -> None:
        warehouse.quarantined_updates.upsert(repair.find_invalid_updates(updates))

    run_concurrently(warehouse.spark, [upsert_valid, quarantine_invalid])


def refresh_hourly(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Re-aggregate the hours affected by ``updates`` from all their stored readings, and return those rows."""
    with materialized(
        warehouse.spark, repair.get_affected_hours(updates)
    ) as affected_hours:
        hourly = hourly_rollup(
            warehouse.readings.read_touched(affected_hours, exact=False)
        )
        return warehouse.hourly.upsert(
            hourly.join(affected_hours, HOUR_KEY, "left_semi")
        )


def refresh_features(warehouse: Warehouse, changed_hours: DataFrame) -> DataFrame:
    """Upsert and return the feature rows affected by changes to the hourly table."""
    with features_reached_by(warehouse, changed_hours) as features:
        return warehouse.features.upsert(features)


@contextmanager
def features_reached_by(
    warehouse: Warehouse, changed_hours: DataFrame
) -> Iterator[DataFrame]:
    """Yield the feature rows that hourly table changes may affect; valid only inside the ``with`` block.

    Each meter's hours are read from two weeks before to two weeks after its own changes. If that range has
    fewer than 168 rows on one side, all of the meter's remaining weeks on that side are read as well.
    """
    hourly = warehouse.hourly
    week = F.col("week")
    changed_week = F.col("changed")

    def has_too_few_rows(condition: Column) -> Column:
        return (
            F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
            < HISTORY_ROWS
        )

    with scratch_tables(warehouse.spark) as store:
        changes = changed_hours.select(
            "meter_id", week_start("hour_ts").alias("changed")
        ).distinct()
        week_range = (
            F.date_add(changed_week, DAYS_PER_WEEK * i)
            for i in range(-_NEIGHBOR_WEEKS, _NEIGHBOR_WEEKS + 1)
        )
        neighbors = store(changes.withColumn("week", F.explode(F.array(*week_range))))
        neighbor_weeks = neighbors.select("meter_id", "week")
        by_week = hourly.read_touched(neighbor_weeks, week_start).groupBy(
            "meter_id", week_start("hour_ts").alias("week")
        )
        extra_weeks = (
            neighbors.join(by_week.count(), neighbor_weeks.columns, "left")
            .groupBy("meter_id", "changed")
            .agg(
                has_too_few_rows(week < changed_week).alias("needs_earlier"),
                has_too_few_rows(week > changed_week).alias("needs_later"),
            )
            .withColumn(
                "week", F.explode(F.lit(hourly.partitions()).cast("array<date>"))
            )
            .filter(
                "needs_earlier AND week < changed OR needs_later AND week > changed"
            )
        )
        weeks_to_read = store(
            neighbor_weeks.union(extra_weeks.select("meter_id", "week")).distinct()
        )
        yield affected_features(
            hourly.read_touched(weeks_to_read, week_start), changed_hours
        )

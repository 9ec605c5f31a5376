"""Streaming hourly aggregations: one that updates hours on late data, and one that is append-only."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.clock import hour_start, hours
from kilocast.operators.rollup import group_by_meter_hour
from kilocast.plans.refresh import refresh_hourly
from kilocast.schemas import (
    BIGINT,
    DOUBLE,
    HOUR_KEY,
    METER_HOURS_SCHEMA,
    POWER,
    RECEIVED_READINGS_SCHEMA,
    TARGET,
    TIMESTAMP_NTZ,
    build_schema,
)
from kilocast.session import run_concurrently
from kilocast.sources.scratch import materialized
from kilocast.sources.warehouse import Warehouse
from kilocast.streaming.job import StreamJob

ALLOWED_LATENESS_HOURS = 24
_END_OF_INPUT = "end_of_input"

CLOSED_HOURS_SCHEMA = build_schema(
    METER_HOURS_SCHEMA, y_kw_mean=DOUBLE, n_minute_rows=BIGINT, n_nonempty_rows=BIGINT
)
OPEN_HOURS_SCHEMA = build_schema(
    METER_HOURS_SCHEMA, power_sum=DOUBLE, n_minute_rows=BIGINT, n_nonempty_rows=BIGINT
)
POWER_SUMS_SCHEMA = build_schema(METER_HOURS_SCHEMA, power_sum=DOUBLE, n_values=BIGINT)
BATCH_WATERMARKS_SCHEMA = build_schema(before=TIMESTAMP_NTZ, after=TIMESTAMP_NTZ)


def build_hourly_rollup_job(warehouse: Warehouse, readings_df: DataFrame) -> StreamJob:
    """Build a job that appends streamed readings and keeps the hourly rollup in sync with all stored readings."""
    return StreamJob(
        "hourly_rollup", warehouse, readings_df, partial(store_readings, warehouse)
    )


def store_readings(warehouse: Warehouse, batch: DataFrame, label: str) -> DataFrame:
    """Append a batch to the readings table, once per ``label``, then recompute and return the affected hours."""
    if warehouse.hourly.partitions() and not warehouse.readings.partitions():
        raise RuntimeError(
            "the hourly table comes from readings that the warehouse lacks; store those first"
        )
    return refresh_hourly(warehouse, warehouse.readings.append(batch, label))


class RunningTargets:
    """Computes a stream's hourly targets from partial sums of active power appended by each micro-batch."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._sums = warehouse.meter_table(name, POWER_SUMS_SCHEMA)

    def add(self, readings_df: DataFrame, label: str) -> DataFrame:
        """Append a batch's partial sums, once per ``label``, and return the affected meter-hour keys."""
        sums_df = group_by_meter_hour(readings_df).agg(
            F.sum(POWER).alias("power_sum"), F.count(POWER).alias("n_values")
        )
        return self._sums.append(sums_df, label).select(*HOUR_KEY)

    def read_touched(
        self, affected_df: DataFrame, period: Callable[[str], Column] = hour_start
    ) -> DataFrame:
        """Return the current targets for the given meters and periods; see ``Table.read_touched``."""
        by_hour = self._sums.read_touched(affected_df, period).groupBy(*HOUR_KEY)
        return by_hour.agg(
            F.try_divide(F.sum("power_sum"), F.sum("n_values")).alias(TARGET)
        )


class ClosedHours:
    """Publishes each hourly target exactly once, after a grace period for late readings.

    A reading is on time if its ``received_at`` is at most ``wait_hours`` after the end of its hour. The
    stream must be in arrival order, and its maximum ``received_at`` is the watermark that closes hours. An
    event-time watermark on ``ts`` would let one meter with a fast clock close hours early for all meters.
    An out-of-order row whose hour is already closed is also treated as late. Only open hours are kept
    as state between batches.
    """

    def __init__(self, warehouse: Warehouse, wait_hours: int = ALLOWED_LATENESS_HOURS):
        self.warehouse = warehouse
        self.wait_hours = wait_hours
        self.published = warehouse.meter_table("closed_hours", CLOSED_HOURS_SCHEMA)
        self.late_readings = warehouse.meter_table(
            "late_readings", RECEIVED_READINGS_SCHEMA, "received_at"
        )
        self._open = warehouse.table("open_hours", OPEN_HOURS_SCHEMA)
        self._clocks = warehouse.table("batch_clocks", BATCH_WATERMARKS_SCHEMA)

    def job(self, readings_df: DataFrame) -> StreamJob:
        """Build the job that appends closed hours to ``published`` and late rows to ``late_readings``."""
        return StreamJob("closed_hours", self.warehouse, readings_df, self._store)

    def close_remaining(self) -> None:
        """Publish all remaining open hours. Call this only after the stream has permanently ended."""
        self.published.append(_with_target(self._open.read()), _END_OF_INPUT)

    def _store(self, batch: DataFrame, label: str) -> None:
        if self._open.has_commit(label):
            return
        if self.published.has_commit(_END_OF_INPUT):
            raise RuntimeError(
                "all hours were closed at the end of the input; no more readings can be taken"
            )
        last_watermark = self._clocks.read().agg(F.max("after")).scalar()
        watermarks_df = batch.agg(F.max("received_at").alias("newest")).withColumn(
            "before", last_watermark
        )
        watermarks_df = self._clocks.replace(
            watermarks_df.withColumn("after", F.greatest("before", "newest")), label
        )
        watermark_before, watermark_after = (
            watermarks_df.select(name).scalar()
            for name in BATCH_WATERMARKS_SCHEMA.names
        )

        deadline = F.col("hour_ts") + hours(1 + self.wait_hours)
        readings_df = batch.withColumn("hour_ts", hour_start("ts"))
        is_on_time = F.greatest("received_at", watermark_before) <= deadline
        totals_df = _accumulate_readings(
            self._open.read(), readings_df.filter(is_on_time)
        )
        spark = self.warehouse.spark
        with materialized(
            spark, totals_df.withColumn("is_closed", deadline < watermark_after)
        ) as state_df:
            run_concurrently(
                spark,
                [
                    lambda: self.late_readings.append(
                        readings_df.filter(~is_on_time), label
                    ),
                    lambda: self.published.append(
                        _with_target(state_df.filter("is_closed")), label
                    ),
                ],
            )
            # Commit the state last, so a batch retried before this write starts from the same open hours.
            self._open.replace(state_df.filter("NOT is_closed"), label)


def _accumulate_readings(totals_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    increments_df = readings_df.select(
        *HOUR_KEY,
        F.col(POWER).alias("power_sum"),
        F.lit(1).alias("n_minute_rows"),
        F.col(POWER).isNotNull().cast("int").alias("n_nonempty_rows"),
    )
    sum_aggs = (
        F.sum(name).alias(name)
        for name in OPEN_HOURS_SCHEMA.names
        if name not in HOUR_KEY
    )
    return totals_df.unionByName(increments_df).groupBy(*HOUR_KEY).agg(*sum_aggs)


def _with_target(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(TARGET, F.try_divide("power_sum", "n_nonempty_rows"))

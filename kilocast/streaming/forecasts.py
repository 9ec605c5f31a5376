"""Streaming jobs that incrementally update forecasts and their history features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kilocast.functions.windows import meter_window
from kilocast.models.forecaster import Forecaster
from kilocast.operators.features import next_hour_history_aggs, with_recency_rank
from kilocast.plans.refresh import features_reached_by
from kilocast.schemas import (
    DOUBLE,
    HISTORY_FEATURES,
    HISTORY_ROWS,
    HOUR_KEY,
    METER_HOURS_SCHEMA,
    TARGET,
    TIMESTAMP_NTZ,
    build_schema,
)
from kilocast.sources.scratch import materialized
from kilocast.sources.warehouse import Warehouse
from kilocast.streaming.hours import RunningTargets, store_readings
from kilocast.streaming.job import StreamJob

TARGET_HISTORY_SCHEMA = build_schema(
    METER_HOURS_SCHEMA,
    **dict.fromkeys(HISTORY_FEATURES, DOUBLE),
    ffill_pred=DOUBLE,
    kept_hours=ArrayType(build_schema(hour_ts=TIMESTAMP_NTZ, y_kw_mean=DOUBLE)),
)
LIVE_FORECASTS_SCHEMA = build_schema(
    METER_HOURS_SCHEMA, y_kw_mean=DOUBLE, pred_value=DOUBLE
)


class TargetHistory:
    """Maintains one row per meter with the lags, rolling means and naive forecast for its next hour.

    ``kept_hours`` holds the meter's latest 168 hours and its latest non-null target. New readings never delete
    an hour or set a target back to null, so older hours are never needed and a batch reads no other history.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            "target_history", TARGET_HISTORY_SCHEMA, key=["meter_id"], max_commits=8
        )
        self._targets = RunningTargets(warehouse, "target_history_sums")

    def job(self, readings_df: DataFrame) -> StreamJob:
        """Build the job that upserts the affected meters into ``table`` after each micro-batch."""
        return StreamJob("target_history", self.warehouse, readings_df, self._store)

    def _store(self, batch: DataFrame, label: str) -> None:
        targets_df = self._targets.read_touched(self._targets.add(batch, label))
        with materialized(self.warehouse.spark, targets_df) as updates_df:
            existing_df = self.table.read_matching(
                updates_df.select("meter_id").distinct()
            )
            history_df = existing_df.select("meter_id", F.inline("kept_hours"))
            self.table.upsert(
                _build_history_rows(
                    history_df.join(updates_df, HOUR_KEY, "left_anti").unionByName(
                        updates_df
                    )
                )
            )


def _build_history_rows(targets_df: DataFrame) -> DataFrame:
    recency_rank = F.col("age")
    non_null_rank = F.when(F.col(TARGET).isNotNull(), recency_rank)
    return (
        with_recency_rank(targets_df)
        .withColumn(
            "is_last_known", recency_rank == F.min(non_null_rank).over(meter_window())
        )
        .filter((recency_rank <= HISTORY_ROWS) | F.col("is_last_known"))
        .groupBy("meter_id")
        .agg(
            *next_hour_history_aggs(),
            F.min_by(TARGET, non_null_rank).alias("ffill_pred"),
            F.collect_list(F.struct("hour_ts", TARGET)).alias("kept_hours"),
        )
    )


class ModelScoring:
    """Scores every observed hour with a saved model, and rescores hours whose history arrives late.

    The job also maintains the warehouse's readings and hourly tables, so it replaces ``build_hourly_rollup_job``.
    """

    def __init__(self, warehouse: Warehouse, model_path: str):
        self.warehouse = warehouse
        self.model = Forecaster.load(warehouse.spark, model_path)
        self.table = warehouse.meter_table(
            "live_forecasts", LIVE_FORECASTS_SCHEMA, key=HOUR_KEY
        )

    def job(self, readings_df: DataFrame) -> StreamJob:
        """Build the job that upserts new and revised forecasts into ``table``."""
        return StreamJob("model_scoring", self.warehouse, readings_df, self._store)

    def _store(self, batch: DataFrame, label: str) -> None:
        with features_reached_by(
            self.warehouse, store_readings(self.warehouse, batch, label)
        ) as features_df:
            self.table.upsert(self.model.forecast(features_df))

"""Streaming queries. Each runs a job over a replay of the input tables and returns the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from kilocast.models.settings import ABSOLUTE, DEFAULT_ROUNDS
from kilocast.operators.alerts import ALERT_MODEL
from kilocast.operators.ingest import drop_invalid_timestamps, parse_readings
from kilocast.operators.splits import label_subsets
from kilocast.plans import refresh
from kilocast.queries import tables
from kilocast.queries.forecasting import model_query, untuned_fit
from kilocast.queries.loading import create_hourly_warehouse
from kilocast.schemas import (
    DOUBLE,
    HOUR_KEY,
    POWER,
    READING_KEY,
    READING_UPDATES_SCHEMA,
    READINGS_SCHEMA,
    build_schema,
)
from kilocast.sources.scratch import materialize
from kilocast.sources.warehouse import Warehouse
from kilocast.streaming import readings
from kilocast.streaming.forecasts import (
    LIVE_FORECASTS_SCHEMA,
    ModelScoring,
    TargetHistory,
)
from kilocast.streaming.hours import ClosedHours, build_hourly_rollup_job
from kilocast.streaming.monitoring import DailyErrorTracker, IncidentTracker
from kilocast.streaming.replay import Replay, run_replay


def _create_readings_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.of_table(tables.readings(spark, data_dir), order_by="received_at")


def _create_power_replay(spark: SparkSession, data_dir: str) -> Replay:
    power_df = tables.readings(spark, data_dir).select(
        *READING_KEY, POWER, "received_at"
    )
    return Replay.of_table(power_df, order_by="received_at")


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each logger file exactly once as it arrives in the landing directory."""
    warehouse = Warehouse.temporary(spark)
    replay = Replay.of_meter_files(tables.file_lines(spark, data_dir))
    run_replay(readings.build_file_ingest_job(warehouse, replay.stream), replay)
    return warehouse.readings.read().select("file_id", *READINGS_SCHEMA.names)


def stream_drop_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent readings, keeping rows that have the same key but conflicting values."""
    warehouse = Warehouse.temporary(spark)
    replay = _create_readings_replay(spark, data_dir)
    run_replay(readings.build_deduplication_job(warehouse, replay.stream), replay)
    return warehouse.readings.read().select(*READINGS_SCHEMA.names)


def stream_reading_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order updates into the readings table and return the upserted rows."""
    warehouse = Warehouse.temporary(spark)
    warehouse.readings.replace(tables.readings(spark, data_dir))
    replay = Replay.of_table(tables.updates(spark, data_dir), order_by="update_id")
    run_replay(readings.build_upsert_job(warehouse, replay.stream), replay)
    return (
        warehouse.readings.read()
        .filter("update_id IS NOT NULL")
        .select(*READING_UPDATES_SCHEMA.names)
    )


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly table, recomputing hours that receive late readings."""
    warehouse = Warehouse.temporary(spark)
    replay = _create_readings_replay(spark, data_dir)
    run_replay(build_hourly_rollup_job(warehouse, replay.stream), replay)
    return warehouse.hourly.read()


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history, upsert corrections, then stream new logger files into the same readings and hourly tables."""
    warehouse = create_hourly_warehouse(spark, data_dir)
    updates_df = tables.updates(spark, data_dir)
    refresh.upsert_readings(warehouse, updates_df)
    refresh.refresh_hourly(warehouse, updates_df)
    replay = Replay.of_meter_files(tables.file_lines(spark, data_dir))
    run_replay(
        build_hourly_rollup_job(
            warehouse, drop_invalid_timestamps(parse_readings(replay.stream))
        ),
        replay,
    )
    return warehouse.hourly.read()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each hourly target once, after waiting a day for late readings."""
    closed_hours = ClosedHours(Warehouse.temporary(spark))
    replay = Replay.of_table(
        tables.readings(spark, data_dir), order_by="received_at", max_batch_bytes=None
    )
    # Arrival order matters and directory moves are not atomic on object stores, so run the job between deliveries.
    while replay.deliver_next():
        closed_hours.job(replay.stream).catch_up()
    closed_hours.close_remaining()
    return closed_hours.published.read()


def stream_target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each meter's lags, rolling means and naive forecast for the next hour."""
    history = TargetHistory(Warehouse.temporary(spark))
    replay = _create_power_replay(spark, data_dir)
    run_replay(history.job(replay.stream), replay)
    return history.table.read().drop("kept_hours")


@model_query(build_schema(LIVE_FORECASTS_SCHEMA, pred_batch=DOUBLE))
def stream_model_scoring(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Score incoming hours with a saved model. ``pred_batch`` is its batch prediction over the full table."""
    warehouse = Warehouse.temporary(spark)
    features_df = materialize(label_subsets(tables.features(spark, data_dir)))
    model = untuned_fit(features_df, ABSOLUTE, n_rounds)
    model_path = warehouse.model_path(ALERT_MODEL)
    model.save(spark, model_path)

    scoring = ModelScoring(warehouse, model_path)
    replay = _create_readings_replay(spark, data_dir)
    run_replay(scoring.job(replay.stream), replay)
    batch_predictions_df = model.forecast(features_df, "pred_batch").select(
        *HOUR_KEY, "pred_batch"
    )
    return scoring.table.read().join(batch_predictions_df, HOUR_KEY, "left")


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts from incoming readings and maintain an incidents table that late data can update."""
    tracker = IncidentTracker(Warehouse.temporary(spark))
    replay = _create_power_replay(spark, data_dir)
    tracker.calibrate(
        tables.predictions(spark, data_dir), tables.targets(spark, data_dir)
    )
    run_replay(tracker.job(replay.stream), replay)
    return tracker.read().drop("model_name")


def stream_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily error metrics per model version from the forecast and reading streams."""
    tracker = DailyErrorTracker(Warehouse.temporary(spark))
    power_replay = _create_power_replay(spark, data_dir)
    forecast_replay = Replay.of_table(
        tables.predictions(spark, data_dir), order_by="hour_ts"
    )
    run_replay(
        tracker.job(forecast_replay.stream, power_replay.stream),
        forecast_replay,
        power_replay,
    )
    return tracker.table.read()

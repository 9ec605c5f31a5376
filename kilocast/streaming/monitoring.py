"""Streaming jobs for forecast monitoring: alert incidents and daily error metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kilocast.functions.clock import date_of, week_start
from kilocast.operators.alerts import (
    ALERT,
    ALERT_MODEL,
    ALERT_QUANTILE,
    has_status,
    with_alert_status,
    with_thresholds,
)
from kilocast.operators.incidents import alert_incidents, with_run_ids
from kilocast.operators.residuals import join_ground_truth, with_residuals
from kilocast.operators.splits import TEST, is_train
from kilocast.operators.versions import VERSION_KEY, latest_predictions
from kilocast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    HOUR_KEY,
    METER_HOURS_SCHEMA,
    POWER,
    PREDICTIONS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from kilocast.session import run_concurrently
from kilocast.sources.scratch import materialized
from kilocast.sources.warehouse import Warehouse
from kilocast.streaming.hours import RunningTargets
from kilocast.streaming.job import StreamJob

MONITORED_HOURS_SCHEMA = build_schema(
    METER_HOURS_SCHEMA,
    model_name=STRING,
    subset=STRING,
    pred_value=DOUBLE,
    threshold=DOUBLE,
)
LIVE_INCIDENTS_SCHEMA = build_schema(
    model_name=STRING,
    meter_id=BIGINT,
    week=DATE,
    start_hour=TIMESTAMP_NTZ,
    end_hour=TIMESTAMP_NTZ,
    alert_hours=ArrayType(build_schema(hour_ts=TIMESTAMP_NTZ, abs_resid=DOUBLE)),
)
_DAILY_COUNTS_SCHEMA = build_schema(
    model_name=STRING, model_ver=BIGINT, forecast_date=DATE, n=BIGINT, n_nonnull=BIGINT
)
ERROR_SUMS_SCHEMA = build_schema(
    _DAILY_COUNTS_SCHEMA,
    meter_id=BIGINT,
    resid=DOUBLE,
    abs_resid=DOUBLE,
    sq_resid=DOUBLE,
)
DAILY_ERRORS_SCHEMA = build_schema(
    _DAILY_COUNTS_SCHEMA, bias=DOUBLE, mae=DOUBLE, rmse=DOUBLE
)


class IncidentTracker:
    """Raises alerts against fixed forecasts and thresholds, and maintains the incidents table.

    A late reading can create, merge, split or retract incidents. Each incident therefore stores its ``alert_hours``,
    so all incidents of an affected meter-week can be regrouped and replaced together. An incident that crosses
    a week boundary is stored as one row per week, so a batch never needs older history.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._watched = warehouse.meter_table("watched_hours", MONITORED_HOURS_SCHEMA)
        self._targets = RunningTargets(warehouse, "live_incident_sums")
        self.table = warehouse.meter_table(
            "live_incidents", LIVE_INCIDENTS_SCHEMA, "week", key=["meter_id", "week"]
        )

    def calibrate(
        self,
        predictions_df: DataFrame,
        hourly_df: DataFrame,
        model_name: str = ALERT_MODEL,
        quantile: float = ALERT_QUANTILE,
    ) -> None:
        """Set each meter's threshold from its training errors, and monitor all its forecast hours after training.

        This includes hours that have a forecast but no reading yet.
        """
        forecasts_df = latest_predictions(predictions_df, [model_name])
        train_errors_df = join_ground_truth(
            forecasts_df, hourly_df, "train_boundary"
        ).filter(is_train())
        thresholds_df = with_thresholds(train_errors_df, quantile).select(
            "meter_id", "train_boundary", "threshold"
        )
        self._watched.replace(
            forecasts_df.join(thresholds_df.dropna().distinct(), "meter_id")
            .filter(F.col("hour_ts") > F.col("train_boundary"))
            .withColumn("subset", F.lit(TEST))
        )

    def job(self, readings_df: DataFrame) -> StreamJob:
        """Build the job that updates ``table`` after each micro-batch."""
        return StreamJob("live_incidents", self.warehouse, readings_df, self._store)

    def read(self) -> DataFrame:
        """Return the current incidents with their severity, merged across weeks and numbered per meter."""
        return alert_incidents(_explode_alert_hours(self.table.read()))

    def _store(self, batch: DataFrame, label: str) -> None:
        affected_df = self._targets.add(batch, label)
        monitored_df = self._targets.read_touched(affected_df).join(
            self._watched.read_touched(affected_df), HOUR_KEY
        )
        with materialized(
            self.warehouse.spark,
            with_alert_status(with_residuals(monitored_df, "threshold")),
        ) as status_df:
            week = week_start("hour_ts").alias("week")
            weeks_df = status_df.select("meter_id", week).distinct()
            unchanged_df = _explode_alert_hours(
                self.table.read_touched(weeks_df, week_start)
            ).join(status_df, HOUR_KEY, "left_anti")
            alerts_df = unchanged_df.unionByName(
                status_df.filter(has_status(ALERT)).select(*unchanged_df.columns)
            )
            incidents_df = (
                with_run_ids(alerts_df)
                .groupBy("model_name", "meter_id", "incident_id", week)
                .agg(
                    F.min("hour_ts").alias("start_hour"),
                    F.max("hour_ts").alias("end_hour"),
                    F.collect_list(F.struct("hour_ts", "abs_resid")).alias(
                        "alert_hours"
                    ),
                )
            )
            self.table.upsert(incidents_df, withdraw=weeks_df)


def _explode_alert_hours(incidents_df: DataFrame) -> DataFrame:
    return incidents_df.select(
        "model_name", "meter_id", F.lit(ALERT).alias("alert"), F.inline("alert_hours")
    )


class DailyErrorTracker:
    """Tracks daily error metrics per model version, with forecasts and readings arriving in any order.

    Late rows are never dropped, so a stream-stream join would need unbounded state on both sides.
    Instead, each batch appends its forecasts and hourly power sums. The affected meter-days are re-evaluated
    from those tables, and their daily metrics are aggregated from the stored error sums of all meters.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        day_key = [*VERSION_KEY, "forecast_date"]
        self._forecasts = warehouse.meter_table("arrived_forecasts", PREDICTIONS_SCHEMA)
        self._targets = RunningTargets(warehouse, "arrived_power_sums")
        self._sums = warehouse.meter_table(
            "error_sums", ERROR_SUMS_SCHEMA, "forecast_date", key=[*day_key, "meter_id"]
        )
        self.table = warehouse.table(
            "daily_errors",
            DAILY_ERRORS_SCHEMA,
            key=day_key,
            partition=F.year("forecast_date"),
        )

    def job(self, forecasts_df: DataFrame, readings_df: DataFrame) -> StreamJob:
        """Build the job that upserts the affected days into ``table``. Both streams share one checkpoint."""
        combined_df = forecasts_df.unionByName(
            readings_df.select("meter_id", "ts", POWER), allowMissingColumns=True
        )
        return StreamJob("daily_errors", self.warehouse, combined_df, self._store)

    def _store(self, batch: DataFrame, label: str) -> None:
        is_forecast = F.col("model_name").isNotNull()
        forecast_date = date_of("hour_ts").alias("forecast_date")
        new_forecasts_df, reading_hours_df = run_concurrently(
            self.warehouse.spark,
            [
                lambda: self._forecasts.append(batch.filter(is_forecast), label),
                lambda: self._targets.add(
                    batch.filter(~is_forecast).drop("hour_ts"), label
                ),
            ],
        )
        meter_days_df = (
            new_forecasts_df.select(*HOUR_KEY)
            .union(reading_hours_df)
            .select("meter_id", forecast_date)
            .distinct()
        )
        with materialized(self.warehouse.spark, meter_days_df) as affected_df:
            forecasts_df, actuals_df = (
                source.read_touched(affected_df, date_of)
                for source in (self._forecasts, self._targets)
            )
            errors_df = with_residuals(
                forecasts_df.join(actuals_df, HOUR_KEY).withColumn(
                    "subset", F.lit(TEST)
                ),
                "model_ver",
            )
            sum_aggs = (
                F.sum(name).alias(name) for name in ("resid", "abs_resid", "sq_resid")
            )
            count_aggs = F.count("*").alias("n"), F.count("resid").alias("n_nonnull")
            upserted_df = self._sums.upsert(
                errors_df.groupBy(*VERSION_KEY, "meter_id", forecast_date).agg(
                    *count_aggs, *sum_aggs
                )
            )
        partitions = upserted_df.agg(
            F.collect_set(self._sums.partition.cast("string"))
        ).first()[0]
        keys_df = upserted_df.select(*self.table.key).distinct()
        self.table.upsert(
            _aggregate_daily_errors(self._sums.read(partitions)).join(
                keys_df, keys_df.columns, "left_semi"
            )
        )


def _aggregate_daily_errors(sums_df: DataFrame) -> DataFrame:
    bias, mae, mse = (
        F.try_divide(F.sum(name), F.sum("n_nonnull"))
        for name in ("resid", "abs_resid", "sq_resid")
    )
    return sums_df.groupBy(*VERSION_KEY, "forecast_date").agg(
        F.sum("n").alias("n"),
        F.sum("n_nonnull").alias("n_nonnull"),
        bias.alias("bias"),
        mae.alias("mae"),
        F.sqrt(mse).alias("rmse"),
    )

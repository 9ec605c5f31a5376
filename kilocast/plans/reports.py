"""The profile, error and alert reports. Each publishes its tables to a warehouse and returns them by name."""

from functools import partial

from pyspark.sql import DataFrame

from kilocast.operators import alerts, distribution, incidents, metrics, quality
from kilocast.operators.alerts import ALERT_MODEL, ALERT_QUANTILE
from kilocast.operators.residuals import latest_residuals
from kilocast.session import run_concurrently
from kilocast.sources.scratch import materialized, scratch_tables
from kilocast.sources.warehouse import Warehouse


def build_profile_report(
    warehouse: Warehouse, readings: DataFrame
) -> dict[str, DataFrame]:
    """Publish a data quality profile: time range, duplicates, gaps, null rates and active power distribution.

    The readings are scanned twice, for counts by hour and by power value; all tables derive from those counts.
    """
    summaries = quality.hourly_reading_counts(readings), distribution.power_counts(
        readings
    )
    with scratch_tables(warehouse.spark) as store:
        hourly_counts, power_counts = run_concurrently(
            warehouse.spark, [partial(store, df) for df in summaries]
        )
        return warehouse.publish_reports(
            {
                "reading_profile": quality.reading_profile(hourly_counts),
                "monthly_empty_rate": quality.monthly_empty_rate(hourly_counts),
                "daily_empty_rate": quality.daily_empty_rate(hourly_counts),
                "empty_rate_matrix": quality.empty_rate_matrix(hourly_counts),
                "hour_of_day_profile": quality.hour_of_day_profile(hourly_counts),
                "active_power_summary": distribution.describe(power_counts),
                "active_power_histogram": distribution.histogram(power_counts),
            }
        )


def build_error_report(
    warehouse: Warehouse, predictions: DataFrame, hourly: DataFrame
) -> dict[str, DataFrame]:
    """Publish a model leaderboard and test MAE by hour of day, weekday and month."""
    errors = latest_residuals(predictions, hourly).select(
        "model_name", "hour_ts", "subset", "resid"
    )
    with materialized(warehouse.spark, errors) as residuals:
        return warehouse.publish_reports(
            {
                "model_leaderboard": metrics.model_leaderboard(
                    metrics.error_metrics(residuals)
                ),
                "mae_by_hour_of_day": metrics.mae_by_hour_of_day(residuals),
                "mae_by_weekday": metrics.mae_by_weekday(residuals),
                "mae_by_month": metrics.mae_by_month(residuals),
            }
        )


def build_alert_report(
    warehouse: Warehouse,
    predictions: DataFrame,
    hourly: DataFrame,
    model_name: str = ALERT_MODEL,
    quantile: float = ALERT_QUANTILE,
    tolerance: float = 0.0,
) -> dict[str, DataFrame]:
    """Backtest alerting on historical hours and publish per-meter summaries, incidents and data gaps."""
    residuals = latest_residuals(predictions, hourly, [model_name])
    with materialized(
        warehouse.spark, alerts.classify_alerts(residuals, quantile, tolerance)
    ) as classified:
        alert_incidents = incidents.alert_incidents(classified)
        return warehouse.publish_reports(
            {
                "alert_summary": alerts.alert_summary(classified, quantile),
                "backtest_totals": incidents.backtest_totals(classified),
                "incidents": alert_incidents,
                "incident_durations": incidents.incident_durations(alert_incidents),
                "top_incidents": incidents.top_incidents(
                    incidents.incident_context(classified)
                ),
                "data_gaps": incidents.missing_data_gaps(classified),
            }
        )

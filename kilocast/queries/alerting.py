"""Alert backtest queries over stored forecasts. The alerting model is ``gbt_mae`` unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from kilocast.operators import alerts, incidents
from kilocast.operators.alerts import ALERT_MODEL
from kilocast.operators.residuals import latest_residuals
from kilocast.plans.reports import build_alert_report
from kilocast.queries import tables
from kilocast.schemas import ESTIMATED_ENERGY, HOUR_KEY
from kilocast.sources.scratch import materialize
from kilocast.sources.warehouse import Warehouse


def _load_classified_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.classify_alerts(tables.residuals(spark, data_dir, [ALERT_MODEL]))


def alert_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alert report, and return each meter's threshold and a summary of its test period."""
    inputs = tables.predictions(spark, data_dir), tables.targets(spark, data_dir)
    return build_alert_report(Warehouse.temporary(spark), *inputs)["alert_summary"]


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an alert threshold for each model and meter from its training errors."""
    return alerts.alert_thresholds(tables.residuals(spark, data_dir))


def classify_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test hour as normal (0), alert (1) or missing ground truth (2)."""
    return _load_classified_alerts(spark, data_dir).select(
        *HOUR_KEY, "gt", "pred", "abs_resid", "threshold", "alert"
    )


def alert_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored model's test hours by status: normal, alert or missing ground truth."""
    return alerts.alert_counts(
        alerts.classify_alerts(tables.residuals(spark, data_dir))
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alert hours into incidents, with their duration and severity."""
    return incidents.alert_incidents(_load_classified_alerts(spark, data_dir)).drop(
        "model_name"
    )


def incident_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by duration, to distinguish isolated spikes from sustained anomalies."""
    incidents_df = incidents.alert_incidents(_load_classified_alerts(spark, data_dir))
    return incidents.incident_durations(incidents_df).drop("model_name")


def incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual load, the forecast and the hour-over-hour change at the start of each incident."""
    return incidents.incident_context(_load_classified_alerts(spark, data_dir)).drop(
        "model_name"
    )


def top_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's top ten incidents by peak error, with their context."""
    return incidents.top_incidents(incident_context(spark, data_dir))


def missing_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test intervals in which alerts could not be evaluated because ground truth was missing."""
    return incidents.missing_data_gaps(_load_classified_alerts(spark, data_dir)).drop(
        "model_name"
    )


def alert_quantile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's alert volume at the 0.9, 0.95 and 0.99 quantile thresholds."""
    return alerts.alert_quantile_sweep(tables.residuals(spark, data_dir))


def fleet_alert_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and missing data per hour across the fleet."""
    return alerts.fleet_alert_hours(_load_classified_alerts(spark, data_dir))


def incident_submeter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each incident's energy consumption by sub-meter."""
    inputs = tables.predictions(spark, data_dir), tables.hourly(spark, data_dir)
    residuals = latest_residuals(*inputs, [ALERT_MODEL], *ESTIMATED_ENERGY)
    return incidents.incident_submeter_breakdown(
        alerts.classify_alerts(residuals)
    ).drop("model_name")


def approx_fleet_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's alert rate using a single approximate fleet-wide threshold."""
    residuals = tables.residuals(spark, data_dir, [ALERT_MODEL])
    errors = materialize(
        residuals.select("model_name", "meter_id", "subset", "gt", "abs_resid")
    )
    classified = alerts.classify_at_threshold(
        errors, alerts.estimate_fleet_threshold(errors)
    )
    return alerts.alert_rates(classified).drop("model_name")

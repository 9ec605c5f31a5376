"""Error evaluation queries for stored and naive baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession

from kilocast.operators import comparison, metrics
from kilocast.operators.baselines import PREVIOUS_HOUR, baseline_forecasts
from kilocast.operators.residuals import with_residuals
from kilocast.operators.versions import latest_predictions
from kilocast.plans.reports import build_error_report
from kilocast.queries import tables
from kilocast.sources.scratch import materialize
from kilocast.sources.warehouse import Warehouse

# Gradient-boosted models, simplest first. This order is also used to break ties.
BOOSTED_MODELS = ("baseline_gbt", "baseline_gbt_mae", "gbt", "gbt_mae")
ABSOLUTE_ERROR_MODELS = ("baseline_gbt_mae", "gbt_mae")


def _compute_pooled_metrics(residuals: DataFrame) -> DataFrame:
    return metrics.error_metrics(
        materialize(residuals.select("model_name", "subset", "resid"))
    )


def latest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest forecasts joined to the hourly actuals, with train/test labels and residuals."""
    return tables.residuals(spark, data_dir)


def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the error report, and return the stored models ranked by test error."""
    inputs = tables.predictions(spark, data_dir), tables.targets(spark, data_dir)
    return build_error_report(Warehouse.temporary(spark), *inputs)["model_leaderboard"]


def model_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide error metrics for each stored model, with one row for train and one for test."""
    return _compute_pooled_metrics(tables.residuals(spark, data_dir))


def meter_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test error metrics for each meter and model."""
    return metrics.meter_error_metrics(tables.residuals(spark, data_dir))


def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test error metrics for the two naive baselines, using only the readings."""
    return _compute_pooled_metrics(
        with_residuals(baseline_forecasts(tables.targets(spark, data_dir)))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's median and tail error in a single pass, for very large fleets."""
    return metrics.approx_error_quantiles(tables.residuals(spark, data_dir))


def mae_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test MAE by hour of day."""
    return metrics.mae_by_hour_of_day(tables.residuals(spark, data_dir))


def mae_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test MAE by day of week."""
    return metrics.mae_by_weekday(tables.residuals(spark, data_dir))


def mae_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test MAE by month, to reveal seasonal drift."""
    return metrics.mae_by_month(tables.residuals(spark, data_dir))


def mae_slice_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test MAE of the naive, untuned and tuned models by hour, weekday and month."""
    naive_residuals = with_residuals(
        baseline_forecasts(tables.targets(spark, data_dir), [PREVIOUS_HOUR])
    )
    model_residuals = tables.residuals(spark, data_dir, ABSOLUTE_ERROR_MODELS)
    return metrics.mae_slice_matrix(
        naive_residuals.unionByName(model_residuals),
        [PREVIOUS_HOUR, *ABSOLUTE_ERROR_MODELS],
    )


def skill_against_lag1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model to the lag-1 (previous-hour) baseline on the same test hours."""
    predictions = latest_predictions(tables.predictions(spark, data_dir))
    return comparison.compare_to_lag1_baseline(
        predictions, tables.targets(spark, data_dir)
    )


def best_model_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model with the lowest test error for each meter, and the runner-up."""
    return comparison.best_model_per_meter(
        tables.residuals(spark, data_dir, BOOSTED_MODELS), BOOSTED_MODELS
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of each model version to that of the previous version."""
    return comparison.compare_versions(
        tables.predictions(spark, data_dir), tables.targets(spark, data_dir)
    )


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the error report excludes: hours with no forecast, and forecasts with no matching hour."""
    predictions = latest_predictions(tables.predictions(spark, data_dir))
    return comparison.prediction_coverage(predictions, tables.targets(spark, data_dir))

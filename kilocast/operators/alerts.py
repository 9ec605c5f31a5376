"""Alert backtesting: find the test hours whose error exceeds a threshold calibrated on training errors.

Thresholds are per meter and model. They are computed with a window function instead of a join, so
calibration, classification and incident grouping share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.windows import (
    unbounded_frame,
    previous_hour_value,
    ordered_meter_window,
)
from kilocast.operators.distribution import QUANTILE_ACCURACY
from kilocast.operators.splits import is_test, is_train

ALERT_MODEL = "gbt_mae"
ALERT_QUANTILE = 0.95
SWEEP_QUANTILES = (0.9, 0.95, 0.99)
# Status codes for the ``alert`` column.
NORMAL, ALERT, NO_GROUND_TRUTH = 0, 1, 2
# Decimal places for rates and errors in the summary.
RATE_DECIMALS, ERROR_DECIMALS = 4, 3


def has_status(status: int) -> Column:
    """Return a predicate matching classified rows whose ``alert`` equals ``status``."""
    return F.col("alert") == status


def alert_thresholds(
    residuals: DataFrame, quantile: float = ALERT_QUANTILE
) -> DataFrame:
    """Compute the count and exact quantile of absolute training errors per model and meter."""
    return (
        residuals.filter(is_train() & F.col("gt").isNotNull())
        .groupBy("model_name", "meter_id")
        .agg(
            F.count("*").alias("n_train"),
            F.percentile("abs_resid", quantile).alias("threshold"),
        )
    )


def with_thresholds(
    residuals: DataFrame, quantile: float | list[float] = ALERT_QUANTILE
) -> DataFrame:
    """Add the ``threshold`` defined by ``alert_thresholds`` to every row, as an array if ``quantile`` is a list."""
    threshold = F.percentile(F.when(is_train(), F.col("abs_resid")), quantile)
    return residuals.withColumn(
        "threshold", threshold.over(unbounded_frame(ordered_meter_window("model_name")))
    )


def with_alert_status(residuals: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add the ``alert`` status to residuals that have a ``threshold`` column; it is null for training rows.

    An alert requires the error to exceed the threshold by more than ``tolerance``. A null threshold never alerts.
    """
    status = (
        F.when(F.col("gt").isNull(), NO_GROUND_TRUTH)
        .when(F.col("abs_resid") - F.col("threshold") > tolerance, ALERT)
        .otherwise(NORMAL)
    )
    return residuals.withColumn("alert", F.when(is_test(), status))


def classify_alerts(
    residuals: DataFrame, quantile: float = ALERT_QUANTILE, tolerance: float = 0.0
) -> DataFrame:
    """Return the test rows with their per-meter ``threshold`` and ``alert`` status."""
    return with_alert_status(with_thresholds(residuals, quantile), tolerance).filter(
        is_test()
    )


def estimate_fleet_threshold(
    residuals: DataFrame, quantile: float = ALERT_QUANTILE
) -> float | None:
    """Return the approximate quantile of absolute training errors across all meters, or None if there are none."""
    approx_quantile = F.percentile_approx("abs_resid", quantile, QUANTILE_ACCURACY)
    return residuals.filter(is_train()).agg(approx_quantile).first()[0]


def classify_at_threshold(residuals: DataFrame, threshold: float | None) -> DataFrame:
    """Classify the test rows against a global threshold, which also covers meters without history."""
    test_rows = residuals.filter(is_test())
    return with_alert_status(
        test_rows.withColumn("threshold", F.lit(threshold).cast("double"))
    )


def alert_rates(classified: DataFrame) -> DataFrame:
    """Return the threshold, labelled and unlabelled hours, alert count and unrounded rate per meter and model."""
    n_alerts = F.count_if(has_status(ALERT))
    return classified.groupBy("meter_id", "model_name").agg(
        F.max("threshold").alias("threshold"),
        F.count("gt").alias("n_labelled"),
        F.count_if(has_status(NO_GROUND_TRUTH)).alias("n_missing_gt"),
        n_alerts.alias("n_alerts"),
        F.try_divide(n_alerts, F.count("gt")).alias("alert_rate"),
    )


def alert_counts(classified: DataFrame) -> DataFrame:
    """Count test hours per model and ``alert`` status, including zero counts for statuses that never occur."""
    counts = F.array(
        *(F.count_if(has_status(status)) for status in (NORMAL, ALERT, NO_GROUND_TRUTH))
    )
    return (
        classified.groupBy("model_name")
        .agg(counts.alias("counts"))
        .select("model_name", F.posexplode("counts").alias("alert", "n_hours"))
    )


def alert_summary(classified: DataFrame, quantile: float = ALERT_QUANTILE) -> DataFrame:
    """Summarize the test period in one row per meter and model, rounded half to even for display.

    The missing rate is relative to all test hours; the alert rate is relative to hours with ground truth.
    """
    error = F.col("abs_resid")
    n_test = F.count("*")
    n_labelled = F.count("gt")
    n_alerts = F.count_if(has_status(ALERT))
    error_metrics = {
        "threshold": F.max("threshold"),
        "mean_error_alerts": F.avg(F.when(has_status(ALERT), error)),
        "mean_error_test": F.avg(error),
        "q95_error_test": F.percentile(error, 0.95),
        "max_error_test": F.max(error),
    }
    return classified.groupBy("meter_id", "model_name").agg(
        F.lit(float(quantile)).alias("alert_quantile"),
        n_test.alias("n_test"),
        n_labelled.alias("n_labelled"),
        (n_test - n_labelled).alias("n_missing_gt"),
        F.bround((n_test - n_labelled) / n_test, RATE_DECIMALS).alias(
            "missing_gt_rate"
        ),
        n_alerts.alias("n_alerts"),
        F.bround(F.try_divide(n_alerts, n_labelled), RATE_DECIMALS).alias("alert_rate"),
        *(
            F.bround(aggregate, ERROR_DECIMALS).alias(name)
            for name, aggregate in error_metrics.items()
        ),
    )


def fleet_alert_hours(classified: DataFrame) -> DataFrame:
    """Aggregate one model's alert statuses by hour, to distinguish fleet-wide events from isolated spikes."""
    n_alerts = F.count_if(has_status(ALERT))
    return classified.groupBy("hour_ts").agg(
        F.count("*").alias("n_meters"),
        F.count_if(has_status(NORMAL)).alias("n_normal"),
        n_alerts.alias("n_alerts"),
        F.count_if(has_status(NO_GROUND_TRUTH)).alias("n_missing_gt"),
        F.count_if(has_status(ALERT) & (F.col("resid") > 0)).alias("n_above"),
        F.try_divide(n_alerts, F.count("gt")).alias("alert_rate"),
    )


def alert_quantile_sweep(
    residuals: DataFrame, quantiles: Sequence[float] = SWEEP_QUANTILES
) -> DataFrame:
    """Count the alerts and incidents that each model would raise at each threshold quantile.

    An incident is counted at its first hour, which can be detected from the previous hour's error. All
    quantiles therefore share one sort, and rows are exploded only just before the final aggregation.
    """
    is_alert = F.col("abs_resid") > F.col("level")
    was_alert = F.coalesce(F.col("error_before") > F.col("level"), F.lit(False))
    threshold_by_quantile = F.map_from_arrays(
        F.lit([float(quantile) for quantile in quantiles]), "threshold"
    )
    return (
        with_thresholds(residuals, list(quantiles))
        .filter(is_test() & F.col("gt").isNotNull() & F.col("threshold").isNotNull())
        .withColumn(
            "error_before",
            previous_hour_value("abs_resid", ordered_meter_window("model_name")),
        )
        .select("*", F.explode(threshold_by_quantile).alias("alert_quantile", "level"))
        .groupBy("model_name", "alert_quantile")
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(is_alert).alias("n_alerts"),
            (F.count_if(is_alert) / F.count("*")).alias("alert_rate"),
            F.count_if(is_alert & ~was_alert).alias("n_incidents"),
        )
    )

"""Model and version comparisons. Coverage differs between them, so they are scored on their common hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.windows import unbounded_frame, ordered_meter_window
from kilocast.operators.baselines import PREVIOUS_HOUR, with_naive_forecasts
from kilocast.operators.residuals import join_ground_truth
from kilocast.operators.splits import is_test
from kilocast.operators.versions import VERSION_KEY, successive_versions
from kilocast.schemas import HOUR_KEY, TARGET


def compare_to_lag1_baseline(predictions: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compare each model's test MAE with the previous-hour (lag-1) baseline on the same hours.

    ``mae_ratio`` below 1 means the model beats the baseline; ``n_meters_better`` counts the meters where it does.
    """
    residuals = join_ground_truth(
        predictions, with_naive_forecasts(hourly), PREVIOUS_HOUR
    )
    naive_error = F.abs(F.col("gt") - F.col(PREVIOUS_HOUR))
    model_sum = F.col("model_sum")
    naive_sum = F.col("naive_sum")
    return (
        residuals.filter(is_test() & naive_error.isNotNull())
        .groupBy("model_name", "meter_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("abs_resid").alias("model_sum"),
            F.sum(naive_error).alias("naive_sum"),
        )
        .groupBy("model_name")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_meters"),
            (F.sum(model_sum) / F.sum("n")).alias("model_mae"),
            (F.sum(naive_sum) / F.sum("n")).alias("lag1_mae"),
            F.try_divide(F.sum(model_sum), F.sum(naive_sum)).alias("mae_ratio"),
            F.count_if(model_sum < naive_sum).alias("n_meters_better"),
        )
    )


def best_model_per_meter(residuals: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each meter's top two ``models`` by MAE, using only the test hours that all its candidates forecast.

    A model is a candidate for a meter if it has a scored test hour there. Ties are broken by order in ``models``.
    """
    window = ordered_meter_window()
    same_hour_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    common_hours = (
        residuals.withColumn(
            "priority", F.array_position(F.lit(list(models)), F.col("model_name"))
        )
        .filter(is_test() & F.col("gt").isNotNull() & (F.col("priority") > 0))
        .withColumns(
            {
                "n_models": F.size(
                    F.collect_set("priority").over(unbounded_frame(window))
                ),
                "n_in_hour": F.count("*").over(same_hour_window),
            }
        )
        .filter(F.col("n_in_hour") == F.col("n_models"))
    )
    best = F.get("ranking", 0)
    second = F.get("ranking", 1)
    return (
        common_hours.groupBy("meter_id", "n_models", "model_name", "priority")
        .agg(F.count("*").alias("n_hours"), F.avg("abs_resid").alias("mae"))
        .groupBy("meter_id", "n_models", "n_hours")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("mae", "priority", "model_name"))
            ).alias("ranking")
        )
        .withColumns(
            {
                "best_model": best["model_name"],
                "best_mae": best["mae"],
                "second_model": second["model_name"],
                "second_mae": second["mae"],
            }
        )
        .drop("ranking")
    )


def compare_versions(predictions: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compare each model version with the previous one, per subset, on the labelled hours that both forecast.

    The ground truth join co-locates all versions of a meter-hour, so a window can pair them without
    another shuffle. Non-consecutive version pairs are dropped after aggregation.
    """
    version_window = Window.partitionBy(*HOUR_KEY, "model_name").orderBy("model_ver")
    previous_error = F.abs(F.col("gt") - F.col("previous_pred"))
    version_pair_key = [*VERSION_KEY, "previous_ver"]
    return (
        join_ground_truth(predictions, hourly, "model_ver")
        .filter(F.col("gt").isNotNull())
        .withColumns(
            {
                "previous_ver": F.lag("model_ver").over(version_window),
                "previous_pred": F.lag("pred").over(version_window),
            }
        )
        .groupBy(*version_pair_key, "subset")
        .agg(
            F.count("*").alias("n"),
            F.avg("abs_resid").alias("mae"),
            F.avg(previous_error).alias("previous_mae"),
            F.avg(F.abs(F.col("pred") - F.col("previous_pred"))).alias(
                "mean_abs_change"
            ),
            F.count_if(F.col("abs_resid") < previous_error).alias("n_improved"),
        )
        .join(successive_versions(predictions), version_pair_key)
    )


def prediction_coverage(predictions: DataFrame, hourly: DataFrame) -> DataFrame:
    """Report forecast coverage per model and meter, counting unmatched hourly rows and unmatched forecasts.

    ``predictions`` must contain one version per model. Every meter in ``hourly`` is listed under every model,
    including models that never forecast it.
    """
    keys = ["model_name", "meter_id"]
    is_matched = F.col("is_labelled").isNotNull()
    # Both branches apply the same filter and read the target, so Spark computes the hourly rows only once.
    hourly = hourly.filter(F.col("hour_ts").isNotNull())
    known_hours = hourly.select(
        *HOUR_KEY, F.col(TARGET).isNotNull().alias("is_labelled")
    )
    forecast_counts = predictions.join(known_hours, HOUR_KEY, "left").select(
        *keys,
        is_matched.cast("int").alias("n_matched"),
        (~F.col("is_labelled")).cast("int").alias("n_unlabelled"),
        (~is_matched).cast("int").alias("n_unknown_hour"),
    )
    model_names = (
        predictions.select("model_name")
        .distinct()
        .agg(F.collect_list("model_name"))
        .scalar()
    )
    hour_counts = (
        hourly.groupBy("meter_id")
        .agg((F.count(TARGET) + F.count_if(F.col(TARGET).isNull())).alias("n_known"))
        .withColumn("model_names", model_names)
        .select(F.explode("model_names").alias("model_name"), "meter_id", "n_known")
    )
    count_cols = ("n_matched", "n_unlabelled", "n_unknown_hour", "n_known")
    return (
        forecast_counts.unionByName(hour_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .select(
            *keys,
            "n_matched",
            "n_unlabelled",
            (F.col("n_known") - F.col("n_matched")).alias("n_not_forecast"),
            "n_unknown_hour",
            F.try_divide("n_matched", "n_known").alias("coverage"),
        )
    )

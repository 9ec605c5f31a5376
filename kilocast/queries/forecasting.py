"""Queries that train, tune and evaluate forecasting models on the meter readings.

Each forecasting model is boosted on the full training set until convergence, with ``n_rounds`` as a generous upper
bound. Grid search repeats this for every parameter combination and fold, which is slow because each level of each
tree runs as a Spark job. Tuning queries therefore accept ``grid`` and ``search_rounds``, with defaults that finish in
minutes. Pass ``parameter_grid`` and ``DEFAULT_ROUNDS`` for the full search, which the underlying jobs run by default.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.functions import clock
from kilocast.models import tuning
from kilocast.models.forecaster import Forecaster, NoTrainingRows, TrainingSet
from kilocast.models.per_meter import per_meter_forecasts
from kilocast.models.recursive import (
    DAY_AHEAD_HOURS,
    RECURSIVE_FEATURES,
    recursive_forecast,
)
from kilocast.models.settings import (
    ABSOLUTE,
    DEFAULT_ROUNDS,
    SQUARED,
    Grid,
    parameter_grid,
    short_grid,
    untuned_settings,
)
from kilocast.operators import alerts, features, metrics, splits
from kilocast.operators.residuals import with_residuals
from kilocast.operators.splits import TEST, TRAIN, is_test, is_train
from kilocast.plans.study import ALERT_COUNTS, FITTED_SETTINGS, run_study
from kilocast.plans.train import search_settings, train_forecaster
from kilocast.queries import tables
from kilocast.queries.publishing import warehouse_with_predictions
from kilocast.schemas import (
    BIGINT,
    DOUBLE,
    FEATURE_NAMES,
    HOUR_KEY,
    INT,
    METER_HOURS_SCHEMA,
    STRING,
    TARGET,
    TIMESTAMP_NTZ,
    build_schema,
)
from kilocast.sources.literal import create_local_df
from kilocast.sources.scratch import materialize, materialized, create_scratch_folder
from kilocast.sources.warehouse import Warehouse

# Default max boosting rounds per grid search fit: for the 6-candidate grid, and for all 48 candidates across both losses.
SHORT_SEARCH_ROUNDS, WIDE_SEARCH_ROUNDS = 20, 3

FORECASTS_SCHEMA = build_schema(
    METER_HOURS_SCHEMA, subset=STRING, y_kw_mean=DOUBLE, pred_value=DOUBLE
)
STORED_FORECASTS_SCHEMA = build_schema(
    build_schema(model_name=STRING, model_ver=BIGINT), FORECASTS_SCHEMA
)
HOLDOUT_FORECASTS_SCHEMA = build_schema(FORECASTS_SCHEMA, n_rounds=INT)
FEATURE_IMPORTANCES_SCHEMA = build_schema(
    importance_rank=INT, feature_name=STRING, importance=DOUBLE
)
MODEL_ALERTS_SCHEMA = build_schema(
    FORECASTS_SCHEMA, threshold=DOUBLE, alert=INT, n_rounds=INT
)
DAY_AHEAD_FORECASTS_SCHEMA = build_schema(
    meter_id=BIGINT, horizon=INT, hour_ts=TIMESTAMP_NTZ, pred_value=DOUBLE, gt=DOUBLE
)
NEXT_HOUR_FORECASTS_SCHEMA = build_schema(
    build_schema(METER_HOURS_SCHEMA, pred_value=DOUBLE, pred_before_save=DOUBLE),
    FITTED_SETTINGS,
)
MISSING_INPUT_ERRORS_SCHEMA = build_schema(
    feature_name=STRING,
    subset=STRING,
    **dict.fromkeys(["n_missing", "n_present"], BIGINT),
    **dict.fromkeys(
        ["mean_kw_missing", "mean_pred_missing", "mae_missing", "mae_present"], DOUBLE
    ),
    n_rounds=INT,
)
_ERROR_METRIC_TYPES = {
    name: BIGINT if name in metrics.COUNTS else DOUBLE
    for name in metrics.ERROR_MEASURES
}
MODEL_STUDY_SCHEMA = build_schema(
    build_schema(mae_rank=INT, model_name=STRING, model_ver=BIGINT),
    build_schema(
        **{
            f"{subset}_{name}": dtype
            for subset in (TRAIN, TEST)
            for name, dtype in _ERROR_METRIC_TYPES.items()
        }
    ),
    build_schema(**dict.fromkeys(ALERT_COUNTS, BIGINT)),
    FITTED_SETTINGS,
)

Query = Callable[..., DataFrame]
ParamGridFactory = Callable[[str, int], Grid]


def model_query(schema: StructType) -> Callable[[Query], Query]:
    """Decorate a training query to conform its result to ``schema``, or return an empty DataFrame if there is no training data."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str, **kwargs: object) -> DataFrame:
            try:
                return query(spark, data_dir, **kwargs).to(schema)
            except NoTrainingRows:
                return create_local_df(spark, [], schema)

        return wrapper

    return decorator


def untuned_fit(split: DataFrame, loss: str, n_rounds: int) -> Forecaster:
    """Fit a forecaster with default hyperparameters on the training rows of a materialized split."""
    return TrainingSet(split.filter(is_train())).fit(untuned_settings(loss, n_rounds))


def _load_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.train_test_split(tables.features(spark, data_dir))


def _load_train_folds(spark: SparkSession, data_dir: str, n_folds: int) -> DataFrame:
    return splits.with_eval_fold(
        _load_train_test_split(spark, data_dir).filter(is_train()), n_folds
    )


def _train_and_store(
    spark: SparkSession, data_dir: str, loss: str, n_rounds: int, grid: Grid
) -> DataFrame:
    warehouse = warehouse_with_predictions(spark, data_dir)
    return train_forecaster(
        warehouse, _load_train_test_split(spark, data_dir), loss, n_rounds, grid
    ).forecasts


def _load_fleet_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fleet-wide split, materializing the features first so that computing the cutoff does not rescan the readings."""
    return splits.fleet_time_split(
        materialize(tables.features(spark, data_dir)), store=materialize
    )


def _fit_and_forecast(
    materialized_split_df: DataFrame, loss: str, n_rounds: int
) -> DataFrame:
    model = untuned_fit(materialized_split_df, loss, n_rounds)
    return model.forecast(materialized_split_df).withColumn(
        "n_rounds", F.lit(model.settings.n_rounds)
    )


@model_query(STORED_FORECASTS_SCHEMA)
def train_rmse_forecaster(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rounds: int = DEFAULT_ROUNDS,
    grid: ParamGridFactory = short_grid,
    search_rounds: int = SHORT_SEARCH_ROUNDS,
) -> DataFrame:
    """Train, tune and save the squared-error model, and return the two versions added to the prediction store."""
    return _train_and_store(
        spark, data_dir, SQUARED, n_rounds, grid(SQUARED, search_rounds)
    )


@model_query(STORED_FORECASTS_SCHEMA)
def train_mae_forecaster(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rounds: int = DEFAULT_ROUNDS,
    grid: ParamGridFactory = short_grid,
    search_rounds: int = SHORT_SEARCH_ROUNDS,
) -> DataFrame:
    """Train, tune and save the absolute-error model, and return the two versions added to the prediction store."""
    return _train_and_store(
        spark, data_dir, ABSOLUTE, n_rounds, grid(ABSOLUTE, search_rounds)
    )


@model_query(MODEL_STUDY_SCHEMA)
def forecast_study_report(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rounds: int = DEFAULT_ROUNDS,
    grid: ParamGridFactory = parameter_grid,
    search_rounds: int = WIDE_SEARCH_ROUNDS,
) -> DataFrame:
    """Run the model study end to end from the readings, and rank the two naive baselines and four boosted models."""
    grids = {loss: grid(loss, search_rounds) for loss in (SQUARED, ABSOLUTE)}
    return run_study(
        Warehouse.temporary(spark),
        tables.readings(spark, data_dir),
        "first",
        n_rounds,
        grids,
    )


@model_query(HOLDOUT_FORECASTS_SCHEMA)
def fleet_holdout_rmse_forecast(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Fit the squared-error model on the fleet-wide training period, and forecast both the training and holdout periods."""
    return _fit_and_forecast(_load_fleet_split(spark, data_dir), SQUARED, n_rounds)


@model_query(HOLDOUT_FORECASTS_SCHEMA)
def fleet_holdout_mae_forecast(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Fit the absolute-error model on the fleet-wide training period, and forecast both the training and holdout periods."""
    return _fit_and_forecast(_load_fleet_split(spark, data_dir), ABSOLUTE, n_rounds)


def per_meter_forecasters(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Forecast each meter with a separate boosted tree model trained only on that meter's history."""
    return per_meter_forecasts(
        _load_train_test_split(spark, data_dir), n_rounds=n_rounds
    ).withColumn("n_rounds", F.lit(n_rounds))


def boosted_cross_validation(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Cross-validate the untuned squared-error model on five time series folds, and return the error and its variability."""
    with materialized(
        spark, _load_train_folds(spark, data_dir, splits.DEFAULT_FOLDS)
    ) as folds_df:
        return tuning.cross_validate(folds_df, untuned_settings(SQUARED, n_rounds))


def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    loss: str = SQUARED,
    grid: ParamGridFactory = short_grid,
    n_folds: int = tuning.SEARCH_FOLDS,
    search_rounds: int = SHORT_SEARCH_ROUNDS,
) -> DataFrame:
    """Rank a boosted model's hyperparameter combinations by time series cross-validation error."""
    with materialized(spark, _load_train_folds(spark, data_dir, n_folds)) as folds_df:
        return tuning.ranking_table(
            spark, tuning.grid_search(folds_df, grid(loss, search_rounds), n_folds)
        )


def tuning_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: ParamGridFactory = parameter_grid,
    search_rounds: int = WIDE_SEARCH_ROUNDS,
) -> DataFrame:
    """Score every hyperparameter combination on three time series folds, and rank them separately for each loss."""
    warehouse = Warehouse.temporary(spark)
    with materialized(
        spark, _load_train_folds(spark, data_dir, tuning.SEARCH_FOLDS)
    ) as folds_df:
        squared_loss_df, absolute_loss_df = (
            tuning.leaderboard_table(
                spark,
                search_settings(warehouse, folds_df, loss, grid(loss, search_rounds)),
            )
            for loss in (SQUARED, ABSOLUTE)
        )
    return squared_loss_df.union(absolute_loss_df)


def tune_rolling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each meter's rolling-mean window size by time series cross-validation, and score it on the test set."""
    return tuning.tune_rolling_window(_load_train_test_split(spark, data_dir))


@model_query(NEXT_HOUR_FORECASTS_SCHEMA)
def saved_model_next_hour(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Fit, save and reload the absolute-error model, and forecast each meter's next hour with the original and reloaded models."""
    hourly_df = materialize(tables.hourly(spark, data_dir))
    with materialized(
        spark,
        splits.train_test_split(features.feature_table(hourly_df)).filter(is_train()),
    ) as train_df:
        fitted_model = untuned_fit(train_df, ABSOLUTE, n_rounds)
    model_path = create_scratch_folder(spark, "model").path
    fitted_model.save(spark, model_path)
    loaded_model = Forecaster.load(spark, model_path)
    forecasts_df = loaded_model.forecast(
        fitted_model.forecast(
            features.next_hour_features(hourly_df), "pred_before_save"
        )
    )
    return forecasts_df.withColumns(
        {name: F.lit(value) for name, value in vars(loaded_model.settings).items()}
    )


@model_query(FEATURE_IMPORTANCES_SCHEMA)
def feature_importances(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Rank the 35 features by their normalized importance in the squared-error model."""
    with materialized(
        spark, _load_train_test_split(spark, data_dir).filter(is_train())
    ) as train_df:
        importances = untuned_fit(train_df, SQUARED, n_rounds).importances
    ranked = enumerate(sorted(importances.items(), key=lambda item: -item[1]), start=1)
    return create_local_df(
        spark,
        [(rank, name, importance) for rank, (name, importance) in ranked],
        FEATURE_IMPORTANCES_SCHEMA,
    )


@model_query(MISSING_INPUT_ERRORS_SCHEMA)
def missing_input_errors(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """For each feature and subset, compare the squared-error model's error on rows where the feature is missing vs. present."""
    forecasts_df = _fit_and_forecast(
        materialize(_load_train_test_split(spark, data_dir)), SQUARED, n_rounds
    )
    return metrics.errors_by_missing_input(forecasts_df, FEATURE_NAMES, "n_rounds")


@model_query(MODEL_ALERTS_SCHEMA)
def learned_alert_backtest(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Fit the absolute-error model, calibrate alert thresholds on its training residuals and classify the test hours."""
    forecasts_df = _fit_and_forecast(
        materialize(_load_train_test_split(spark, data_dir)), ABSOLUTE, n_rounds
    )
    model_forecasts_df = forecasts_df.withColumn(
        "model_name", F.lit(alerts.ALERT_MODEL)
    )
    return alerts.with_alert_status(
        alerts.with_thresholds(
            with_residuals(model_forecasts_df, TARGET, "pred_value", "n_rounds")
        )
    )


@model_query(DAY_AHEAD_FORECASTS_SCHEMA)
def recursive_day_ahead_forecast(
    spark: SparkSession, data_dir: str, *, n_rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Recursively forecast the 24 hours after each meter's last training hour, and join the actual values."""
    labelled_df = splits.label_subsets(tables.features(spark, data_dir))
    up_to_horizon_df = labelled_df.filter(
        F.col("hour_ts") <= F.col("train_boundary") + clock.hours(DAY_AHEAD_HOURS)
    )
    features_df = materialize(
        up_to_horizon_df.select(*HOUR_KEY, "subset", TARGET, *RECURSIVE_FEATURES)
    )
    history_df = features_df.filter(is_train())
    model = TrainingSet(history_df, RECURSIVE_FEATURES).fit(
        untuned_settings(SQUARED, n_rounds)
    )
    actuals_df = features_df.filter(is_test()).select(
        *HOUR_KEY, F.col(TARGET).alias("gt")
    )
    return recursive_forecast(model, history_df).join(actuals_df, HOUR_KEY, "left")

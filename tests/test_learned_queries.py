"""Tests for the output rows and holdout accuracy of queries that train tree models, using the sample tables."""

import numpy as np
import pytest
from kilocast.queries import forecasting, preparation_sql, streams
from kilocast.schemas import FEATURE_NAMES, HOUR_KEY
from tests.awkward_fleet import write_tables
from tests.support import make_timestamp, get_data_dir, connect_duckdb, make_reading


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def mae(errors):
    return np.mean(np.abs(errors))


@pytest.fixture(scope="module")
def sample():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def split(sample):
    connection = connect_duckdb(sample)
    lagged_targets = connection.sql(preparation_sql.FEATURE_TABLE).df()[
        [*HOUR_KEY, "y_kw_mean_lag1"]
    ]
    return connection.sql(preparation_sql.TRAIN_TEST_SPLIT).df().merge(lagged_targets)


def assert_one_forecast_per_row(forecasts, expected_rows):
    """Assert that each expected row has exactly one finite forecast with a matching subset and target."""
    joined = expected_rows.merge(
        forecasts,
        on=[*HOUR_KEY, "subset"],
        suffixes=("", "_returned"),
        validate="one_to_one",
    )
    assert len(joined) == len(expected_rows) == len(forecasts)
    assert np.isfinite(joined.pred_value).all()
    np.testing.assert_allclose(joined.y_kw_mean_returned, joined.y_kw_mean)


def assert_beats_naive(forecasts, split, metric):
    train_mean = forecasts.query("subset == 'train'").y_kw_mean.mean()
    test_rows = forecasts.query("subset == 'test'").merge(
        split[[*HOUR_KEY, "y_kw_mean_lag1"]]
    )
    test_rows = test_rows.dropna(subset=["y_kw_mean", "y_kw_mean_lag1"])
    model_error = metric(test_rows.y_kw_mean - test_rows.pred_value)
    assert model_error < 0.9 * metric(test_rows.y_kw_mean - train_mean)
    assert model_error < 0.9 * metric(test_rows.y_kw_mean - test_rows.y_kw_mean_lag1)


@pytest.mark.parametrize(
    ("query", "versions", "measure"),
    [
        (forecasting.train_rmse_forecaster, [("baseline_gbt", 1), ("gbt", 2)], rmse),
        (
            forecasting.train_mae_forecaster,
            [("baseline_gbt_mae", 1), ("gbt_mae", 3)],
            mae,
        ),
    ],
)
def test_training_stores_untuned_and_tuned_versions(
    spark, sample, split, query, versions, measure
):
    forecasts_by_version = (
        query(spark, sample, n_rounds=12, search_rounds=2)
        .toPandas()
        .groupby(["model_name", "model_ver"])
    )
    assert sorted(forecasts_by_version.groups) == versions
    for _, forecasts in forecasts_by_version:
        assert_one_forecast_per_row(forecasts, split)
        assert_beats_naive(forecasts, split, measure)


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (forecasting.fleet_holdout_rmse_forecast, rmse),
        (forecasting.fleet_holdout_mae_forecast, mae),
    ],
)
def test_fleet_holdout_uses_time_split_and_beats_naive_baselines(
    spark, sample, split, query, measure
):
    forecasts = query(spark, sample).toPandas()
    assert_one_forecast_per_row(
        forecasts, connect_duckdb(sample).sql(preparation_sql.FLEET_TIME_SPLIT).df()
    )
    assert_beats_naive(forecasts, split, measure)


def test_trains_one_model_per_meter_with_train_rows(spark, sample, split):
    forecasts = forecasting.per_meter_forecasters(spark, sample).toPandas()
    n_train = split.query("subset == 'train'").meter_id.value_counts()
    assert_one_forecast_per_row(forecasts, split[split.meter_id.isin(n_train.index)])
    assert (forecasts.n_train == forecasts.meter_id.map(n_train)).all()
    assert_beats_naive(forecasts, split, rmse)


def test_cross_validation_uses_five_folds_and_beats_mean_baseline(spark, sample, split):
    scores = (
        forecasting.boosted_cross_validation(spark, sample)
        .toPandas()
        .set_index("fold_no")
    )
    folds = (
        connect_duckdb(sample).sql(preparation_sql.TIME_SERIES_FOLDS).df().merge(split)
    )
    assert len(scores) == 5
    for fold_no, fold_rows in folds.groupby("fold_no"):
        y_fit, y_eval = (
            fold_rows[fold_rows.fold_role == role].y_kw_mean for role in ("fit", "eval")
        )
        score = scores.loc[fold_no]
        assert (score.n_fit, score.n_eval) == (len(y_fit), len(y_eval))
        assert (
            score.mae < score.constant_mae == pytest.approx(mae(y_eval - y_fit.mean()))
        )


def test_missing_and_present_errors_sum_to_same_total_for_each_feature(
    spark, sample, split
):
    errors = (
        forecasting.missing_input_errors(spark, sample)
        .toPandas()
        .set_index(["subset", "feature_name"])
    )
    features = (
        connect_duckdb(sample)
        .sql(preparation_sql.FEATURE_TABLE)
        .df()
        .merge(split[[*HOUR_KEY, "subset"]])
    )
    assert len(errors) == 70
    for subset, subset_rows in features.dropna(subset="y_kw_mean").groupby("subset"):
        actual, is_missing = (
            errors.loc[subset].loc[FEATURE_NAMES],
            subset_rows[FEATURE_NAMES].isna(),
        )
        assert (list(actual.n_missing), list(actual.n_present)) == (
            list(is_missing.sum()),
            list((~is_missing).sum()),
        )
        np.testing.assert_allclose(
            actual.mean_kw_missing,
            [subset_rows.y_kw_mean[is_missing[name]].mean() for name in is_missing],
        )
        total_error = (
            actual.mae_missing.fillna(0) * actual.n_missing
            + actual.mae_present.fillna(0) * actual.n_present
        )
        np.testing.assert_allclose(total_error, total_error.iloc[0])


def test_hour_of_day_ranks_in_top_three_features(spark, sample):
    importances = (
        forecasting.feature_importances(spark, sample)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert sorted(importances.feature_name) == sorted(FEATURE_NAMES)
    assert (
        importances.importance.is_monotonic_decreasing
        and importances.importance.sum() == pytest.approx(1)
    )
    assert "hour_of_day" in list(importances.feature_name[:3])


def test_backtest_alerts_are_consistent_with_returned_forecasts(spark, sample, split):
    backtest = forecasting.learned_alert_backtest(spark, sample).toPandas()
    assert_one_forecast_per_row(backtest, split)
    assert_beats_naive(backtest, split, mae)

    errors = (backtest.y_kw_mean - backtest.pred_value).abs()
    is_train = backtest.subset == "train"
    thresholds = backtest.meter_id.map(
        errors[is_train].groupby(backtest.meter_id).quantile(0.95)
    )
    np.testing.assert_allclose(backtest.threshold, thresholds)
    expected = np.select(
        [is_train, errors.isna(), errors > backtest.threshold], [np.nan, 2, 1], 0
    )
    np.testing.assert_array_equal(backtest.alert, expected)


def test_recursive_day_ahead_forecast_beats_mean_baseline(spark, sample, split):
    forecasts = forecasting.recursive_day_ahead_forecast(spark, sample).toPandas()
    train_rows = split.query("subset == 'train'")
    origins = train_rows.groupby("meter_id").hour_ts.max()
    expected = {
        (meter_id, horizon, origin + np.timedelta64(horizon, "h"))
        for meter_id, origin in origins.items()
        for horizon in range(1, 25)
    }
    assert sorted(
        zip(forecasts.meter_id, forecasts.horizon, forecasts.hour_ts)
    ) == sorted(expected)
    assert np.isfinite(forecasts.pred_value).all()
    np.testing.assert_allclose(
        forecasts["gt"], forecasts.merge(split, "left", HOUR_KEY).y_kw_mean
    )
    assert rmse(forecasts["gt"] - forecasts.pred_value) < 0.95 * rmse(
        forecasts["gt"] - train_rows.y_kw_mean.mean()
    )


def test_streaming_forecasts_match_batch_forecasts(spark, awkward_folder):
    forecasts = streams.stream_model_scoring(spark, awkward_folder).toPandas()
    hourly_rows = connect_duckdb(awkward_folder).sql(preparation_sql.HOURLY_ROLLUP).df()
    assert_one_forecast_per_row(
        forecasts.assign(subset="any"), hourly_rows.assign(subset="any")
    )
    np.testing.assert_allclose(forecasts.pred_value, forecasts.pred_batch, atol=1e-6)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (forecasting.train_mae_forecaster, "pred_value"),
        (streams.stream_model_scoring, "pred_value"),
        (forecasting.forecast_study_report, "n_gaps"),
        (forecasting.tuning_leaderboard, "mae_fold2"),
        (forecasting.missing_input_errors, "mae_missing"),
    ],
)
def test_returns_empty_result_without_train_rows(spark, tmp_path, query, column):
    write_tables(tmp_path, raw_power=[make_reading(make_timestamp(), 1.0)])
    result_df = query(spark, str(tmp_path))
    assert column in result_df.columns and result_df.count() == 0

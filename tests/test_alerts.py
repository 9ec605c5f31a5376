"""Tests for alert thresholds, statuses, incidents and data gaps."""

import pytest

from kilocast import schemas
from kilocast.operators import alerts
from kilocast.operators.residuals import with_residuals
from kilocast.queries import alerting, evaluation_sql
from tests.support import (
    assert_near_quantile,
    make_timestamp,
    collect_column,
    connect_duckdb,
    forecast,
    make_df,
    collect_rows,
)

MATCHED_PREDICTIONS_SCHEMA = schemas.build_schema(
    schemas.PREDICTIONS_SCHEMA, subset=schemas.STRING, y_kw_mean=schemas.DOUBLE
)


def make_residuals_df(spark, train_errors, test_errors):
    """Build residuals for forecasts of 0 with the given errors. Test errors are keyed by hour; train hours precede them."""
    errors = [("train", -1 - hour, error) for hour, error in enumerate(train_errors)]
    errors += [("test", hour, error) for hour, error in test_errors.items()]
    records = [
        {**forecast(hour, 0.0), "subset": subset, "y_kw_mean": error}
        for subset, hour, error in errors
    ]
    return with_residuals(make_df(spark, MATCHED_PREDICTIONS_SCHEMA, records))


def test_threshold_is_interpolated_from_train_errors_only(spark):
    residuals_df = make_residuals_df(spark, [1.0, -2.0, 3.0, -10.0, None], {0: 500.0})
    assert collect_rows(
        alerts.alert_thresholds(residuals_df), "n_train", "threshold"
    ) == [(4, pytest.approx(8.95))]
    assert collect_column(alerts.classify_alerts(residuals_df), "threshold") == [
        pytest.approx(8.95)
    ]


def test_alert_requires_absolute_error_strictly_above_threshold(spark):
    classified_df = alerts.classify_alerts(
        make_residuals_df(spark, [1.0], {0: 1.0, 1: 1.5, 2: None, 3: -1.5})
    )
    assert collect_column(classified_df, "alert") == [0, 1, 2, 1]


def test_tolerance_suppresses_alerts_from_rounding_error(spark):
    residuals_df = make_residuals_df(spark, [0.3], {0: 0.1 + 0.2})
    assert collect_column(alerts.classify_alerts(residuals_df), "alert") == [1]
    assert collect_column(
        alerts.classify_alerts(residuals_df, tolerance=1e-9), "alert"
    ) == [0]


def test_summary_rates_use_separate_denominators_and_round_half_to_even(spark):
    test_errors = {
        0: 2.0,
        **dict.fromkeys(range(1, 32), 0.0),
        **dict.fromkeys(range(32, 40)),
    }
    [summary] = alerts.alert_summary(
        alerts.classify_alerts(make_residuals_df(spark, [1.0], test_errors))
    ).collect()
    assert (summary.n_test, summary.n_labelled, summary.missing_gt_rate) == (
        40,
        32,
        0.2,
    )
    assert (summary.alert_rate, summary.mean_error_test, summary.mean_error_alerts) == (
        0.0312,
        0.062,
        2.0,
    )


def test_quantile_sweep_counts_incident_after_large_train_error(spark):
    residuals_df = make_residuals_df(
        spark, [10.0, 0.0, 0.0], {0: 20.0, 1: 6.0, 2: 20.0}
    )
    sweep_df = alerts.alert_quantile_sweep(residuals_df, [0.75, 0.9])
    assert collect_rows(sweep_df, "alert_quantile", "n_alerts", "n_incidents") == [
        (0.75, 3, 1),
        (0.9, 2, 2),
    ]


def test_approx_fleet_threshold_is_within_tolerance_and_alert_counts_are_exact(
    spark, folder
):
    residuals = (
        connect_duckdb(folder)
        .sql(evaluation_sql.LATEST_RESIDUALS)
        .filter("model_name = 'gbt_mae'")
    )
    [(train_errors,)] = (
        residuals.filter("subset = 'train' AND gt NOT NULL")
        .aggregate("list(abs_resid)")
        .fetchall()
    )

    result_df = alerting.approx_fleet_alert_threshold(spark, folder)

    [(threshold,)] = set(collect_rows(result_df, "threshold"))
    assert_near_quantile(threshold, train_errors, 0.95)
    count_exprs = f"meter_id, count(gt), count(*) - count(gt), count(*) FILTER (abs_resid > {threshold}::DOUBLE)"
    expected = sorted(
        residuals.filter("subset = 'test'").aggregate(count_exprs).fetchall()
    )
    assert (
        collect_rows(result_df, "meter_id", "n_labelled", "n_missing_gt", "n_alerts")
        == expected
    )

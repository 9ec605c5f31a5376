"""Tests for model versions, residuals, error metrics and model comparisons."""

import numpy as np
import pytest

from kilocast.operators import comparison, versions
from kilocast.operators.residuals import latest_residuals
from kilocast.operators.rollup import hourly_targets
from tests.support import (
    make_timestamp,
    forecast,
    make_forecasts_df,
    make_hourly_readings,
    make_readings_df,
    collect_rows,
)


def make_targets_df(spark, values):
    return hourly_targets(make_readings_df(spark, make_hourly_readings(values)))


def test_latest_predictions_ignore_older_versions_and_match_names_case_sensitively(
    spark,
):
    records = [
        forecast(0, 1.0),
        forecast(1, 1.0),
        forecast(1, 2.0, version=3),
        forecast(0, 3.0, model="GBT_mae"),
    ]
    latest_df = versions.latest_predictions(make_forecasts_df(spark, records))
    assert collect_rows(latest_df, "model_name", "hour_ts", "pred_value") == [
        ("GBT_mae", make_timestamp(0), 3),
        ("gbt_mae", make_timestamp(1), 2),
    ]


@pytest.mark.parametrize(
    "n_models", [versions.MAX_LISTED_MODELS, versions.MAX_LISTED_MODELS + 20]
)
def test_finds_latest_versions_for_any_number_of_models(spark, n_models):
    records = [
        forecast(0, 1.0, model=f"m{n:03d}", version=version)
        for n in range(n_models)
        for version in {0, n}
    ]
    latest_df = versions.latest_predictions(make_forecasts_df(spark, records))
    assert collect_rows(latest_df) == [
        (7, f"m{n:03d}", n, make_timestamp(0), 1.0) for n in range(n_models)
    ]


def test_compares_models_on_common_hours_and_breaks_ties_by_list_order(spark):
    records = [
        forecast(8, 2.0, model="z"),
        forecast(8, 2.0, model="a"),
        forecast(9, 1.0, model="a"),
    ]
    residuals_df = latest_residuals(
        make_forecasts_df(spark, records), make_targets_df(spark, [1.0] * 10)
    )
    assert collect_rows(comparison.best_model_per_meter(residuals_df, ["z", "a"])) == [
        (7, 2, 1, "z", 1.0, "a", 1.0)
    ]


def test_compares_each_version_only_with_its_immediate_predecessor(spark):
    hours_by_version = {0: [0, 1], 4: [1], 9: [0]}
    records = [
        forecast(hour, 5.0 - version, version=version)
        for version, hours in hours_by_version.items()
        for hour in hours
    ]
    comparison_df = comparison.compare_versions(
        make_forecasts_df(spark, records), make_targets_df(spark, [1.0] * 5)
    )
    assert collect_rows(comparison_df) == [
        ("gbt_mae", 4, 0, "train", 1, 0.0, 4.0, 4.0, 1)
    ]

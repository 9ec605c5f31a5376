"""Tests that forecasting queries avoid redundant scans, recomputation and excess rows. All data is synthetic."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from kilocast.queries import forecasting
from tests.awkward_fleet import write_tables
from tests.support import (
    collect_column,
    make_hourly_readings,
    get_query_plan,
    collect_rows,
)


@pytest.mark.parametrize(
    "query",
    [forecasting.fleet_holdout_mae_forecast, forecasting.fleet_holdout_rmse_forecast],
)
def test_fleet_holdout_scans_readings_once(spark, tmp_path, query):
    write_tables(tmp_path, raw_power=make_hourly_readings([1.0, 2.0] * 5))
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", write_spy):
        forecasts_df = query(spark, str(tmp_path), n_rounds=1)
    assert collect_column(forecasts_df, "subset") == ["train"] * 8 + ["test"] * 2
    assert (
        "".join([*plans, get_query_plan(forecasts_df)]).count("raw_power.parquet") == 1
    )


def test_fleet_holdout_does_not_recompute_split_cutoff_on_each_read(spark, tmp_path):
    write_tables(tmp_path, raw_power=make_hourly_readings([1.0, 2.0] * 5))
    forecasts_df = forecasting.fleet_holdout_rmse_forecast(
        spark, str(tmp_path), n_rounds=1
    )
    assert "Aggregate" not in get_query_plan(forecasts_df)


def test_day_ahead_forecast_joins_only_actuals_within_horizon(spark, tmp_path):
    targets = [float(hour) for hour in range(200)]
    targets[158:160] = None, None
    write_tables(
        tmp_path,
        raw_power=[
            *make_hourly_readings(targets),
            *make_hourly_readings([None] * 9, meter=8),
        ],
    )
    df_class = type(spark.range(0))
    ground_truth_counts = []
    original_join = df_class.join

    def join_spy(left, right, *args):
        if "gt" in right.columns:
            ground_truth_counts.append(right.count())
        return original_join(left, right, *args)

    with mock.patch.object(df_class, "join", join_spy):
        forecasts_df = forecasting.recursive_day_ahead_forecast(
            spark, str(tmp_path), n_rounds=1
        )
    assert collect_rows(forecasts_df, "horizon", "gt") == list(
        enumerate(targets[158:182], start=1)
    )
    assert ground_truth_counts == [24]


def test_saved_model_fit_materializes_only_train_rows(spark, tmp_path):
    write_tables(
        tmp_path,
        raw_power=[
            *make_hourly_readings([1.0, 2.0] * 5),
            *make_hourly_readings([3.0], meter=8),
        ],
    )
    original_fit = forecasting.untuned_fit
    subsets = []

    def fit_spy(materialized_df, *args):
        subsets.extend(collect_column(materialized_df, "subset"))
        return original_fit(materialized_df, *args)

    with mock.patch.object(forecasting, "untuned_fit", fit_spy):
        forecasts_df = forecasting.saved_model_next_hour(
            spark, str(tmp_path), n_rounds=1
        )
    assert collect_rows(forecasts_df, "meter_id") == [(7,), (8,)]
    assert subsets == ["train"] * 8

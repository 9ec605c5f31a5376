"""Tests for physical query plans, with auto-broadcast joins disabled to simulate large inputs."""

import re

import pytest

from kilocast.queries import (
    alerting,
    evaluation,
    forecasting,
    loading,
    preparation,
    profiling,
)
from tests.support import get_data_dir, get_query_plan

# Maximum number of shuffles allowed per query. Each query scans the readings once.
SHUFFLE_BUDGETS = {
    loading.deduplicate_readings: 1,
    preparation.hourly_rollup: 1,
    preparation.feature_table: 2,
    preparation.clock_time_history: 3,
    preparation.next_hour_features: 2,
    preparation.time_series_folds: 2,
    preparation.model_input_vectors: 2,
    forecasting.tune_rolling_window: 2,
    profiling.minute_grid_gaps: 2,
    profiling.empty_reading_runs: 3,
    profiling.two_load_levels: 7,
    profiling.describe_active_power: 5,
    evaluation.latest_residuals: 4,
    evaluation.best_model_per_meter: 5,
    evaluation.mae_slice_matrix: 8,
    evaluation.prediction_coverage: 7,
    alerting.top_incidents: 5,
    alerting.alert_quantile_sweep: 6,
}


@pytest.fixture(scope="module")
def plan(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda query: get_query_plan(query(session, get_data_dir("sf0.001")))


def extract_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("query", SHUFFLE_BUDGETS, ids=lambda query: query.__name__)
def test_readings_are_scanned_once_and_aggregated_before_shuffle(plan, query):
    plan_text = plan(query)
    operators = extract_operators(plan_text)
    assert len(re.findall(r"^Location: .*raw_power", plan_text, re.MULTILINE)) == 1
    assert operators.count("Exchange") <= SHUFFLE_BUDGETS[query]
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
        "BatchEvalPython",
    } & set(operators)

    operators_after_scan = extract_operators(plan_text[plan_text.index("raw_power") :])
    assert operators_after_scan[operators_after_scan.index("Exchange") - 1].endswith(
        "Aggregate"
    )


@pytest.mark.parametrize(
    "query", [evaluation.baseline_error_metrics, evaluation.model_error_metrics]
)
def test_errors_are_materialized_and_only_values_near_quantiles_are_shuffled(
    plan, query
):
    plan_text = plan(query)
    assert "raw_power" not in plan_text
    [shuffle_match] = re.finditer(
        r"hashpartitioning\(model_name#\d+, subset#\d+, value#", plan_text
    )
    last_scan_pos = plan_text.rindex("Scan parquet", 0, shuffle_match.start())
    assert re.search(
        r"array_contains\(\w*Subquery", plan_text[last_scan_pos : shuffle_match.start()]
    )


def test_fleet_time_split_reads_materialized_targets(plan):
    assert "raw_power" not in plan(preparation.fleet_time_split)


def test_missing_hours_are_filled_after_shuffle_by_time_block(plan):
    plan_text = plan(preparation.clock_time_history)
    operators_after_shuffle = extract_operators(
        plan_text[
            re.search(r"hashpartitioning\(meter_id#\w+, block#", plan_text).end() :
        ]
    )
    assert (
        "Generate" in operators_after_shuffle
        and "Exchange" not in operators_after_shuffle
    )


def test_evaluation_prunes_scan_to_target_columns(plan):
    assert (
        "ReadSchema: struct<meter_id:bigint,ts:timestamp_ntz,global_active_power:double>"
        in plan(alerting.alert_incidents)
    )

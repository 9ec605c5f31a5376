"""DuckDB reference SQL for the exact (non-approximate) queries in ``kilocast.queries.evaluation``."""

from kilocast.queries.tables_sql import ERROR_CTES, WITH_ERRORS, WITH_HOURLY

_ERROR_METRICS_SQL = """
    count(*) AS n, count(gt) AS n_nonnull, avg(resid) AS bias, sqrt(avg(sq_resid)) AS rmse,
    avg(abs_resid) AS mae, quantile_cont(abs_resid, 0.5) AS error_med, quantile_cont(abs_resid, 0.95) AS error_q95"""

_TEST_MAE_SQL = """
    count(*) AS n, count(gt) AS n_nonnull, avg(abs_resid) AS mae FROM residuals WHERE subset = 'test' GROUP BY ALL"""

LATEST_RESIDUALS = f"{WITH_ERRORS} SELECT * FROM residuals"

MODEL_LEADERBOARD = f"""
    {WITH_ERRORS},
    measures AS (SELECT model_name, subset, {_ERROR_METRICS_SQL} FROM residuals GROUP BY ALL),
    train AS (
        SELECT model_name, COLUMNS(* EXCLUDE (model_name, subset)) AS 'train_\\0' FROM measures WHERE subset = 'train'
    ),
    test AS (
        SELECT model_name, COLUMNS(* EXCLUDE (model_name, subset)) AS 'test_\\0' FROM measures WHERE subset = 'test'
    )
    SELECT (row_number() OVER (ORDER BY test_mae NULLS LAST, model_name))::INTEGER AS mae_rank,
        * REPLACE (
            coalesce(train_n, 0) AS train_n, coalesce(train_n_nonnull, 0) AS train_n_nonnull,
            coalesce(test_n, 0) AS test_n, coalesce(test_n_nonnull, 0) AS test_n_nonnull
        )
    FROM train FULL JOIN test USING (model_name)
"""

MODEL_ERROR_METRICS = f"{WITH_ERRORS} SELECT model_name, subset, {_ERROR_METRICS_SQL} FROM residuals GROUP BY ALL"

METER_ERROR_METRICS = f"""
    {WITH_ERRORS} SELECT meter_id, model_name, subset, {_ERROR_METRICS_SQL} FROM residuals GROUP BY ALL
"""

BASELINE_ERROR_METRICS = f"""
    {WITH_HOURLY}, forecasts AS (SELECT * FROM naive_forecasts), {ERROR_CTES}
    SELECT model_name, subset, {_ERROR_METRICS_SQL} FROM residuals GROUP BY ALL
"""

MAE_BY_HOUR_OF_DAY = f"{WITH_ERRORS} SELECT model_name, hour(hour_ts)::INTEGER AS hour_of_day, {_TEST_MAE_SQL}"

MAE_BY_WEEKDAY = f"{WITH_ERRORS} SELECT model_name, isodow(hour_ts)::INTEGER - 1 AS day_of_week, {_TEST_MAE_SQL}"

MAE_BY_MONTH = f"""
    {WITH_ERRORS} SELECT model_name, date_trunc('month', hour_ts)::DATE AS month_start, {_TEST_MAE_SQL}
"""

MAE_SLICE_MATRIX = f"""
    {WITH_HOURLY},
    forecasts AS (
        SELECT * FROM naive_forecasts WHERE model_name = 'baseline_lag1'
        UNION ALL BY NAME
        SELECT * FROM model_predictions
        WHERE model_name IN ('baseline_gbt_mae', 'gbt_mae')
        QUALIFY model_ver = max(model_ver) OVER (PARTITION BY model_name)
    ), {ERROR_CTES},
    sliced AS (
        SELECT model_name, abs_resid,
            unnest(['hour_of_day', 'day_of_week', 'month']) AS slice_kind,
            unnest([strftime(hour_ts, '%H'), (isodow(hour_ts) - 1)::VARCHAR, strftime(hour_ts, '%Y-%m')])
                AS slice_label
        FROM residuals
        WHERE subset = 'test'
    )
    SELECT slice_kind, slice_label,
        avg(abs_resid) FILTER (model_name = 'baseline_lag1') AS baseline_lag1,
        avg(abs_resid) FILTER (model_name = 'baseline_gbt_mae') AS baseline_gbt_mae,
        avg(abs_resid) FILTER (model_name = 'gbt_mae') AS gbt_mae
    FROM sliced
    GROUP BY ALL
"""

SKILL_AGAINST_LAG1 = f"""
    {WITH_ERRORS},
    paired AS (
        SELECT model_name, meter_id, abs(gt - pred_value) AS model_error, abs(gt - previous_kw) AS naive_error,
            avg(model_error) OVER per_meter < avg(naive_error) OVER per_meter AS is_better
        FROM forecasts JOIN truth USING (meter_id, hour_ts)
        WHERE subset = 'test' AND naive_error IS NOT NULL
        WINDOW per_meter AS (PARTITION BY model_name, meter_id)
    )
    SELECT model_name, count(*) AS n, count(DISTINCT meter_id) AS n_meters,
        avg(model_error) AS model_mae, avg(naive_error) AS lag1_mae,
        model_mae / nullif(lag1_mae, 0) AS mae_ratio,
        count(DISTINCT meter_id) FILTER (is_better) AS n_meters_better
    FROM paired
    GROUP BY model_name
"""

BEST_MODEL_PER_METER = f"""
    {WITH_ERRORS},
    common_hours AS (
        SELECT * FROM residuals
        WHERE subset = 'test' AND gt IS NOT NULL
            AND model_name IN ('baseline_gbt', 'baseline_gbt_mae', 'gbt', 'gbt_mae')
        QUALIFY count(*) OVER (PARTITION BY meter_id, hour_ts)
            = count(DISTINCT model_name) OVER (PARTITION BY meter_id)
    ),
    scores AS (
        SELECT meter_id, model_name, count(*) AS n_hours, avg(abs_resid ORDER BY hour_ts) AS mae
        FROM common_hours
        GROUP BY ALL
    )
    SELECT meter_id, count(*)::INTEGER AS n_models, n_hours,
        list(model_name ORDER BY mae, model_name)[1] AS best_model, list(mae ORDER BY mae)[1] AS best_mae,
        list(model_name ORDER BY mae, model_name)[2] AS second_model, list(mae ORDER BY mae)[2] AS second_mae
    FROM scores
    GROUP BY meter_id, n_hours
"""

VERSION_COMPARISON = f"""
    {WITH_ERRORS},
    pairs AS (
        SELECT *, lag(model_ver) OVER (PARTITION BY model_name ORDER BY model_ver) AS previous_ver
        FROM (SELECT DISTINCT model_name, model_ver FROM model_predictions)
    ),
    previous AS (SELECT * RENAME (model_ver AS previous_ver, pred_value AS previous_value) FROM model_predictions)
    SELECT model_name, model_ver, previous_ver, subset, count(*) AS n,
        avg(abs(gt - pred_value)) AS mae,
        avg(abs(gt - previous_value)) AS previous_mae,
        avg(abs(pred_value - previous_value)) AS mean_abs_change,
        count(*) FILTER (abs(gt - pred_value) < abs(gt - previous_value)) AS n_improved
    FROM pairs
    JOIN model_predictions USING (model_name, model_ver)
    JOIN previous USING (model_name, previous_ver, meter_id, hour_ts)
    JOIN truth USING (meter_id, hour_ts)
    WHERE gt IS NOT NULL
    GROUP BY ALL
"""

PREDICTION_COVERAGE = f"""
    {WITH_ERRORS},
    expected AS (
        SELECT unnest((SELECT list(DISTINCT model_name) FROM forecasts)) AS model_name, * FROM hourly
    )
    SELECT model_name, meter_id,
        count(pred_value + n_minute_rows) AS n_matched,
        count(pred_value + n_minute_rows) FILTER (y_kw_mean IS NULL) AS n_unlabelled,
        count(*) FILTER (pred_value IS NULL) AS n_not_forecast,
        count(*) FILTER (n_minute_rows IS NULL) AS n_unknown_hour,
        n_matched / nullif(count(n_minute_rows), 0) AS coverage
    FROM expected FULL JOIN forecasts USING (model_name, meter_id, hour_ts)
    GROUP BY model_name, meter_id
"""

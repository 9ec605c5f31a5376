"""DuckDB SQL equivalent of the only query in ``kilocast.queries.forecasting`` that does not use a tree model."""

from kilocast.queries.tables_sql import WITH_FEATURES

BEST_ROLLING_WINDOW = f"""
    {WITH_FEATURES},
    candidates AS (
        SELECT meter_id, hour_ts, y_kw_mean_lag1, unnest([1, 3, 6, 24, 168]) AS best_length,
            abs(y_kw_mean - unnest([
                y_kw_mean_lag1, y_kw_mean_roll3_lag1, y_kw_mean_roll6_lag1,
                y_kw_mean_roll24_lag1, y_kw_mean_roll168_lag1
            ])) AS error
        FROM features
    ),
    train AS (
        SELECT meter_id, hour_ts,
            row_number() OVER (PARTITION BY meter_id ORDER BY hour_ts DESC) - 1 AS rows_after,
            count(*) OVER (PARTITION BY meter_id) // 4 AS fold_size
        FROM split
        WHERE subset = 'train'
    ),
    fold_errors AS (
        SELECT meter_id, best_length, avg(error) AS mae
        FROM train JOIN candidates USING (meter_id, hour_ts)
        WHERE rows_after < 3 * fold_size AND y_kw_mean_lag1 IS NOT NULL
        GROUP BY meter_id, best_length, rows_after // fold_size
    ),
    leaders AS (
        SELECT meter_id, best_length, count(*)::INTEGER AS n_folds, avg(mae) AS cv_mae, stddev_pop(mae) AS cv_std
        FROM fold_errors
        GROUP BY meter_id, best_length
        QUALIFY cv_mae <= min(cv_mae) OVER (PARTITION BY meter_id) + 1e-9
    ),
    winners AS (SELECT * FROM leaders QUALIFY best_length = min(best_length) OVER (PARTITION BY meter_id)),
    test_errors AS (SELECT * FROM split JOIN candidates USING (meter_id, hour_ts) WHERE subset = 'test')
    SELECT winners.*, count(error) AS n_test, avg(error) AS test_mae
    FROM winners LEFT JOIN test_errors USING (meter_id, best_length)
    GROUP BY ALL
"""

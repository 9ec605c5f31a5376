"""DuckDB SQL equivalents of the queries in ``kilocast.queries.publishing``."""

from kilocast.queries.tables_sql import LATEST_FORECASTS_CTE, WITH_HOURLY

_STORE_COLUMNS = "meter_id, model_name, model_ver, hour_ts, pred_value"
_MAX_VERSIONS_SQL = (
    "(SELECT model_name, max(model_ver) AS highest FROM model_predictions GROUP BY ALL)"
)

_BATCH_VALIDATION_CTES = """
    batch_rows AS (
        SELECT *, try_strptime(hour_text, '%Y-%m-%d %H:00:00') AS parsed,
            if(strftime(parsed, '%Y-%m-%d %H:00:00') = hour_text AND year(parsed) > 0, parsed, NULL) AS hour_ts,
            row_number() OVER (PARTITION BY batch_id, meter_id, hour_text) AS copy_no
        FROM prediction_batch_rows
    ),
    verdicts AS (
        SELECT batch_id, model_name, submitted_at,
            count(copy_no) AS n_rows,
            count(copy_no) FILTER (meter_id IS NULL) AS n_null_meter,
            count(copy_no) FILTER (hour_ts IS NULL) AS n_bad_hour,
            count(copy_no) FILTER (pred_value IS NULL OR isnan(pred_value)) AS n_bad_value,
            count(*) FILTER (copy_no = 2 AND meter_id IS NOT NULL AND hour_ts IS NOT NULL) AS n_repeated_keys,
            CASE WHEN n_rows = 0 THEN 'empty'
                 WHEN model_name IS NULL OR n_null_meter + n_bad_hour + n_bad_value + n_repeated_keys > 0
                     THEN 'refused'
                 ELSE 'accepted'
            END AS verdict
        FROM prediction_batches LEFT JOIN batch_rows USING (batch_id)
        GROUP BY batch_id, model_name, submitted_at
    )"""

VERSION_CATALOG = """
    SELECT model_name, model_ver, count(*) AS n_rows, count(DISTINCT meter_id) AS n_meters,
        min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
        model_ver = max(model_ver) OVER (PARTITION BY model_name) AS is_latest,
        max(model_ver) OVER (PARTITION BY model_name) + 1 AS next_ver
    FROM model_predictions
    GROUP BY model_name, model_ver
"""

LATEST_PREDICTIONS = (
    f"WITH {LATEST_FORECASTS_CTE} SELECT {_STORE_COLUMNS} FROM forecasts"
)

BATCH_VALIDATION_RESULTS = (
    f"WITH {_BATCH_VALIDATION_CTES} SELECT * EXCLUDE (submitted_at) FROM verdicts"
)

STORE_AFTER_BATCHES = f"""
    WITH {_BATCH_VALIDATION_CTES},
    admitted AS (
        SELECT batch_id, model_name,
            coalesce(highest, -1) + row_number() OVER (PARTITION BY model_name ORDER BY submitted_at, batch_id)
                AS model_ver
        FROM verdicts LEFT JOIN {_MAX_VERSIONS_SQL} USING (model_name)
        WHERE verdict = 'accepted'
    )
    SELECT {_STORE_COLUMNS} FROM model_predictions
    UNION ALL
    SELECT {_STORE_COLUMNS} FROM batch_rows JOIN admitted USING (batch_id)
"""

PUBLISHED_BASELINES = f"""
    {WITH_HOURLY}
    SELECT meter_id, model_name, coalesce(highest + 1, 0) AS model_ver, hour_ts, pred_value
    FROM naive_forecasts LEFT JOIN {_MAX_VERSIONS_SQL} USING (model_name)
"""

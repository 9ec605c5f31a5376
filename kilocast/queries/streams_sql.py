"""DuckDB reference SQL for the ``kilocast.queries.streams`` results that have no equivalent batch query."""

from kilocast.queries.preparation_sql import NEXT_HOUR_FEATURES
from kilocast.queries.tables_sql import (
    HOURLY_CTES,
    MEASURE_COLUMNS_SQL,
    MERGED_READINGS_CTES,
    PARSED_LINES_CTES,
    WITH_HOURLY,
)

READINGS_BY_FILE = f"WITH {PARSED_LINES_CTES} SELECT * FROM loaded_lines"

DISTINCT_READINGS = (
    f"SELECT DISTINCT meter_id, ts, {MEASURE_COLUMNS_SQL} FROM raw_power"
)

LATEST_UPDATES = f"WITH {MERGED_READINGS_CTES} SELECT * FROM winners"

BACKFILLED_AND_STREAMED_HOURS = f"""
    WITH {MERGED_READINGS_CTES}, {PARSED_LINES_CTES},
    readings AS (SELECT * FROM merged UNION ALL BY NAME SELECT * FROM loaded_lines), {HOURLY_CTES}
    SELECT * FROM hourly
"""

CLOSED_HOURS = """
    SELECT meter_id, date_trunc('hour', ts) AS hour_ts, avg(global_active_power) AS y_kw_mean,
        count(*) AS n_minute_rows, count(global_active_power) AS n_nonempty_rows
    FROM raw_power
    WHERE received_at <= hour_ts + INTERVAL 25 HOUR
    GROUP BY ALL
"""

TARGET_HISTORY = f"""
    {WITH_HOURLY},
    last_known AS (
        SELECT meter_id, arg_max(y_kw_mean, hour_ts) FILTER (y_kw_mean IS NOT NULL) AS ffill_pred
        FROM hourly
        GROUP BY meter_id
    )
    SELECT meter_id, hour_ts, COLUMNS('^y_kw_mean_'), ffill_pred
    FROM ({NEXT_HOUR_FEATURES}) JOIN last_known USING (meter_id)
"""

DAILY_ERRORS = f"""
    {WITH_HOURLY}
    SELECT model_name, model_ver, hour_ts::DATE AS forecast_date, count(*) AS n, count(y_kw_mean) AS n_nonnull,
        avg(y_kw_mean - pred_value) AS bias,
        avg(abs(y_kw_mean - pred_value)) AS mae,
        sqrt(avg((y_kw_mean - pred_value) ** 2)) AS rmse
    FROM model_predictions JOIN hourly USING (meter_id, hour_ts)
    GROUP BY ALL
"""

"""DuckDB SQL equivalents of the queries in ``kilocast.queries.loading``."""

from kilocast.queries.tables_sql import (
    ERROR_CTES,
    FEATURE_CTES,
    HOURLY_CTES,
    MEASURE_COLUMNS_SQL,
    MERGED_READINGS_CTES,
    PARSED_LINES_CTES,
)

LOADED_READINGS = (
    f"WITH {PARSED_LINES_CTES} SELECT * EXCLUDE (file_id) FROM loaded_lines"
)

INGEST_AUDIT = f"""
    WITH {PARSED_LINES_CTES}
    SELECT file_id, meter_id,
        count(line_no) AS n_read,
        count(line_no) - count(line_date + line_time) AS n_bad_timestamp,
        count(line_date + line_time) AS n_inserted,
        count(line_date + line_time) FILTER (list_count(numbers) = 0) AS n_empty,
        min(line_date + line_time) AS min_time,
        max(line_date + line_time) AS max_time
    FROM (SELECT DISTINCT file_id, meter_id FROM meter_file_lines)
    LEFT JOIN checked_lines USING (file_id, meter_id)
    GROUP BY ALL
"""

QUARANTINED_LINES = f"""
    WITH {PARSED_LINES_CTES}
    SELECT file_id, line_no, meter_id,
        CASE WHEN line_date IS NULL THEN 'bad_date'
             WHEN line_time IS NULL THEN 'bad_time'
             WHEN len(fields) <> 9 THEN 'field_count'
             WHEN list_count(numbers) + len([1 FOR field IN fields[3:9] IF field IN ('?', '')]) < 7
                 THEN 'bad_measure'
        END AS reason,
        line_date + line_time IS NULL AS dropped,
        line_text
    FROM checked_lines
    WHERE reason IS NOT NULL
"""

FILES_TO_ALERT_REPORT = f"""
    WITH {PARSED_LINES_CTES}, readings AS (SELECT * FROM loaded_lines), {HOURLY_CTES},
    forecasts AS (SELECT * FROM naive_forecasts WHERE model_name = 'baseline_ffill_lag1'), {ERROR_CTES},
    flagged AS (
        SELECT *, abs_resid - coalesce(threshold, 'infinity') > 1e-9 AS is_alert,
            hour_ts - to_hours(row_number() OVER (PARTITION BY meter_id, is_alert ORDER BY hour_ts)) AS run
        FROM classified
    ),
    tested AS (
        SELECT meter_id, count(*) AS n_test, avg(abs_resid) AS test_mae,
            count(*) FILTER (is_alert) AS n_alerts,
            count(DISTINCT run) FILTER (is_alert) AS n_incidents,
            count(DISTINCT run) FILTER (gt IS NULL) AS n_gaps
        FROM flagged
        GROUP BY ALL
    )
    SELECT meter_id, n_readings, n_hours, coalesce(n_predictions, 0) AS n_predictions,
        coalesce(n_test, 0) AS n_test, test_mae, threshold, coalesce(n_alerts, 0) AS n_alerts,
        coalesce(n_incidents, 0) AS n_incidents, coalesce(n_gaps, 0) AS n_gaps
    FROM (SELECT meter_id, count(*) AS n_readings FROM readings GROUP BY ALL)
    JOIN (SELECT meter_id, count(*) AS n_hours FROM hourly GROUP BY ALL) USING (meter_id)
    LEFT JOIN (SELECT meter_id, count(*) AS n_predictions FROM forecasts GROUP BY ALL) USING (meter_id)
    LEFT JOIN tested USING (meter_id)
    LEFT JOIN thresholds USING (meter_id)
"""

DEDUPLICATED_READINGS = f"""
    SELECT meter_id, ts, {MEASURE_COLUMNS_SQL}, received_at, count(*) OVER (PARTITION BY meter_id, ts) AS n_copies
    FROM raw_power
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, ts
        ORDER BY received_at DESC, global_active_power DESC NULLS LAST, global_reactive_power DESC NULLS LAST,
            voltage DESC NULLS LAST, global_intensity DESC NULLS LAST,
            sub_1 DESC NULLS LAST, sub_2 DESC NULLS LAST, sub_3 DESC NULLS LAST
    ) = 1
"""

UPDATED_READINGS = f"WITH {MERGED_READINGS_CTES} SELECT * FROM merged"

REFRESHED_HOURS = f"""
    WITH {MERGED_READINGS_CTES}, readings AS (SELECT * FROM merged), {HOURLY_CTES}
    SELECT hourly.*, known.meter_id IS NULL AS is_new
    FROM hourly
    SEMI JOIN (SELECT meter_id, date_trunc('hour', ts) AS hour_ts FROM winners) USING (meter_id, hour_ts)
    LEFT JOIN (SELECT DISTINCT meter_id, date_trunc('hour', ts) AS hour_ts FROM raw_power) AS known
        USING (meter_id, hour_ts)
"""

REFRESHED_FEATURES = f"""
    WITH {MERGED_READINGS_CTES}, readings AS (SELECT * FROM merged), {HOURLY_CTES}, {FEATURE_CTES} SELECT * FROM features
"""

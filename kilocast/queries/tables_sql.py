"""DuckDB common table expressions (CTEs) shared by the reference queries in the other ``_sql`` modules.

They implement the definitions as directly as possible and share no code with the Spark operators. Everything
derives from a table named ``readings``, which each statement defines first.
"""

MEASURE_COLUMNS_SQL = "global_active_power, global_reactive_power, voltage, global_intensity, sub_1, sub_2, sub_3"

PARSED_LINES_CTES = rf"""
    split_lines AS (
        SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ';')] AS fields
        FROM meter_file_lines
        WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    ),
    checked_lines AS (
        SELECT *,
            CASE WHEN regexp_full_match(fields[1], '\d\d?/\d\d?/\d\d\d\d') AND fields[1] NOT LIKE '%/0000'
                 THEN try_strptime(fields[1], '%d/%m/%Y')::DATE END AS line_date,
            CASE WHEN regexp_full_match(fields[2], '\d\d?:\d\d?:\d\d?')
                 THEN try_strptime(fields[2], '%H:%M:%S')::TIME END AS line_time,
            [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND isfinite(try_cast(field AS DOUBLE))
                  THEN try_cast(field AS DOUBLE) END
             FOR field IN fields[3:9]] AS numbers
        FROM split_lines
    ),
    loaded_lines (file_id, meter_id, ts, {MEASURE_COLUMNS_SQL}) AS (
        SELECT file_id, meter_id, line_date + line_time,
               numbers[1], numbers[2], numbers[3], numbers[4], numbers[5], numbers[6], numbers[7]
        FROM checked_lines
        WHERE line_date + line_time IS NOT NULL
    )"""

MERGED_READINGS_CTES = f"""
    winners AS (
        SELECT meter_id, ts, {MEASURE_COLUMNS_SQL}, received_at, update_id
        FROM reading_updates
        WHERE meter_id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, update_id DESC) = 1
    ),
    merged AS (
        SELECT meter_id, ts, {MEASURE_COLUMNS_SQL}, received_at, NULL::BIGINT AS update_id
        FROM raw_power ANTI JOIN winners USING (meter_id, ts)
        UNION ALL
        SELECT * FROM winners
    )"""

HOURLY_CTES = """
    hourly AS (
        SELECT meter_id, date_trunc('hour', ts) AS hour_ts,
            avg(global_active_power) AS y_kw_mean,
            avg(global_reactive_power) AS react_power_kw_mean,
            avg(voltage) AS voltage_v_mean,
            avg(global_intensity) AS intensity_a_mean,
            sum(COLUMNS('^(sub_.)$')) AS '\\1_wh_obs',
            sum(COLUMNS('^(sub_.)$'))
                * if(count(global_active_power) > 10, 60 / count(global_active_power), NULL) AS '\\1_wh_est',
            count(*) AS n_minute_rows,
            count(global_active_power) AS n_nonempty_rows,
            (n_minute_rows = 60)::INTEGER AS is_full_hour,
            (n_nonempty_rows = 60)::INTEGER AS is_full_data_hour
        FROM readings
        GROUP BY meter_id, hour_ts
    ),
    numbered AS (
        SELECT *,
            row_number() OVER timeline AS row_num,
            count(*) OVER (PARTITION BY meter_id) AS total_rows,
            row_num <= total_rows * 4 // 5 AS before_cut,
            lag(y_kw_mean) OVER timeline AS previous_kw,
            lag(y_kw_mean IGNORE NULLS) OVER timeline AS last_known_kw
        FROM hourly
        WINDOW timeline AS (PARTITION BY meter_id ORDER BY hour_ts)
    ),
    split AS (
        SELECT meter_id, hour_ts, if(before_cut, 'train', 'test') AS subset, row_num, total_rows, y_kw_mean
        FROM numbered
        WHERE y_kw_mean IS NOT NULL OR NOT before_cut
    ),
    naive_forecasts AS (
        SELECT meter_id, model_name, hour_ts, pred_value
        FROM (SELECT * FROM numbered SEMI JOIN split USING (meter_id, hour_ts))
        UNPIVOT (pred_value FOR model_name IN (
            previous_kw AS baseline_lag1, last_known_kw AS baseline_ffill_lag1
        ))
    )"""

FEATURE_CTES = """
    derived AS (
        SELECT meter_id, hour_ts,
            60 - n_minute_rows AS minutes_missing,
            60 - n_nonempty_rows AS minutes_missing_power,
            if(y_kw_mean <> 0, react_power_kw_mean / y_kw_mean, NULL) AS react_ratio,
            voltage_v_mean * intensity_a_mean / 1000 AS kw_from_vi,
            sub_1_wh_obs + sub_2_wh_obs + sub_3_wh_obs AS sub_total_wh_obs,
            COLUMNS('^(sub_.)_wh_obs$') / nullif(sub_total_wh_obs, 0) AS '\\1_share',
            1000 * y_kw_mean - sub_total_wh_obs AS unmetered_wh_est,
            sub_1_wh_est + sub_2_wh_est + sub_3_wh_est AS sub_total_wh_est,
            COLUMNS('^(sub_.)_wh_est$') / nullif(sub_total_wh_est, 0) AS '\\1_share_est',
            1000 * y_kw_mean - sub_total_wh_est AS unmetered_wh_est_from_est
        FROM hourly
    ),
    predictors AS (
        SELECT * EXCLUDE (y_kw_mean, n_minute_rows, n_nonempty_rows, is_full_hour, is_full_data_hour)
            RENAME (meter_id AS earlier_meter, hour_ts AS earlier_hour)
        FROM hourly JOIN derived USING (meter_id, hour_ts)
    ),
    histories AS (
        SELECT meter_id, hour_ts, y_kw_mean,
            list(y_kw_mean) OVER (
                PARTITION BY meter_id ORDER BY hour_ts DESC ROWS BETWEEN 1 FOLLOWING AND 168 FOLLOWING
            ) AS earlier
        FROM hourly
    ),
    features AS (
        SELECT meter_id, hour_ts, y_kw_mean,
            hour(hour_ts)::INTEGER AS hour_of_day,
            dayofweek(hour_ts)::INTEGER AS day_of_week,
            month(hour_ts)::INTEGER AS month_of_year,
            (isodow(hour_ts) >= 6)::INTEGER AS is_weekend,
            earlier[1] AS y_kw_mean_lag1,
            earlier[2] AS y_kw_mean_lag2,
            earlier[24] AS y_kw_mean_lag24,
            earlier[168] AS y_kw_mean_lag168,
            list_avg(earlier[1:3]) AS y_kw_mean_roll3_lag1,
            list_avg(earlier[1:6]) AS y_kw_mean_roll6_lag1,
            list_avg(earlier[1:24]) AS y_kw_mean_roll24_lag1,
            list_avg(earlier) AS y_kw_mean_roll168_lag1,
            COLUMNS(predictors.* EXCLUDE (earlier_meter, earlier_hour)) AS '\\0_lag1'
        FROM histories ASOF LEFT JOIN predictors ON meter_id = earlier_meter AND hour_ts > earlier_hour
    )"""

LATEST_FORECASTS_CTE = """
    forecasts AS (
        SELECT * FROM model_predictions QUALIFY model_ver = max(model_ver) OVER (PARTITION BY model_name)
    )"""

# Residual, threshold, alert and incident CTEs. These require a table named ``forecasts``.
ERROR_CTES = """
    truth AS (
        SELECT *, y_kw_mean AS gt,
            max(hour_ts) FILTER (before_cut AND y_kw_mean IS NOT NULL)
                OVER (PARTITION BY meter_id) AS train_boundary,
            if(hour_ts <= train_boundary, 'train', 'test') AS subset
        FROM numbered
    ),
    residuals AS (
        SELECT model_name, meter_id, hour_ts, subset, gt, pred_value AS pred,
               gt - pred AS resid, abs(resid) AS abs_resid, resid * resid AS sq_resid
        FROM forecasts JOIN truth USING (meter_id, hour_ts)
    ),
    thresholds AS (
        SELECT model_name, meter_id, count(*) AS n_train, quantile_cont(abs_resid, 0.95::DOUBLE) AS threshold
        FROM residuals
        WHERE subset = 'train' AND gt IS NOT NULL
        GROUP BY ALL
    ),
    classified AS (
        SELECT residuals.*, threshold,
            CASE WHEN gt IS NULL THEN 2 WHEN abs_resid > threshold THEN 1 ELSE 0 END AS alert,
            lag(gt) OVER (PARTITION BY model_name, meter_id ORDER BY hour_ts) AS prev_gt
        FROM residuals LEFT JOIN thresholds USING (model_name, meter_id)
        WHERE subset = 'test'
    ),
    run_hours AS (
        SELECT *,
            hour_ts - to_hours(row_number() OVER (PARTITION BY model_name, meter_id, alert ORDER BY hour_ts))
                AS run
        FROM classified
    ),
    runs AS (
        SELECT model_name, alert, meter_id,
            row_number() OVER (PARTITION BY model_name, meter_id, alert ORDER BY run) AS incident_id,
            min(hour_ts) AS start_hour, max(hour_ts) AS end_hour, count(*) AS duration_hrs,
            avg(abs_resid) AS mean_abs_error, max(abs_resid) AS max_abs_error
        FROM run_hours
        GROUP BY model_name, meter_id, alert, run
    )"""

WITH_HOURLY = f"WITH readings AS (SELECT * FROM raw_power), {HOURLY_CTES}"
WITH_FEATURES = f"{WITH_HOURLY}, {FEATURE_CTES}"
WITH_ERRORS = f"{WITH_HOURLY}, {LATEST_FORECASTS_CTE}, {ERROR_CTES}"

"""DuckDB reference SQL for the exact (non-approximate) queries in ``kilocast.queries.alerting``."""

from kilocast.queries.tables_sql import WITH_ERRORS

_WITH_ALERTS = f"""
    {WITH_ERRORS},
    alert_hours AS (SELECT * FROM run_hours WHERE model_name = 'gbt_mae'),
    incidents AS (SELECT * EXCLUDE (model_name, alert) FROM runs WHERE model_name = 'gbt_mae' AND alert = 1),
    contexts AS (
        SELECT meter_id, start_hour, duration_hrs, mean_abs_error, max_abs_error,
            gt, pred, resid, prev_gt, gt - prev_gt AS delta_gt
        FROM incidents JOIN alert_hours USING (meter_id)
        WHERE hour_ts = start_hour
    )"""


def _round_half_even_sql(value: str, decimals: int) -> str:
    """Return SQL that rounds a double half to even by its shortest decimal form, so 0.0125 is an exact tie."""
    scaled = f"({value})::VARCHAR::DECIMAL(32, 20) * {10**decimals}"
    is_half = f"{scaled} - floor({scaled}) = 0.5"
    return f"if({is_half}, floor({scaled}) + floor({scaled}) % 2, round({scaled}))::DOUBLE / {10**decimals}"


ALERT_SUMMARY = f"""
    {_WITH_ALERTS}
    SELECT meter_id, model_name, 0.95::DOUBLE AS alert_quantile,
        count(*) AS n_test, count(gt) AS n_labelled, n_test - n_labelled AS n_missing_gt,
        {_round_half_even_sql("n_missing_gt / n_test", 4)} AS missing_gt_rate,
        count(*) FILTER (alert = 1) AS n_alerts,
        {_round_half_even_sql("n_alerts / nullif(n_labelled, 0)", 4)} AS alert_rate,
        {_round_half_even_sql("max(threshold)", 3)} AS threshold,
        {_round_half_even_sql("avg(abs_resid) FILTER (alert = 1)", 3)} AS mean_error_alerts,
        {_round_half_even_sql("avg(abs_resid)", 3)} AS mean_error_test,
        {_round_half_even_sql("quantile_cont(abs_resid, 0.95::DOUBLE)", 3)} AS q95_error_test,
        {_round_half_even_sql("max(abs_resid)", 3)} AS max_error_test
    FROM alert_hours
    GROUP BY meter_id, model_name
"""

ALERT_THRESHOLDS = f"{WITH_ERRORS} SELECT * FROM thresholds"

CLASSIFIED_HOURS = f"""
    {_WITH_ALERTS} SELECT meter_id, hour_ts, gt, pred, abs_resid, threshold, alert FROM alert_hours
"""

ALERT_STATUS_COUNTS = f"""
    {WITH_ERRORS}
    SELECT model_name, status AS alert, count(*) FILTER (hours.alert = status) AS n_hours
    FROM (SELECT *, unnest([0, 1, 2]) AS status FROM classified) AS hours
    GROUP BY model_name, status
"""

ALERT_INCIDENTS = f"{_WITH_ALERTS} SELECT * FROM incidents"

INCIDENT_DURATIONS = f"""
    {_WITH_ALERTS}
    SELECT duration_hrs, count(*) AS n_incidents, {_round_half_even_sql("count(*) / sum(count(*)) OVER ()", 3)} AS share
    FROM incidents
    GROUP BY duration_hrs
"""

INCIDENT_CONTEXT = f"{_WITH_ALERTS} SELECT * FROM contexts"

TOP_INCIDENTS = f"""
    {_WITH_ALERTS}
    SELECT (row_number() OVER (ORDER BY max_abs_error DESC, meter_id, start_hour))::INTEGER AS error_rank, *
    FROM contexts
    QUALIFY error_rank <= 10
"""

MISSING_DATA_GAPS = f"""
    {WITH_ERRORS}
    SELECT meter_id, incident_id, start_hour, end_hour, duration_hrs
    FROM runs
    WHERE model_name = 'gbt_mae' AND alert = 2
"""

ALERT_QUANTILE_SWEEP = f"""
    {WITH_ERRORS},
    levels AS (
        SELECT model_name, meter_id, unnest([0.9, 0.95, 0.99]::DOUBLE[]) AS alert_quantile,
            unnest(quantile_cont(abs_resid, [0.9, 0.95, 0.99]::DOUBLE[])) AS level
        FROM residuals
        WHERE subset = 'train' AND gt IS NOT NULL
        GROUP BY model_name, meter_id
    ),
    scored AS (
        SELECT *, abs_resid > level AS is_alert,
            hour_ts - to_hours(
                row_number() OVER (PARTITION BY model_name, meter_id, alert_quantile, is_alert ORDER BY hour_ts)
            ) AS run
        FROM residuals JOIN levels USING (model_name, meter_id)
        WHERE subset = 'test' AND gt IS NOT NULL
    )
    SELECT model_name, alert_quantile, count(*) AS n_scored, count(*) FILTER (is_alert) AS n_alerts,
        n_alerts / n_scored AS alert_rate, count(DISTINCT (meter_id, run)) FILTER (is_alert) AS n_incidents
    FROM scored
    GROUP BY model_name, alert_quantile
"""

FLEET_ALERT_HOURS = f"""
    {_WITH_ALERTS}
    SELECT hour_ts, count(*) AS n_meters,
        count(*) FILTER (alert = 0) AS n_normal,
        count(*) FILTER (alert = 1) AS n_alerts,
        count(*) FILTER (alert = 2) AS n_missing_gt,
        count(*) FILTER (alert = 1 AND gt > pred) AS n_above,
        n_alerts / nullif(count(gt), 0) AS alert_rate
    FROM alert_hours
    GROUP BY hour_ts
"""

INCIDENT_SUBMETER_BREAKDOWN = f"""
    {_WITH_ALERTS},
    estimated AS (SELECT * FROM hourly WHERE sub_1_wh_est + sub_2_wh_est + sub_3_wh_est IS NOT NULL)
    SELECT meter_id, min(hour_ts) AS start_hour, count(*) AS duration_hrs, 1000 * sum(resid) AS excess_wh,
        count(sub_1_wh_est) AS n_estimated_hours,
        sum(sub_1_wh_est) AS sub_1_wh, sum(sub_2_wh_est) AS sub_2_wh, sum(sub_3_wh_est) AS sub_3_wh,
        sum(1000 * y_kw_mean - sub_1_wh_est - sub_2_wh_est - sub_3_wh_est) AS unmetered_wh
    FROM alert_hours LEFT JOIN estimated USING (meter_id, hour_ts)
    WHERE alert = 1
    GROUP BY meter_id, run
"""

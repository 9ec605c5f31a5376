"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``kilocast.queries.profiling``."""

from kilocast.queries.tables_sql import MEASURE_COLUMNS_SQL

_EMPTY_RATE_SQL = """
    count(*) AS n_rows, count(*) - count(global_active_power) AS n_empty, n_empty / n_rows AS empty_rate"""

_SUMMARY_STATS_SQL = """
    count(value) AS n, count(*) - count(value) AS n_null,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max_value"""

READING_PROFILE = f"""
    SELECT meter_id, count(*) AS n_rows, min(ts) AS min_time, max(ts) AS max_time,
        count(DISTINCT ts) AS n_distinct_timestamps,
        n_rows - n_distinct_timestamps AS duplicate_diff,
        date_sub('minute', min_time, max_time) + 1 AS n_minutes_grid,
        n_rows - n_minutes_grid AS grid_diff,
        count(*) FILTER (n_present = 0) AS fully_empty,
        count(*) FILTER (n_present NOT IN (0, 7)) AS partially_empty,
        count(*) FILTER (n_present = 7) AS fully_filled,
        count(*) - count(global_active_power) AS n_null_target
    FROM (SELECT *, list_count([{MEASURE_COLUMNS_SQL}]) AS n_present FROM raw_power)
    GROUP BY meter_id
"""

MONTHLY_EMPTY_RATE = f"""
    SELECT meter_id, date_trunc('month', ts)::DATE AS month_start,
        (row_number() OVER (PARTITION BY meter_id ORDER BY month_start))::INTEGER AS period_no, {_EMPTY_RATE_SQL}
    FROM raw_power
    GROUP BY meter_id, month_start
"""

DAILY_EMPTY_RATE = f"""
    SELECT meter_id, ts::DATE AS reading_date,
        (row_number() OVER (PARTITION BY meter_id ORDER BY reading_date))::INTEGER AS period_no, {_EMPTY_RATE_SQL}
    FROM raw_power
    GROUP BY meter_id, reading_date
"""

_DAY_COLUMNS = ", ".join(
    f"avg(is_empty) FILTER (day(ts) = {day}) AS day_{day:02d}" for day in range(1, 32)
)
EMPTY_RATE_MATRIX = f"""
    SELECT date_trunc('month', ts)::DATE AS month_start, {_DAY_COLUMNS}
    FROM (SELECT ts, (global_active_power IS NULL)::INTEGER AS is_empty FROM raw_power)
    GROUP BY month_start
"""

REPEATED_TIMESTAMPS = f"""
    SELECT meter_id, ts, count(*) AS n_rows, count(DISTINCT [{MEASURE_COLUMNS_SQL}]) AS n_variants,
        min(global_active_power) AS min_kw, max(global_active_power) AS max_kw,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM raw_power
    GROUP BY meter_id, ts
    HAVING count(*) > 1
"""

MINUTE_GRID_GAPS = """
    SELECT meter_id,
        lag(present) OVER (PARTITION BY meter_id ORDER BY present) + INTERVAL 1 MINUTE AS gap_start,
        present - INTERVAL 1 MINUTE AS gap_end,
        date_diff('minute', gap_start, present) AS n_minutes
    FROM (SELECT DISTINCT meter_id, date_trunc('minute', ts) AS present FROM raw_power)
    QUALIFY n_minutes > 0
"""

EMPTY_READING_RUNS = """
    WITH empty_minutes AS (
        SELECT meter_id, date_trunc('minute', ts) AS minute_ts, count(*) AS n_rows,
            minute_ts - to_minutes(row_number() OVER (PARTITION BY meter_id ORDER BY minute_ts)) AS run
        FROM raw_power
        GROUP BY meter_id, minute_ts
        HAVING count(global_active_power) = 0
    )
    SELECT meter_id, min(minute_ts) AS run_start, max(minute_ts) AS run_end,
        count(*) AS n_minutes, sum(n_rows)::BIGINT AS n_rows
    FROM empty_minutes
    GROUP BY meter_id, run
"""

ACTIVE_POWER_SUMMARY = f"""
    SELECT meter_id, {_SUMMARY_STATS_SQL}
    FROM (SELECT meter_id, global_active_power AS value FROM raw_power)
    GROUP BY meter_id
"""

FLEET_MEASURE_SUMMARY = f"""
    SELECT measure_name, {_SUMMARY_STATS_SQL}
    FROM raw_power UNPIVOT INCLUDE NULLS (value FOR measure_name IN ({MEASURE_COLUMNS_SQL}))
    GROUP BY measure_name
"""

ACTIVE_POWER_HISTOGRAM = """
    WITH measured AS (
        SELECT global_active_power AS kw,
            if(min(kw) OVER () = max(kw) OVER (), 0.5, 0) AS margin,
            min(kw) OVER () - margin AS low, max(kw) OVER () + margin AS high,
            least(floor(100 * (kw - low) / (high - low)), 99) AS bin_no
        FROM raw_power
        WHERE kw IS NOT NULL
    ),
    bins AS (SELECT unnest(range(100)) AS bin_no, * FROM (SELECT DISTINCT low, high FROM measured))
    SELECT bin_no::INTEGER AS bin_no,
        low + bin_no * (high - low) / 100 AS lower_edge,
        low + (bin_no + 1) * (high - low) / 100 AS upper_edge,
        count(kw) AS n
    FROM bins LEFT JOIN measured USING (bin_no, low, high)
    GROUP BY ALL
"""

HOUR_OF_DAY_PROFILE = """
    SELECT meter_id, hour(ts)::INTEGER AS hour_of_day,
        count(global_active_power) AS n_readings, avg(global_active_power) AS avg_power
    FROM raw_power
    GROUP BY ALL
"""

TWO_LOAD_LEVELS = """
    WITH RECURSIVE loads AS (
        SELECT meter_id, global_active_power AS kw, count(*) AS n FROM raw_power WHERE kw IS NOT NULL GROUP BY ALL
    ),
    steps (meter_id, step, low_kw, high_kw, split_kw, n_low, n_high) AS (
        SELECT meter_id, 0, NULL::DOUBLE, NULL::DOUBLE, sum(kw * n) / sum(n), 0::BIGINT, 0::BIGINT
        FROM loads
        GROUP BY meter_id
        HAVING count(*) > 1
        UNION ALL
        SELECT meter_id, step + 1,
            sum(kw * n) FILTER (is_low) / sum(n) FILTER (is_low) AS low_mean,
            sum(kw * n) FILTER (NOT is_low) / sum(n) FILTER (NOT is_low) AS high_mean,
            (low_mean + high_mean) / 2, sum(n) FILTER (is_low), sum(n) FILTER (NOT is_low)
        FROM (SELECT *, kw <= split_kw + 1e-9 AS is_low FROM steps JOIN loads USING (meter_id))
        GROUP BY meter_id, step, n_low
        HAVING sum(n) FILTER (is_low) <> n_low
    )
    SELECT * EXCLUDE (step) FROM steps QUALIFY step = max(step) OVER (PARTITION BY meter_id)
"""

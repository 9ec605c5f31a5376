"""DuckDB SQL equivalents of the queries in ``kilocast.queries.preparation``."""

from kilocast.queries.tables_sql import (
    FEATURE_CTES,
    HOURLY_CTES,
    WITH_FEATURES,
    WITH_HOURLY,
)

_FEATURE_LIST = (
    "list_value(*COLUMNS(features.* EXCLUDE (meter_id, hour_ts, y_kw_mean)))"
)

HOURLY_ROLLUP = f"{WITH_HOURLY} SELECT * FROM hourly"

HOURLY_DERIVED_MEASURES = f"{WITH_FEATURES} SELECT * FROM derived"

FEATURE_TABLE = f"{WITH_FEATURES} SELECT * FROM features"

CLOCK_TIME_HISTORY = f"""
    {WITH_HOURLY},
    grid AS (
        SELECT meter_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
        FROM hourly
        GROUP BY meter_id
    ),
    filled AS (
        SELECT meter_id, hour_ts, n_minute_rows IS NOT NULL AS has_rows, y_kw_mean,
            list(y_kw_mean) OVER (
                PARTITION BY meter_id ORDER BY hour_ts DESC ROWS BETWEEN 1 FOLLOWING AND 168 FOLLOWING
            ) AS earlier
        FROM grid LEFT JOIN hourly USING (meter_id, hour_ts)
    )
    SELECT * EXCLUDE (earlier),
        earlier[1] AS lag_1h, earlier[2] AS lag_2h, earlier[24] AS lag_24h, earlier[168] AS lag_168h,
        list_avg(earlier[1:3]) AS roll_3h, list_avg(earlier[1:6]) AS roll_6h,
        list_avg(earlier[1:24]) AS roll_24h, list_avg(earlier) AS roll_168h
    FROM filled
"""

LAG_ALIGNMENT_AUDIT = f"""
    {WITH_HOURLY},
    reaches AS (
        SELECT later.meter_id, lag_rows, date_diff('hour', earlier.hour_ts, later.hour_ts) AS hours_back
        FROM (SELECT *, unnest([1, 2, 24, 168]) AS lag_rows FROM numbered) AS later
        LEFT JOIN numbered AS earlier
            ON earlier.meter_id = later.meter_id AND earlier.row_num = later.row_num - lag_rows
    )
    SELECT meter_id, lag_rows, count(hours_back) AS n_with_lag,
        count(*) FILTER (hours_back > lag_rows) AS n_misaligned, max(hours_back) AS max_hours_back
    FROM reaches
    GROUP BY ALL
"""

NEXT_HOUR_FEATURES = f"""
    WITH readings AS (
        SELECT * FROM raw_power
        UNION ALL BY NAME
        SELECT meter_id, max(ts) + INTERVAL 1 HOUR AS ts FROM raw_power GROUP BY meter_id
    ), {HOURLY_CTES}, {FEATURE_CTES}
    SELECT * EXCLUDE (y_kw_mean) FROM features QUALIFY hour_ts = max(hour_ts) OVER (PARTITION BY meter_id)
"""

TRAIN_TEST_SPLIT = f"{WITH_HOURLY} SELECT * FROM split"

FLEET_TIME_SPLIT = f"""
    {WITH_HOURLY},
    calendar AS (SELECT list(DISTINCT hour_ts ORDER BY hour_ts) AS fleet_hours FROM hourly),
    with_cut AS (SELECT *, (SELECT fleet_hours[len(fleet_hours) * 4 // 5] FROM calendar) AS cut_hour FROM hourly)
    SELECT meter_id, hour_ts, if(hour_ts <= cut_hour, 'train', 'test') AS subset, cut_hour, y_kw_mean
    FROM with_cut
    WHERE subset = 'test' OR y_kw_mean IS NOT NULL
"""

TIME_SERIES_FOLDS = f"""
    {WITH_HOURLY},
    train AS (
        SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY hour_ts) AS train_pos,
            count(*) OVER (PARTITION BY meter_id) AS n, n // 6 AS fold_size
        FROM split
        WHERE subset = 'train'
    )
    SELECT meter_id, fold_no, hour_ts, train_pos,
        if(train_pos <= n - (5 - fold_no) * fold_size, 'fit', 'eval') AS fold_role
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no FROM train)
    WHERE fold_size > 0 AND train_pos <= n - (4 - fold_no) * fold_size
"""

FLEET_TIME_FOLDS = f"""
    WITH train AS (
        SELECT *, dense_rank() OVER (ORDER BY hour_ts) AS hour_no FROM ({FLEET_TIME_SPLIT}) WHERE subset = 'train'
    ),
    sized AS (SELECT *, max(hour_no) OVER () AS n, n // 6 AS fold_size FROM train)
    SELECT meter_id, fold_no, hour_ts, if(hour_no <= n - (5 - fold_no) * fold_size, 'fit', 'eval') AS fold_role
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no FROM sized)
    WHERE fold_size > 0 AND hour_no <= n - (4 - fold_no) * fold_size
"""

TRAIN_BOUNDARIES = f"""
    {WITH_HOURLY}
    SELECT meter_id, max(hour_ts) FILTER (subset = 'train') AS train_boundary FROM split GROUP BY meter_id
"""

TRAIN_TEST_DRIFT = f"""
    {WITH_FEATURES},
    numbers AS (
        SELECT subset, COLUMNS(features.* EXCLUDE (meter_id, hour_ts))::DOUBLE
        FROM (SELECT meter_id, hour_ts, subset FROM split) JOIN features USING (meter_id, hour_ts)
    ),
    stacked AS (FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (subset))))),
    shares AS (
        SELECT column_name, x,
            sum((subset = 'train')::INT) OVER up_to / nullif(sum((subset = 'train')::INT) OVER whole, 0)
                - sum((subset = 'test')::INT) OVER up_to / nullif(sum((subset = 'test')::INT) OVER whole, 0) AS gap
        FROM stacked
        WHERE x IS NOT NULL
        WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
    ),
    gaps AS (
        SELECT stacked.column_name, max(abs(gap)) AS max_share_gap
        FROM stacked ASOF JOIN shares ON stacked.column_name = shares.column_name AND stacked.x + 1e-9 >= shares.x
        GROUP BY ALL
    ),
    described AS (
        PIVOT (SELECT *, CASE WHEN x IS NULL THEN 1 END AS absent FROM stacked) ON subset IN ('train', 'test')
        USING count(x) AS n, count(absent) AS n_null, avg(x) AS mean, stddev_samp(x) AS std,
            min(x) AS min, max(x) AS max
        GROUP BY column_name
    )
    FROM described LEFT JOIN gaps USING (column_name)
"""

MODEL_INPUT_VECTORS = f"""
    {WITH_FEATURES},
    listed AS (SELECT meter_id, hour_ts, {_FEATURE_LIST} AS inputs FROM features)
    SELECT meter_id, hour_ts, subset, y_kw_mean,
        [coalesce(input, -1e30) FOR input IN inputs] AS features,
        [(input IS NULL)::INTEGER FOR input IN inputs] AS missing_flags,
        (35 - list_count(inputs))::INTEGER AS n_missing
    FROM split JOIN listed USING (meter_id, hour_ts)
"""

FORECAST_TABLE_SUMMARY = f"""
    {WITH_FEATURES},
    listed AS (SELECT meter_id, hour_ts, {_FEATURE_LIST} AS inputs FROM features)
    SELECT meter_id, count(*) AS n_hours, sum(n_minute_rows)::BIGINT AS n_readings,
        count(*) FILTER (list_count(inputs) = 35) AS n_complete,
        count(*) FILTER (subset = 'train') AS n_train,
        count(*) FILTER (subset = 'test') AS n_test,
        count(*) FILTER (subset = 'test' AND split.y_kw_mean IS NULL) AS n_test_unlabelled,
        max(hour_ts) FILTER (subset = 'train') AS last_train_hour,
        min(hour_ts) FILTER (subset = 'test') AS first_test_hour,
        avg(split.y_kw_mean) FILTER (subset = 'train') AS train_mean_kw,
        avg(split.y_kw_mean) FILTER (subset = 'test') AS test_mean_kw
    FROM hourly JOIN listed USING (meter_id, hour_ts) LEFT JOIN split USING (meter_id, hour_ts)
    GROUP BY meter_id
"""

LOAD_SHAPE_BY_SUBSET = f"""
    {WITH_FEATURES}
    SELECT subset, is_weekend, hour_of_day, count(*) AS n_hours, count(DISTINCT meter_id) AS n_meters,
        avg(hourly.y_kw_mean) AS mean_kw, avg(y_kw_mean_lag1) AS mean_previous_kw
    FROM split JOIN features USING (meter_id, hour_ts) JOIN hourly USING (meter_id, hour_ts)
    WHERE n_nonempty_rows > 10
    GROUP BY ALL
"""

"""Column names and schemas of the tables that the jobs read and write.

All timestamps are timezone-naive (``timestamp_ntz``). Missing measures are null, never NaN.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

READING_KEY = ["meter_id", "ts"]
HOUR_KEY = ["meter_id", "hour_ts"]

# The seven measures of a reading. Units, in order: kW, kW, volts, amperes, and Wh for the three sub-meters.
POWER = "global_active_power"
SUB_METERS = ["sub_1", "sub_2", "sub_3"]
MEASURES = [POWER, "global_reactive_power", "voltage", "global_intensity", *SUB_METERS]

# Forecast target: mean active power per clock hour, in kW.
TARGET = "y_kw_mean"

HOURLY_MEANS = [TARGET, "react_power_kw_mean", "voltage_v_mean", "intensity_a_mean"]
OBSERVED_ENERGY = [f"{sub}_wh_obs" for sub in SUB_METERS]
ESTIMATED_ENERGY = [f"{sub}_wh_est" for sub in SUB_METERS]
OBSERVED_SHARES = [f"{sub}_share" for sub in SUB_METERS]
ESTIMATED_SHARES = [f"{sub}_share_est" for sub in SUB_METERS]
MISSING_MINUTES = ["minutes_missing", "minutes_missing_power"]
DERIVED_MEASURES = [
    *MISSING_MINUTES,
    "react_ratio",
    "kw_from_vi",
    "sub_total_wh_obs",
    *OBSERVED_SHARES,
    "unmetered_wh_est",
    "sub_total_wh_est",
    *ESTIMATED_SHARES,
    "unmetered_wh_est_from_est",
]

# The 35 model features. Target lags are keyed by offset and rolling means by window size, both in hourly rows.
CALENDAR_FEATURES = ["hour_of_day", "day_of_week", "month_of_year", "is_weekend"]
TARGET_LAGS = {offset: f"{TARGET}_lag{offset}" for offset in (1, 2, 24, 168)}
ROLLING_MEANS = {
    window_size: f"{TARGET}_roll{window_size}_lag1" for window_size in (3, 6, 24, 168)
}
PREDICTOR_LAGS = {
    name: f"{name}_lag1"
    for name in (
        *HOURLY_MEANS[1:],
        *OBSERVED_ENERGY,
        *ESTIMATED_ENERGY,
        *DERIVED_MEASURES,
    )
}
HISTORY_FEATURES = [*TARGET_LAGS.values(), *ROLLING_MEANS.values()]
FEATURE_NAMES = [*CALENDAR_FEATURES, *HISTORY_FEATURES, *PREDICTOR_LAGS.values()]
HISTORY_ROWS = max(*TARGET_LAGS, *ROLLING_MEANS)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


READINGS_SCHEMA = build_schema(
    meter_id=BIGINT, ts=TIMESTAMP_NTZ, **dict.fromkeys(MEASURES, DOUBLE)
)
RECEIVED_READINGS_SCHEMA = build_schema(READINGS_SCHEMA, received_at=TIMESTAMP_NTZ)
READING_UPDATES_SCHEMA = build_schema(RECEIVED_READINGS_SCHEMA, update_id=BIGINT)
# Stored readings record their provenance: the update that wrote them or the file they were loaded from.
STORED_READINGS_SCHEMA = build_schema(READING_UPDATES_SCHEMA, file_id=BIGINT)

FILE_LINES_SCHEMA = build_schema(
    file_id=BIGINT, meter_id=BIGINT, line_no=BIGINT, line_text=STRING
)

# Logger file format: field separator, missing value marker and header fields.
FIELD_SEPARATOR = ";"
MISSING_VALUE_MARKER = "?"
TEXT_FIELDS = [
    "Date",
    "Time",
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
]

METER_HOURS_SCHEMA = build_schema(meter_id=BIGINT, hour_ts=TIMESTAMP_NTZ)
HOURLY_SCHEMA = build_schema(
    METER_HOURS_SCHEMA,
    **dict.fromkeys([*HOURLY_MEANS, *OBSERVED_ENERGY, *ESTIMATED_ENERGY], DOUBLE),
    n_minute_rows=BIGINT,
    n_nonempty_rows=BIGINT,
    is_full_hour=INT,
    is_full_data_hour=INT,
)
FEATURES_SCHEMA = build_schema(
    METER_HOURS_SCHEMA,
    y_kw_mean=DOUBLE,
    **dict.fromkeys(CALENDAR_FEATURES, INT),
    **dict.fromkeys(HISTORY_FEATURES, DOUBLE),
    **{
        lag_name: BIGINT if name in MISSING_MINUTES else DOUBLE
        for name, lag_name in PREDICTOR_LAGS.items()
    },
)

PREDICTIONS_SCHEMA = build_schema(
    meter_id=BIGINT,
    model_name=STRING,
    model_ver=BIGINT,
    hour_ts=TIMESTAMP_NTZ,
    pred_value=DOUBLE,
)
# Stored forecasts record the ID of the submitted batch they came from, if any.
STORED_PREDICTIONS_SCHEMA = build_schema(PREDICTIONS_SCHEMA, batch_id=BIGINT)
PREDICTION_BATCHES_SCHEMA = build_schema(
    batch_id=BIGINT, model_name=STRING, submitted_at=TIMESTAMP_NTZ
)
PREDICTION_BATCH_ROWS_SCHEMA = build_schema(
    batch_id=BIGINT, meter_id=BIGINT, hour_text=STRING, pred_value=DOUBLE
)

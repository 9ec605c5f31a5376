"""Queries that prepare model input from readings: hourly rollups, features, train/test splits and folds."""

from pyspark.sql import DataFrame, SparkSession

from kilocast.models.inputs import with_input_arrays
from kilocast.operators import drift, features, rollup, splits
from kilocast.plans import build
from kilocast.queries import tables
from kilocast.schemas import DERIVED_MEASURES, FEATURE_NAMES, HOUR_KEY, TARGET
from kilocast.sources.scratch import materialize
from kilocast.sources.warehouse import Warehouse

# Compare the daily load shape of the train and test sets, using only hours with enough non-empty readings.
LOAD_SHAPE_BY_SUBSET = """
    WITH both_subsets AS (
        SELECT 'train' AS subset, * FROM power_features_train
        UNION ALL
        SELECT 'test' AS subset, * FROM power_features_test
    )
    SELECT subset, is_weekend, hour_of_day,
           count(*) AS n_hours,
           count(DISTINCT meter_id) AS n_meters,
           avg(y_kw_mean) AS mean_kw,
           avg(y_kw_mean_lag1) AS mean_previous_kw
    FROM both_subsets
    LEFT SEMI JOIN (SELECT * FROM power_hourly WHERE n_nonempty_rows > :readings_above)
        USING (meter_id, hour_ts)
    GROUP BY subset, is_weekend, hour_of_day
"""


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute readings to hourly mean power, sub-meter energy and coverage."""
    return tables.hourly(spark, data_dir)


def hourly_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's missing minutes, derived electrical quantities, sub-meter shares and unmetered energy."""
    return rollup.with_derived_measures(tables.hourly(spark, data_dir)).select(
        *HOUR_KEY, *DERIVED_MEASURES
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly target with its 35 calendar, lag and rolling features."""
    return tables.features(spark, data_dir)


def clock_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target lags and rolling means on a gap-filled hourly grid."""
    return features.clock_time_history(tables.targets(spark, data_dir))


def lag_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where missing hours cause row-based lag features to look back further than their nominal offset."""
    return features.lag_alignment_audit(tables.targets(spark, data_dir))


def next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature row for the hour after each meter's latest reading."""
    return features.next_hour_features(tables.hourly(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's hours chronologically into train (first 80%) and test sets."""
    split_df = splits.train_test_split(tables.targets(spark, data_dir))
    return split_df.select(*HOUR_KEY, "subset", "row_num", "total_rows", TARGET)


def fleet_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split into train and test sets at a single fleet-wide cutoff timestamp."""
    split_df = splits.fleet_time_split(materialize(tables.targets(spark, data_dir)))
    return split_df.select(*HOUR_KEY, "subset", "cut_hour", TARGET)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each meter's training hours to five expanding-window cross-validation folds."""
    folds_df = splits.with_eval_fold(
        splits.train_test_split(tables.targets(spark, data_dir))
    )
    return splits.explode_folds(folds_df).select(
        "meter_id", "fold_no", "hour_ts", "train_pos", "fold_role"
    )


def fleet_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the fleet-wide split's training hours to five expanding-window folds, with cutoffs shared by all meters."""
    folds_df = splits.with_fleet_eval_fold(
        splits.fleet_time_split(materialize(tables.targets(spark, data_dir)))
    )
    return splits.explode_folds(folds_df).select(
        "meter_id", "fold_no", "hour_ts", "fold_role"
    )


def train_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's last training hour; forecasts for later hours belong to the test set."""
    return splits.train_boundaries(tables.targets(spark, data_dir))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the target and each feature between the train and test sets, across all meters."""
    split_df = materialize(splits.train_test_split(tables.features(spark, data_dir)))
    return drift.subset_drift(split_df, [TARGET, *FEATURE_NAMES])


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble train and test features into numeric arrays, flagging missing values instead of dropping rows."""
    inputs_df = with_input_arrays(
        splits.train_test_split(tables.features(spark, data_dir))
    )
    return inputs_df.select(
        *HOUR_KEY, "subset", TARGET, "features", "missing_flags", "n_missing"
    )


def build_forecast_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the tables needed for training, and return a per-meter summary of the stored data."""
    build.build_forecast_tables(
        Warehouse.temporary(spark), tables.readings(spark, data_dir)
    )
    return build.table_summary(spark)


def sql_over_forecast_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the forecast tables as views, and compare the train and test load shapes in SQL."""
    hourly_df = materialize(tables.hourly(spark, data_dir))
    build.register_views(
        tables.readings(spark, data_dir), hourly_df, features.feature_table(hourly_df)
    )
    return build.run_select(
        spark,
        LOAD_SHAPE_BY_SUBSET,
        {"readings_above": rollup.ESTIMATION_THRESHOLD_READINGS},
    )

"""Queries that profile the data quality and distribution of the minute readings."""

from pyspark.sql import DataFrame, SparkSession

from kilocast.operators import distribution, gaps, quality, repair
from kilocast.plans.reports import build_profile_report
from kilocast.queries import tables
from kilocast.sources.warehouse import Warehouse


def _load_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.per_reading_counts(tables.readings(spark, data_dir))


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile report, and return each meter's time range, duplicates, gaps and missing values."""
    return build_profile_report(
        Warehouse.temporary(spark), tables.readings(spark, data_dir)
    )["reading_profile"]


def monthly_empty_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of empty readings per meter and month."""
    return quality.monthly_empty_rate(_load_reading_counts(spark, data_dir))


def daily_empty_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of empty readings per meter and day."""
    return quality.daily_empty_rate(_load_reading_counts(spark, data_dir))


def empty_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the fleet-wide fraction of empty readings into one row per month and one column per day."""
    return quality.empty_rate_matrix(_load_reading_counts(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of meters, readings and meter-hours per month."""
    return quality.approx_distinct_readings(tables.readings(spark, data_dir))


def repeated_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's duplicate timestamps, distinguishing exact duplicates from conflicting values."""
    return repair.find_duplicate_timestamps(tables.readings(spark, data_dir))


def minute_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each meter's minute-level time series."""
    return gaps.minute_grid_gaps(tables.readings(spark, data_dir))


def empty_reading_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a meter kept sending readings with null active power."""
    return gaps.empty_reading_runs(tables.readings(spark, data_dir))


def describe_active_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each meter's active power, with exact quartiles."""
    return distribution.describe(
        distribution.power_counts(tables.readings(spark, data_dir))
    )


def describe_fleet_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide summary statistics of all seven measures, with exact quartiles."""
    return distribution.describe_fleet_measures(tables.readings(spark, data_dir))


def active_power_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fleet-wide histogram of active power with 100 equal-width bins."""
    return distribution.active_power_histogram(tables.readings(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily load shape as mean active power by hour of day."""
    return quality.hour_of_day_profile(_load_reading_counts(spark, data_dir))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fleet-wide active power quantiles for each hour of day."""
    return distribution.approx_power_quantiles(tables.readings(spark, data_dir))


def two_load_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each meter's active power into low and high load levels, the two modes of its distribution."""
    return distribution.cluster_load_levels(tables.readings(spark, data_dir))

"""Accessors for the input tables in a data directory and the derived tables shared by many queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kilocast.operators.features import feature_table
from kilocast.operators.residuals import latest_residuals
from kilocast.operators.rollup import hourly_rollup, hourly_targets
from kilocast.sources.inputs import read_input


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw readings."""
    return read_input(spark, data_dir, "raw_power")


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the logger files pending ingestion."""
    return read_input(spark, data_dir, "meter_file_lines")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late and corrected readings that have not been applied yet."""
    return read_input(spark, data_dir, "reading_updates")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecasts for all models and versions."""
    return read_input(spark, data_dir, "model_predictions")


def batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the submitted forecast batches and their unvalidated rows."""
    return read_input(spark, data_dir, "prediction_batches"), read_input(
        spark, data_dir, "prediction_batch_rows"
    )


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean active power per meter and hour."""
    return hourly_targets(readings(spark, data_dir))


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hourly rollup of the readings."""
    return hourly_rollup(readings(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table built from the hourly rollup."""
    return feature_table(hourly(spark, data_dir))


def residuals(
    spark: SparkSession, data_dir: str, models: Sequence[str] | None = None
) -> DataFrame:
    """Return the residuals for the latest version of each model in ``models`` (default: all models)."""
    return latest_residuals(
        predictions(spark, data_dir), targets(spark, data_dir), models
    )

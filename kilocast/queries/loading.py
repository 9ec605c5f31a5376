"""Queries that ingest meter logger files, then deduplicate and update the loaded readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.operators import ingest, repair
from kilocast.plans import build, end_to_end, load, refresh
from kilocast.queries import tables
from kilocast.schemas import HOUR_KEY, READING_UPDATES_SCHEMA, READINGS_SCHEMA
from kilocast.session import SMALL_TASK_SETTINGS, session_with_defaults
from kilocast.sources.meter_files import restore_meter_files
from kilocast.sources.scratch import create_scratch_folder
from kilocast.sources.warehouse import Warehouse


def _restore_input_files(spark: SparkSession, data_dir: str) -> str:
    path = (create_scratch_folder(spark, "files") / "files").path
    restore_meter_files(tables.file_lines(spark, data_dir), path)
    return path


def create_hourly_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with the readings from ``data_dir`` and their hourly rollup."""
    warehouse = Warehouse.temporary(spark)
    build.build_hourly(
        warehouse, warehouse.readings.replace(tables.readings(spark, data_dir))
    )
    return warehouse


def ingest_meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loggers' text files into a typed table of minute readings, and return that table."""
    warehouse = Warehouse.temporary(spark)
    load.load_meter_files(warehouse, _restore_input_files(spark, data_dir))
    return warehouse.readings.read().select(*READINGS_SCHEMA.names)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file ingestion statistics: lines read, dropped and inserted, and the time range covered."""
    return ingest.ingest_audit(tables.file_lines(spark, data_dir))


def quarantine_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that ingestion drops or only partially parses, each with its reason."""
    return load.quarantine_lines(
        Warehouse.temporary(spark), tables.file_lines(spark, data_dir)
    )


def files_to_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from text files to the alert report, and return a per-meter summary."""
    source_path = _restore_input_files(spark, data_dir)
    return end_to_end.files_to_alert_report(
        Warehouse.temporary(spark), source_path, run_id="first"
    )


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by meter and timestamp, keeping the most recently received."""
    return repair.deduplicate_readings(
        tables.readings(session_with_defaults(spark, SMALL_TASK_SETTINGS), data_dir)
    )


def merge_reading_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected readings into a stored readings table, and return the full table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.readings.replace(tables.readings(spark, data_dir))
    refresh.upsert_readings(warehouse, tables.updates(spark, data_dir))
    return warehouse.readings.read().select(*READING_UPDATES_SCHEMA.names)


def refresh_hourly_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return only the hourly rows affected by updates; ``is_new`` flags inserted rows."""
    warehouse = create_hourly_warehouse(spark, data_dir)
    updates_df = tables.updates(spark, data_dir)
    existing_keys_df = warehouse.hourly.read().select(
        *HOUR_KEY, F.lit(False).alias("is_new")
    )
    refresh.upsert_readings(warehouse, updates_df)
    return (
        refresh.refresh_hourly(warehouse, updates_df)
        .join(existing_keys_df, HOUR_KEY, "left")
        .fillna(True, ["is_new"])
    )


def refresh_features_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the feature rows affected by updates, and return the full feature table."""
    warehouse = create_hourly_warehouse(spark, data_dir)
    build.build_features(warehouse)
    refresh.apply_updates(warehouse, tables.updates(spark, data_dir))
    return warehouse.features.read()

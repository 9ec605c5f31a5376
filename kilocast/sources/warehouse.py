"""Storage layout for tables, models and streaming checkpoints."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kilocast.functions.clock import date_of, week_start
from kilocast.schemas import (
    FEATURES_SCHEMA,
    HOUR_KEY,
    HOURLY_SCHEMA,
    READING_KEY,
    READING_UPDATES_SCHEMA,
    STORED_READINGS_SCHEMA,
)
from kilocast.session import run_concurrently
from kilocast.sources.folder import Folder, get_latest_commit
from kilocast.sources.prediction_store import PredictionStore
from kilocast.sources.scratch import create_scratch_folder
from kilocast.sources.table import Table


class Warehouse:
    """Provides access to the readings, hourly rollups, features, forecasts and reports under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        # Even a single daily partition of readings is large, so compaction is left to a scheduled job.
        self.readings = self.meter_table(
            "raw_power",
            STORED_READINGS_SCHEMA,
            time_column="ts",
            period=date_of,
            key=READING_KEY,
            optional=["received_at", "update_id", "file_id"],
            max_commits=None,
        )
        self.hourly = self.meter_table("power_hourly", HOURLY_SCHEMA, key=HOUR_KEY)
        self.features = self.meter_table(
            "power_features", FEATURES_SCHEMA, key=HOUR_KEY
        )
        self.quarantined_updates = self.table(
            "quarantined_updates", READING_UPDATES_SCHEMA, key=["update_id"]
        )
        self.predictions = PredictionStore(self.root / "model_predictions")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def table(self, name: str, schema: StructType, **options: Any) -> Table:
        """Return the named table, which may not exist yet. ``options`` are passed to ``Table``."""
        return Table(self.root / name, schema, **options)

    def meter_table(
        self,
        name: str,
        schema: StructType,
        time_column: str = "hour_ts",
        period: Callable[[str], Column] = week_start,
        **options: Any,
    ) -> Table:
        """Return a per-meter time series table, partitioned by ``period`` applied to ``time_column``."""
        return self.table(
            name,
            schema,
            partition=period(time_column),
            time_column=time_column,
            **options,
        )

    def model_path(self, model_name: str) -> str:
        """Return the storage path of the named model."""
        return (self.root / "models" / model_name).path

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. The checkpoint must be kept with the stream's output tables."""
        return (self.root / "checkpoints" / stream_name).path

    def publish_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named report and return it, read back from storage."""
        return self.table(f"reports/{name}", df.schema).replace(df)

    def publish_reports(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run ``publish_report`` for multiple reports concurrently."""
        write_tasks = [
            partial(self.publish_report, name, df) for name, df in reports.items()
        ]
        return dict(zip(reports, run_concurrently(self.spark, write_tasks)))

    def read_report(self, name: str) -> DataFrame:
        """Read the latest published version of the named report."""
        latest_commit = get_latest_commit(self.root / "reports" / name)
        if not latest_commit:
            raise FileNotFoundError(f"no report {name!r} in {self.root.path}")
        return self.spark.read.parquet(latest_commit.folder.path)

    def superseded_paths(self) -> list[str]:
        """Return the unreferenced commit paths of all tables and reports, for a retention job to delete."""
        table_names = [
            *self.root.children(),
            *(f"reports/{name}" for name in (self.root / "reports").children()),
        ]
        return [
            path
            for name in table_names
            for path in self.table(name, StructType()).superseded_paths()
        ]

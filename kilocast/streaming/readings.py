"""Streaming jobs that ingest, deduplicate and upsert meter readings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.operators.repair import (
    find_duplicate_candidate_hours,
    split_by_hours,
    get_affected_hours,
)
from kilocast.plans.load import LoadReport, load_fields
from kilocast.plans.refresh import upsert_readings
from kilocast.schemas import READINGS_SCHEMA, RECEIVED_READINGS_SCHEMA
from kilocast.sources.meter_files import TEXT_SPLIT_SETTINGS
from kilocast.sources.scratch import scratch_tables
from kilocast.sources.warehouse import Warehouse
from kilocast.streaming.job import StreamJob


def build_file_ingest_job(
    warehouse: Warehouse,
    fields_df: DataFrame,
    on_load: Callable[[LoadReport], object] | None = None,
) -> StreamJob:
    """Build a job that appends the readings from each incoming text file exactly once.

    ``fields_df`` comes from ``stream_meter_files``. Each micro-batch's counts are logged and passed to ``on_load``.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        report = load_fields(warehouse, batch, label, replace=False)
        if report and on_load:
            on_load(report)

    return StreamJob(
        "ingest_files", warehouse, fields_df, process_batch, TEXT_SPLIT_SETTINGS
    )


def build_deduplication_job(warehouse: Warehouse, readings_df: DataFrame) -> StreamJob:
    """Build a job that appends deduplicated readings. Readings that differ in any measurement are all kept.

    A duplicate can arrive arbitrarily late, so no watermark could bound the ``dropDuplicates`` state, which
    would grow as large as the table. Instead, each batch is compared with the stored rows of its own
    meter-hours, and full rows are compared only where two of them share a minute.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            existing_df = warehouse.readings.read_touched(
                materialize(get_affected_hours(batch)), exact=False
            )
            incoming_df = batch.select(
                *RECEIVED_READINGS_SCHEMA.names, F.lit(True).alias("is_new")
            )
            combined_df = existing_df.select(
                *RECEIVED_READINGS_SCHEMA.names, F.lit(False).alias("is_new")
            ).union(incoming_df)
            candidates_df, unique_df = split_by_hours(
                combined_df, materialize(find_duplicate_candidate_hours(combined_df))
            )
            deduplicated_df = candidates_df.groupBy(*READINGS_SCHEMA.names).agg(
                F.min("received_at").alias("received_at"),
                F.every("is_new").alias("is_new"),
            )
            warehouse.readings.append(
                unique_df.unionByName(deduplicated_df).filter("is_new"), label
            )

    return StreamJob("drop_resent_readings", warehouse, readings_df, process_batch)


def build_upsert_job(warehouse: Warehouse, updates_df: DataFrame) -> StreamJob:
    """Build a job that upserts late and corrected readings in any order. Older updates never overwrite newer ones."""
    return StreamJob(
        "reading_upserts",
        warehouse,
        updates_df,
        lambda batch, _: upsert_readings(warehouse, batch),
    )

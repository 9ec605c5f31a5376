"""Ingestion of meter log files into the readings table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kilocast.operators.ingest import (
    drop_invalid_timestamps,
    find_malformed_lines,
    parse_readings,
)
from kilocast.session import session_defaults
from kilocast.sources.meter_files import TEXT_SPLIT_SETTINGS, read_meter_files
from kilocast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of the lines that a load read, dropped for an invalid timestamp, and inserted."""

    n_read: int
    n_bad_timestamp: int
    n_inserted: int


def load_meter_files(
    warehouse: Warehouse,
    source: str,
    meter_id: int | None = None,
    label: str | None = None,
) -> LoadReport | None:
    """Overwrite the readings table with the contents of the text files under ``source``.

    Duplicate lines and lines with no measurements are kept. See ``read_meter_files`` for ``meter_id``. Returns
    None without reading ``source`` if the table already has a commit with this ``label``.
    """
    if warehouse.readings.has_commit(label):
        return None
    with session_defaults(warehouse.spark, TEXT_SPLIT_SETTINGS):
        return load_fields(
            warehouse,
            read_meter_files(warehouse.spark, source, meter_id),
            label,
            replace=True,
        )


def load_fields(
    warehouse: Warehouse, raw_fields: DataFrame, label: str | None, replace: bool
) -> LoadReport | None:
    """Parse raw text fields into the readings table, collecting row counts in the same pass as the write."""
    table = warehouse.readings
    if table.has_commit(label):
        return None
    observation = Observation()
    # In each file, one line with a null timestamp is the header, which is excluded from the read count.
    n_headers = F.size(
        F.collect_set(F.when(F.col("ts").isNull(), F.xxhash64("file_path")))
    )
    metrics = (F.count("*") - n_headers).alias("read"), F.count("ts").alias("timed")
    parsed = parse_readings(raw_fields)
    write = table.replace if replace else table.append
    written = write(
        drop_invalid_timestamps(parsed.observe(observation, *metrics)), label
    )
    # Spark discards observed metrics when a stage turns out to be empty, so recompute them in that case.
    n_read, n_inserted = (
        observation.get.values()
        if written.inputFiles()
        else parsed.agg(*metrics).first()
    )
    log.info(
        "Read %d lines, found %d bad timestamps, inserted %d",
        n_read,
        n_read - n_inserted,
        n_inserted,
    )
    return LoadReport(n_read, n_read - n_inserted, n_inserted)


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Quarantine and return the archived lines that a load would drop or corrupt, so they can be repaired."""
    malformed_lines = find_malformed_lines(lines)
    return warehouse.table("quarantined_lines", malformed_lines.schema).replace(
        malformed_lines
    )

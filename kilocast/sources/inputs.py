"""Read input tables, stored as ``<name>.parquet`` in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from kilocast import schemas

INPUT_SCHEMAS = {
    "raw_power": schemas.RECEIVED_READINGS_SCHEMA,
    "meter_file_lines": schemas.FILE_LINES_SCHEMA,
    "reading_updates": schemas.READING_UPDATES_SCHEMA,
    "model_predictions": schemas.PREDICTIONS_SCHEMA,
    "prediction_batches": schemas.PREDICTION_BATCHES_SCHEMA,
    "prediction_batch_rows": schemas.PREDICTION_BATCH_ROWS_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in ``INPUT_SCHEMAS`` from either a single Parquet file or a directory of files."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )

"""Read and write logger text files, which are semicolon-delimited and unquoted, with a header row.

The files contain no meter ID, so it comes from the partition path:
``<folder>/meter_id=<id>/file_id=<id>/<any name>``. A landing directory that is read as a stream has an extra
top-level partition, ``delivery=<name>``, so that a whole delivery can be moved in at once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilocast.operators.ingest import HEADER_LINE_NO, is_blank_line, split_fields
from kilocast.schemas import BIGINT, FIELD_SEPARATOR, STRING, TEXT_FIELDS, build_schema
from kilocast.session import get_shuffle_partitions

HEADER = FIELD_SEPARATOR.join(TEXT_FIELDS)
FILE_KEY = ["meter_id", "file_id"]
# Longer files are restored as multiple part files, each with a header, so no single task writes a whole file.
LINES_PER_PART = 100_000
# Text is much slower to parse per byte than Parquet, and its files are cheaper to open. With Spark's default
# split settings, the task that gets the largest files would be a straggler.
TEXT_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
}
# Maximum input size per micro-batch, so that a backlog is processed incrementally.
MAX_BATCH_BYTES = 16 << 30

# Spark's CSV reader fails the whole load on one malformed line with too many fields, and drops tab-only lines before
# they can be counted. Read the files as plain text instead and parse the fields with ``split_fields``.
_LINE_SCHEMA = build_schema(line_text=STRING)
_DELIVERED_LINE_SCHEMA = build_schema(
    _LINE_SCHEMA, delivery=STRING, meter_id=BIGINT, file_id=BIGINT
)


def read_meter_files(
    spark: SparkSession, path: str, meter_id: int | None = None
) -> DataFrame:
    """Read each line under ``path`` into nine string fields plus ``meter_id``, ``file_id`` and ``file_path``.

    Empty and space-only lines are skipped. Header rows are kept; ingestion drops them later because they have no
    valid timestamp. Pass ``meter_id`` to read a single meter's files that don't use the partition layout above.
    """
    lines_df = spark.read.schema(_LINE_SCHEMA).text(path)
    id_cols = {
        name: F.col(name) if name in lines_df.columns else F.lit(None)
        for name in FILE_KEY
    }
    if meter_id is not None:
        id_cols["meter_id"] = F.lit(meter_id)
    return _parse_lines(
        lines_df.withColumns(
            {name: col.cast("bigint") for name, col in id_cols.items()}
        )
    )


def stream_meter_files(
    spark: SparkSession, landing_path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the deliveries that arrive in a landing directory, parsed as in ``read_meter_files``."""
    reader = spark.readStream.schema(_DELIVERED_LINE_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return _parse_lines(reader.text(landing_path))


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    meter_id = F.coalesce(
        "meter_id",
        F.raise_error("a file lies in no meter_id=<id> folder, and no meter was given"),
    )
    with_source_df = lines_df.withColumns(
        {"meter_id": meter_id, "file_path": F.col("_metadata.file_path")}
    )
    return split_fields(with_source_df.filter(~is_blank_line()))


def restore_meter_files(
    lines_df: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines back out as text files under ``path``, which must not exist yet.

    If ``lines_df`` has a ``delivery`` column, it becomes the top-level partition.
    """
    partition_cols = [
        name for name in ("delivery", *FILE_KEY) if name in lines_df.columns
    ]
    n_tasks = get_shuffle_partitions(lines_df.sparkSession)
    # Each task writes one part per source file, so assign rows to tasks by ID and add a header to each part.
    task_id = F.pmod(
        F.hash(*partition_cols) + F.floor(F.col("line_no") / lines_per_part),
        F.lit(n_tasks),
    )
    part_window = Window.partitionBy(*partition_cols, "task").orderBy("line_no")
    header = F.when(F.row_number().over(part_window) == 1, HEADER)
    body = F.when(F.col("line_no") != HEADER_LINE_NO, F.col("line_text"))
    (
        lines_df.withColumn("task", task_id.cast("int"))
        .repartitionById(n_tasks, "task")
        .select(*partition_cols, F.concat_ws("\n", header, body).alias("text"))
        .write.partitionBy(*partition_cols)
        .text(path)
    )

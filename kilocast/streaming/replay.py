"""Replay stored data through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.session import get_file_listing_settings, session_defaults
from kilocast.sources.folder import Folder
from kilocast.sources.meter_files import (
    MAX_BATCH_BYTES,
    restore_meter_files,
    stream_meter_files,
)
from kilocast.sources.scratch import create_scratch_folder
from kilocast.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3
_MAX_OPEN_FILES = 8


def stream_parquet(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing directory and its subdirectories.

    Each micro-batch reads the oldest unprocessed files up to ``max_batch_bytes``, or all of them if it is None.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(landing_path)
    )


@dataclass(frozen=True)
class Replay:
    """Staged batches of files (deliveries) and the stream that reads them once moved to the landing directory."""

    waiting: Folder
    landing: Folder
    stream: DataFrame

    @classmethod
    def of_table(
        cls,
        df: DataFrame,
        order_by: str,
        n_deliveries: int = DEFAULT_DELIVERIES,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ) -> "Replay":
        """Create a replay of ``df``, unchanged, with deliveries range-partitioned by the ``order_by`` column.

        Files within a delivery are unordered, so order-sensitive jobs must set ``max_batch_bytes`` to None.
        """
        staging, landing = _create_replay_folders(df.sparkSession)
        deliveries_df = _with_delivery(df, order_by, n_deliveries, df.columns)
        # Keeping one writer open per delivery avoids a sort in each task.
        with session_defaults(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
        ):
            deliveries_df.write.partitionBy("delivery").parquet(staging.path)
        return cls(
            staging,
            landing,
            stream_parquet(df.sparkSession, landing.path, df.schema, max_batch_bytes),
        )

    @classmethod
    def of_meter_files(
        cls, lines_df: DataFrame, n_deliveries: int = DEFAULT_DELIVERIES
    ) -> "Replay":
        """Create a replay of text files restored from archived lines, split into deliveries by ``file_id``."""
        staging, landing = _create_replay_folders(lines_df.sparkSession)
        restore_meter_files(
            _with_delivery(lines_df, "file_id", n_deliveries, ["file_id"]), staging.path
        )
        return cls(
            staging, landing, stream_meter_files(lines_df.sparkSession, landing.path)
        )

    def deliver_next(self) -> bool:
        """Move the next delivery into the landing directory. Return False if none remain."""
        pending_dirs = [
            name for name in self.waiting.children() if name.startswith("delivery=")
        ]
        if pending_dirs:
            next_dir = min(
                pending_dirs, key=lambda name: int(name.removeprefix("delivery="))
            )
            (self.waiting / next_dir).move_to(self.landing / next_dir)
        return bool(pending_dirs)


def run_replay(job: StreamJob, *replays: Replay) -> None:
    """Run a job over ``replays``, processing one delivery from each at a time until all are exhausted."""
    spark = job.rows.sparkSession
    with session_defaults(spark, get_file_listing_settings(spark)):
        query = job.start()
        try:
            while any([replay.deliver_next() for replay in replays]):
                query.processAllAvailable()
        finally:
            query.stop()


def _create_replay_folders(spark: SparkSession) -> tuple[Folder, Folder]:
    root = create_scratch_folder(spark, "replay")
    (root / "landing").create()
    return root / "waiting", root / "landing"


def _with_delivery(
    df: DataFrame, order_by: str, n_deliveries: int, hash_cols: Sequence[str]
) -> DataFrame:
    """Add a ``delivery`` column that splits rows into roughly equal quantile buckets of a numeric or time column.

    Rows with a skewed value that fills several buckets are distributed across them by a hash of ``hash_cols``.
    """

    def count_matching_bounds(predicate: Callable[[Column], Column]) -> Column:
        # Unrolled comparisons use codegen, whereas a higher-order array filter would be interpreted for every row.
        cases = (
            F.when(predicate(F.get("last_values", count - 1)), count)
            for count in range(n_deliveries, 0, -1)
        )
        return F.coalesce(*cases, F.lit(0))

    # Subtract an epsilon so that floating-point rounding cannot push a quantile to the next row.
    quantiles = [(i + 1) / n_deliveries - 1e-12 for i in range(n_deliveries)]
    upper_bounds = df.agg(F.percentile_approx(order_by, quantiles)).scalar()
    first_bucket = count_matching_bounds(lambda bound: bound < F.col(order_by))
    n_tied_buckets = (
        count_matching_bounds(lambda bound: bound <= F.col(order_by)) - first_bucket
    )
    hash_offset = F.when(
        n_tied_buckets > 1, F.pmod(F.hash(*hash_cols), n_tied_buckets)
    ).otherwise(0)
    delivery = F.least(first_bucket + hash_offset, F.lit(n_deliveries - 1))
    return (
        df.withColumn("last_values", upper_bounds)
        .withColumn("delivery", delivery)
        .drop("last_values")
    )

"""Working space that every executor can reach, under the session's ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from kilocast.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Folder(spark, f"file://{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty, uniquely named directory that is deleted when the application exits."""
    folder = get_shared_root(spark) / f"kilocast-{purpose}-{uuid.uuid4().hex}"
    file_system, path = folder.locate()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if none is set, so that iterative algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            create_scratch_folder(spark, "checkpoints").path
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss, allows column pruning on each later read, and gives the
    optimizer accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files after the ``with`` block so long-running streams don't leak them.

    The data is read back through ``spark``, since a micro-batch's session may have adaptive query execution disabled.
    """
    folder = create_scratch_folder(spark, "rows")
    try:
        yield _write_and_read(rows, folder)
    finally:
        file_system, path = folder.locate()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are all deleted when the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(spark, rows))


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)

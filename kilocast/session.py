"""Helpers for creating and configuring Spark sessions and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression roughly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One report or micro-batch generates more classes than the default cache size of 100, so reruns would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without this, Spark never deletes training set checkpoints from the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Spark sizes tasks by compressed bytes, and meter rows expand about 20x when they are sorted or aggregated.
# With the defaults (128 MB of Parquet or 64 MB of shuffle data), a task would spill nearly all of its rows.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this package's jobs. If ``master`` is omitted, the launcher's setting applies.

    No job depends on this function or on the session time zone, so any existing session also works.
    """
    builder = SparkSession.builder.appName("kilocast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` for the duration of a ``with`` block, without overriding explicitly set config keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Like ``session_defaults``, but for DataFrames evaluated later: return a new session and leave ``spark`` as is."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot resize.

    Uses the session's setting if there is one, and otherwise one partition per core.
    """
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core, instead of Spark's one task per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that short stages don't leave the cluster idle.

    Results are returned in the order of ``jobs``. Each job inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

"""Column expressions and DataFrame transformations shared by the corpus operators. All run entirely in the JVM."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.session import session_defaults
from kilocast.sources.scratch import Materializer, scratch_tables

DOCUMENT_KEY_TYPE = "struct<doc_id: long, content: long>"

_EXECUTION_CONF = {
    # Shuffle files are never read again once a step is materialized, and would otherwise accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Provide shared scratch tables for an operator's intermediate results, with settings tuned for long texts."""
    with session_defaults(spark, _EXECUTION_CONF), scratch_tables(spark) as store:
        yield store


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def document_key(documents: DataFrame, *extra_columns: str) -> Column:
    """Build a null-safe join key that distinguishes documents even when their IDs are null or duplicated."""
    content_hash = F.xxhash64(
        documents["text"], *(documents[name] for name in extra_columns)
    )
    # Match the type the key has when read back from storage. Otherwise joins would add a cast and an extra shuffle.
    return F.struct(documents["doc_id"], content_hash).cast(DOCUMENT_KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since one JVM call per element is slow for long arrays."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def bisect_right(sorted_values: Sequence, element_type: str, value: Column) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are at most ``value``, using binary search."""
    bounds = literal_array(sorted_values, element_type)
    steps = literal_array(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, position + step - 1) <= value, position + step
        ).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)


def replicate_for_block_join(
    df: DataFrame,
    key: str,
    hash_axis: tuple[str, Column],
    replica_axis: tuple[str, Column],
) -> DataFrame:
    """Prepare one side of a block join. Each axis is a (column name, number of blocks) tuple.

    Each row is assigned to one block of ``hash_axis`` by hashing ``key`` and replicated to every block of
    ``replica_axis``.
    """
    (hash_column, n_hash_blocks), (replica_column, n_replica_blocks) = (
        hash_axis,
        replica_axis,
    )
    return df.select(
        "*",
        F.pmod(F.xxhash64(key), n_hash_blocks).cast("int").alias(hash_column),
        F.explode(F.sequence(F.lit(0), n_replica_blocks.cast("int") - 1)).alias(
            replica_column
        ),
    )

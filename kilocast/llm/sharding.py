"""Size-balanced sharding by range partitioning on sampled boundaries. No Python runs on the executors.

A size-weighted sample of keys gives quantile boundaries for many more ranges than there are shards. Exact range
sizes are then computed, oversized ranges are resampled and split again, and consecutive ranges are grouped into
shards. As a result, sampling error cannot skew the shards, and no task sorts more than one range. A larger corpus
gets more ranges rather than larger ones.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from kilocast.llm.frames import (
    bisect_right,
    literal_array,
    unique_column_name,
    workspace,
)

RECORD_OVERHEAD_BYTES = 8
RANGE_BYTES = 2 << 30

RangeBoundary = tuple[int, int]

_INT64_MIN = -(2**63)
_SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of the target size, excluding its largest record.
_MAX_SKEW_FACTOR = 2
_MAX_PASSES = 4


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    key: Column | None = None,
    ranges_per_shard: int = 64,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add each document's ``size`` in bytes, its ``shard``, and its ``slot``, a contiguous 0-based index in the shard.

    Shards and slots are ordered by the integer ``key``. It defaults to a hash of the text, which randomizes the
    corpus order and co-locates identical texts, unless they overflow a range and are split by ``doc_id``. Each shard
    has ``ranges_per_shard`` ranges, or more if they would exceed ``range_bytes``. Only about 16 sampled keys per
    range are collected to the driver.

    A null text counts as empty and null keys sort first. Rows with the same key and id get adjacent slots in the
    same shard. Texts are never split, so a very long one can make its shard larger than the others. With too few
    documents some shards are empty, and empty input gives empty output. Existing ``size``, ``shard`` and ``slot``
    columns are overwritten.
    """
    if min(n_shards, ranges_per_shard, range_bytes) < 1:
        raise ValueError("n_shards, ranges_per_shard and range_bytes must be positive")
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )
    key = (
        F.xxhash64("text")
        if key is None
        else F.coalesce(key.cast("long"), F.lit(_INT64_MIN))
    )
    sort_key = F.struct(key.alias("key"), F.xxhash64("doc_id").alias("tie"))
    with workspace(documents.sparkSession) as store:
        records = store(
            documents.select(sort_key.alias("position"), size.alias("size"))
        )
        boundaries, range_stats = _split_into_ranges(
            records, n_shards * ranges_per_shard, range_bytes
        )
    shards, slot_offsets = _assign_ranges_to_shards(
        range_stats, len(boundaries) + 1, n_shards
    )

    sort_key_col = unique_column_name(documents, "position")
    range_col = unique_column_name(documents, "range")
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(sort_key_col)) - 1
    )
    return (
        documents.withColumns({"size": size, sort_key_col: sort_key})
        .withColumn(range_col, _range_index(F.col(sort_key_col), boundaries))
        .withColumn("shard", F.get(literal_array(shards, "int"), F.col(range_col)))
        .withColumn(
            "slot",
            F.get(literal_array(slot_offsets, "long"), F.col(range_col))
            + index_in_range,
        )
        .drop(sort_key_col, range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with files ordered by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _range_index(sort_key: Column, boundaries: Sequence[RangeBoundary]) -> Column:
    return bisect_right(
        [{"key": key, "tie": tie} for key, tie in boundaries],
        "struct<key: long, tie: long>",
        sort_key,
    )


def _split_into_ranges(
    records: DataFrame, n_ranges: int, range_bytes: int
) -> tuple[list[RangeBoundary], list[Row]]:
    """Return sorted range boundaries and exact statistics for each non-empty range."""
    boundaries: list[RangeBoundary] = []
    for attempt in range(_MAX_PASSES + 1):
        with_range = records.withColumn(
            "range", _range_index(F.col("position"), boundaries)
        )
        aggs = [
            F.count("*").alias("n_rows"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
        ]
        range_stats = sorted(with_range.groupBy("range").agg(*aggs).collect())
        target_bytes = min(
            sum(stats.size for stats in range_stats) / n_ranges, range_bytes
        )
        limit = _MAX_SKEW_FACTOR * target_bytes if boundaries else 0
        oversized = [
            stats.range for stats in range_stats if stats.size - stats.largest > limit
        ]
        if not oversized or attempt == _MAX_PASSES:
            break
        sample = _weighted_sample(
            with_range.filter(F.col("range").isin(oversized)),
            target_bytes / _SAMPLES_PER_RANGE,
            attempt,
        )
        new_boundaries = set(_quantile_boundaries(sample, target_bytes)) - set(
            boundaries
        )
        if not new_boundaries:
            break
        boundaries = sorted([*boundaries, *new_boundaries])
    return boundaries, range_stats


def _weighted_sample(
    records: DataFrame, bytes_per_sample: float, seed: int
) -> list[Row]:
    """Sample sort keys in proportion to record size and return them sorted, weighted by the bytes they represent."""
    uniform = F.shiftrightunsigned(F.xxhash64("position", F.lit(seed)), 11) / 2.0**53
    sampled = records.filter(uniform * bytes_per_sample < F.col("size"))
    weight = F.sum(F.greatest("size", F.lit(bytes_per_sample))).alias("weight")
    return sorted(sampled.groupBy("position.key", "position.tie").agg(weight).collect())


def _quantile_boundaries(
    sample: Sequence[Row], target_bytes: float
) -> Iterator[RangeBoundary]:
    """Yield a boundary about every ``target_bytes`` of a sorted sample, splitting a key only if it is oversized."""
    current_bytes = 0.0
    for key, key_rows in groupby(sample, lambda row: row.key):
        tie_weights = [(row.tie, row.weight) for row in key_rows]
        key_weight = sum(weight for _, weight in tie_weights)
        for tie, weight in (
            tie_weights
            if key_weight > _MAX_SKEW_FACTOR * target_bytes
            else [(_INT64_MIN, key_weight)]
        ):
            if current_bytes and current_bytes + weight > target_bytes:
                yield key, tie
                current_bytes = 0.0
            current_bytes += weight


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return, for each range, the shard that contains its byte midpoint and its row offset within that shard."""
    shards = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    rows_in_shard = [0] * n_shards
    byte_offset = 0
    total_bytes = sum(stats.size for stats in range_stats)
    for stats in range_stats:
        shard = (2 * byte_offset + stats.size) * n_shards // (2 * total_bytes)
        shards[stats.range], slot_offsets[stats.range] = shard, rows_in_shard[shard]
        rows_in_shard[shard] += stats.n_rows
        byte_offset += stats.size
    return shards, slot_offsets

"""Token storage: ids are ranked by frequency and encoded with Stream VByte, so the most frequent take one byte.

A token directory contains two Parquet tables:

``vocabulary``
    ``rank``, ``token_id`` and ``n_uses`` for every id in the corpus; rank 0 is the most frequent.
``blocks``
    Blocks of whole documents in ascending ``doc_id`` order, partitioned by ``part``. Each block stores the corpus
    offset of its first token (``start``), its documents' ``doc_ids`` and ``lengths``, and the ``control`` and
    ``data`` bytes of the encoded ranks.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.llm import varbyte
from kilocast.llm.batches import map_slices, broadcast_factory, slice_batches
from kilocast.llm.frames import sanitized_text, workspace
from kilocast.llm.text import counts_to_offsets
from kilocast.llm.vocabularies import TextEncoder
from kilocast.sources.literal import create_local_df

BLOCK_TEXT_BYTES = 2 << 20

# A text prefix spreads a skewed doc_id across range partitions. Full texts would make the range boundaries huge.
_BOUNDARY_PREFIX_LENGTH = 64
_VOCABULARY_SCHEMA = "rank int, token_id long, n_uses long"
_BLOCK_SCHEMA = "start long, doc_ids array<long>, lengths array<long>, control binary, data binary, part int"
_STAGING_SCHEMA = (
    "part int, offset long, doc_ids array<long>, lengths array<long>, n_tokens long, ids binary, "
    "uses array<struct<token_id: long, n_uses: long>>"
)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_json: str, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write a token directory to ``path``, which must not exist.

    Texts are shuffled and tokenized once; token ids are staged in scratch storage until their frequencies are known.
    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort first, rows with a duplicate ``doc_id``
    are all written in text order, and frequency ties are broken by token id. Long texts are never split across
    blocks, empty input produces a directory with no documents, and extra columns are ignored.
    """
    spark = documents.sparkSession
    sorted_docs = (
        documents.select(F.col("doc_id").cast("long"), sanitized_text())
        .repartitionByRange("doc_id", F.substring("text", 1, _BOUNDARY_PREFIX_LENGTH))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    tokenize = partial(
        _tokenize_part,
        encoder=broadcast_factory(spark, TextEncoder, tokenizer_json),
        end_id=end_id,
    )
    with workspace(spark) as checkpoint:
        staged = checkpoint(sorted_docs.mapInArrow(tokenize, _STAGING_SCHEMA))
        # Safe to collect: these results are bounded by the vocabulary size and the partition count, respectively.
        token_counts = (
            staged.select(F.inline("uses")).groupBy("token_id").sum("n_uses").collect()
        )
        part_sizes = dict(sorted(staged.groupBy("part").sum("n_tokens").collect()))
        ranked = [
            (rank, *row)
            for rank, row in enumerate(
                sorted(token_counts, key=lambda row: (-row[1], row[0]))
            )
        ]
        rank_of = np.zeros(
            max((token_id for token_id, _ in token_counts), default=0) + 1, np.uint32
        )
        rank_of[[token_id for _, token_id, _ in ranked]] = np.arange(len(ranked))
        part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))

        recode = partial(_recode_blocks, rank_of=rank_of, part_starts=part_starts)
        blocks = map_slices(
            staged.drop("uses"), recode, _BLOCK_SCHEMA
        ).sortWithinPartitions("part", "start")
        blocks.write.partitionBy("part").parquet(f"{path}/blocks")
        # Readers load the vocabulary first. Write it last so an interrupted write cannot be read as partial data.
        create_local_df(spark, ranked, StructType.fromDDL(_VOCABULARY_SCHEMA)).coalesce(
            1
        ).write.parquet(f"{path}/vocabulary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA)
        .parquet(f"{path}/vocabulary")
        .toArrow()
        .sort_by("rank")
    )
    decode = partial(
        _decode_blocks, id_of=vocabulary["token_id"].to_numpy().astype("<u4")
    )
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    return map_slices(
        blocks, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_part(
    batches: Iterable[pa.RecordBatch], encoder: Callable[[], TextEncoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its raw token ids, their counts, and its token offset within the partition."""
    offset = 0
    for batch in slice_batches(batches, BLOCK_TEXT_BYTES):
        ids, doc_offsets = encoder().encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        counts = np.bincount(ids)
        unique_ids = np.flatnonzero(counts)
        token_counts = pa.StructArray.from_arrays(
            [unique_ids, counts[unique_ids]], ["token_id", "n_uses"]
        )
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "offset": [offset],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [(np.diff(doc_offsets) + 1).tolist()],
                "n_tokens": [len(ids)],
                "ids": [
                    ids.astype("<u2" if len(counts) <= 1 << 16 else "<u4").tobytes()
                ],
                "uses": pa.ListArray.from_arrays([0, len(token_counts)], token_counts),
            }
        )
        offset += len(ids)


def _recode_blocks(
    staged: pa.RecordBatch, rank_of: np.ndarray, part_starts: dict[int, int]
) -> dict:
    starts, control_streams, data_streams = [], [], []
    for block in staged.select(["part", "offset", "n_tokens", "ids"]).to_pylist():
        ids = np.frombuffer(block["ids"], f"<u{len(block['ids']) // block['n_tokens']}")
        control, data = varbyte.encode(rank_of.take(ids))
        starts.append(part_starts[block["part"]] + block["offset"])
        control_streams.append(control)
        data_streams.append(data)
    passthrough_columns = {
        name: staged[name] for name in ("doc_ids", "lengths", "part")
    }
    return {
        "start": starts,
        "control": control_streams,
        "data": data_streams,
        **passthrough_columns,
    }


def _decode_blocks(blocks: pa.RecordBatch, id_of: np.ndarray) -> dict:
    starts, documents = [], []
    for block in blocks.select(["start", "lengths", "control", "data"]).to_pylist():
        doc_offsets = counts_to_offsets(block["lengths"])
        ids = id_of.take(
            varbyte.decode(block["control"], block["data"], doc_offsets[-1])
        )
        starts.append(block["start"] + doc_offsets[:-1])
        documents += [
            doc_tokens.tobytes() for doc_tokens in np.split(ids, doc_offsets[1:-1])
        ]
    return {
        "doc_id": blocks["doc_ids"].flatten(),
        "start": np.concatenate(starts),
        "n_tokens": blocks["lengths"].flatten(),
        "ids": documents,
    }

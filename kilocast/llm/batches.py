"""Helpers for running NumPy code over size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilocast.llm.frames import sanitized_text

Built = TypeVar("Built")

SLICE_BYTES = 1 << 20
# Fixed per-row overhead added to the string sizes, so that the row count of a slice is bounded even for tiny texts.
_ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``max_bytes`` plus one row, preserving row order. Rows are never split."""
    for batch in filter(len, batches):
        row_sizes = np.full(len(batch), _ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // max_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, Any]],
    columns: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``rows`` to zero or more rows. ``compute`` returns a dict matching the DDL in ``columns``."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes):
            yield from pa.table(compute(batch), arrow_schema).to_batches()

    return rows.mapInArrow(process_batches, schema)


def apply_text_udf(compute: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``compute`` to the text column as a scalar Arrow UDF. All other columns stay in the JVM."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    return text_udf(sanitized_text())


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that calls ``factory`` once per Python worker and caches the result.

    ``args`` must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

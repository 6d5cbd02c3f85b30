"""Run NumPy and Arrow code on a text column in batches of bounded byte size."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each under ``limit`` in size excluding its last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, and Spark's default is far larger.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def in_slices(batches: Iterator[Batch], limit: int = SLICE_BYTES) -> Iterator[Batch]:
    """Slice text arrays or batches with ``text`` to about ``limit`` bytes, keeping texts whole."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit):
            yield batch[row_slice]
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def make_slice_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a kernel that maps an array of non-null texts to one result each."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(kernel, in_slices(batches))

    return arrow_udf(apply_kernel, return_type)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to each slice of a DataFrame with ``text``. It may emit any number of rows."""
    return df.mapInArrow(lambda batches: map(kernel, in_slices(batches, limit)), schema)


def make_text_udf(
    func: Callable[[bytes], object], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a function that takes the UTF-8 bytes of a single non-null text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(text) for text in texts.cast(pa.binary()).to_pylist()], arrow_type
        )

    return make_slice_udf(kernel, return_type)


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the zero-based offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat data and element offsets; the inverse of ``unpack_binary``."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    """Wrapper that unpickles to its content. A plain broadcast pickles classes by reference."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)

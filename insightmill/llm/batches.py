"""Apply NumPy and Arrow functions to a column in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SLICE_SIZE = 1 << 20
_ROWS_PER_BATCH = 512
_LARGE_TYPES = (pa.LargeStringArray, pa.LargeBinaryArray, pa.LargeListArray)


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_slices(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = _SLICE_SIZE,
) -> Column:
    """Apply `func` to slices of a column using an Arrow UDF.

    Only `values` is serialized to Python. `func` receives about `max_size` bytes per call, so its
    memory usage depends on the longest value rather than the batch or partition size.
    """

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, max_size))

    return apply_to_slices(values)


def iter_slices(values: pa.Array, max_size: int = _SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of up to `max_size` bytes or list items. Larger values get their own slice."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values.slice(start, stop - start)
        start = stop


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer start offset of each string or list, followed by the final end offset."""
    dtype = np.dtype(np.int64 if isinstance(values, _LARGE_TYPES) else np.int32)
    byte_offset = values.offset * dtype.itemsize
    return np.frombuffer(
        values.buffers()[1], dtype, len(values) + 1, byte_offset
    ).astype(np.int64)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and the offsets into it."""
    offsets = get_offsets(strings)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with `data`. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(strings: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, _ROWS_PER_BATCH).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group row tuples into Arrow record batches. Inverse of `batches_to_rows`."""
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast `value` and return a getter for use in tasks. The caller must limit its size.

    Each Python worker deserializes it once and reuses it across tasks, including its caches.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value

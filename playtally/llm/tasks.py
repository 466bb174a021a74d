"""Utilities for passing texts and models to Python workers with bounded memory use."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 11
MAX_BROADCAST_ROWS = 500_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already set.

    Each batch is buffered several times off-heap, and is processed in much smaller chunks anyway.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(max_bytes))


@contextmanager
def storing_each_step(
    spark: SparkSession, batch_bytes: int = 4 << 20
) -> Iterator[None]:
    """Temporarily configure the session for jobs that each materialize their result.

    Caps the Arrow batch size and cleans up shuffle files as soon as each job finishes. Options
    already set on the session are not overridden.
    """
    defaults = {
        _BATCH_BYTES_SETTING: str(batch_bytes),
        _SHUFFLE_CLEANUP_SETTING: "true",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a text column into chunks, yielding each chunk's row slice and UTF-8 texts.

    A chunk holds at most ``max_bytes`` bytes and ``max_rows`` texts. Texts are never split, so an
    oversized text gets its own chunk. Nulls are treated as empty texts.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        row_slice = slice(start, min(max(max_end, start + 1), start + max_rows))
        yield row_slice, texts[row_slice].to_pylist()
        start = row_slice.stop


def per_text(
    chunk_fn: Callable[[list[bytes]], pa.Array],
    text_col: Column | str,
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``chunk_fn`` to a text column as an Arrow UDF that returns one value per text.

    Only the text column is sent to Python, and no shuffle is needed.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(chunk) for _, chunk in iter_text_chunks(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text_col)


def split_on_value_change(
    batch: pa.RecordBatch, column: str
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same value in ``column``."""
    ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
    return (batch[start:end] for start, end in zip([0, *ends], ends))


def sum_counts_by_key(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 16 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of ``count`` by ``key``, flushing when the buffer exceeds ``max_bytes``."""

    def aggregate(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer).group_by("key", use_threads=False)
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["key", "count"])
            .to_batches()
        )

    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) > max_bytes:
            yield from aggregate(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield from aggregate(buffer)
    # Python workers are reused, and Arrow would otherwise retain the hash tables' memory.
    pa.default_memory_pool().release_unused()


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array), dtype=np.float64).reshape(
        len(list_array), -1
    )


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Spark broadcasts would otherwise pickle the value's class by reference.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model. Its size must be bounded by its parameters."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; larger inputs are shuffled.

    This triggers a count and ignores row width, so ``df`` should be materialized and narrow.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

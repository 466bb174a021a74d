"""Counts of 64-bit hashes as sorted arrays, aggregated across tasks without a row per hash.

A tally is shuffled as runs: contiguous slices of its sorted keys within one shard, packed into
binary values. Runs are encoded and decoded a whole batch at a time, however short they are.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.perfect_hash import hash_to_shard
from playtally.sources.workspace import materialize

RUN_SCHEMA = "shard long, size long, keys binary, counts binary"

_MAX_KEYS_PER_RUN = 1 << 16


class Tally(NamedTuple):
    """Distinct keys in ascending order, with their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, occurrences: np.ndarray) -> "Tally":
        """Count the occurrences of each key. Sorts the input in place."""
        occurrences.sort()
        starts = find_run_starts(occurrences)
        return cls(occurrences[starts], np.diff(starts, append=len(occurrences)))

    @classmethod
    def merged(cls, partials: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Tally":
        """Merge ``(keys, counts)`` pairs, summing the counts by key."""
        keys, counts = map(
            np.concatenate, zip(cls.of(np.empty(0, np.uint64)), *partials)
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        counts = counts[order]
        del order
        starts = find_run_starts(keys)
        keys = keys[starts]
        return cls(keys, np.add.reduceat(counts, starts))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def merge_tallies(
    partials: Iterable[tuple], max_keys: float = np.inf
) -> Iterator[Tally]:
    """Merge partial tallies incrementally, flushing whenever a merge exceeds ``max_keys`` keys."""
    pending, n_merged, n_new = [], 0, 0
    for partial in partials:
        pending.append(partial)
        n_new += len(partial[0])
        if n_new > max(n_merged, 16 * _MAX_KEYS_PER_RUN):
            pending = [Tally.merged(pending)]
            n_merged, n_new = len(pending[0].keys), 0
            if n_merged > max_keys:
                yield pending.pop()
                n_merged = 0
    yield Tally.merged(pending)


def pack_slices(values: np.ndarray, starts: np.ndarray | list[int]) -> pa.Array:
    """Pack the array slices beginning at ``starts`` into a binary column."""
    offsets = (np.r_[starts, len(values)] * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_slices(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint64
) -> np.ndarray:
    """Unpack the slices in a binary column into one concatenated array."""
    if isinstance(column, pa.ChunkedArray):
        arrays = (unpack_slices(chunk, dtype) for chunk in column.chunks if len(chunk))
        return np.concatenate([np.empty(0, dtype), *arrays])
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end] if end > start else b"", dtype)


def counted(runs: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack runs into concatenated key and count arrays."""
    return unpack_slices(runs["keys"]), unpack_slices(runs["counts"], np.int64)


def split_into_runs(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Split arrays into single-shard runs of bounded ``size``. ``shard_ids`` must be ascending."""
    starts = np.union1d(
        find_run_starts(shard_ids), np.arange(0, len(shard_ids), _MAX_KEYS_PER_RUN)
    )
    runs = {name: pack_slices(values, starts) for name, values in columns.items()}
    sizes = np.diff(starts, append=len(shard_ids))
    return pa.record_batch({"shard": shard_ids[starts], "size": sizes, **runs})


def shard_tallies(tallies: Iterable[Tally], n_shards: int) -> Iterator[pa.RecordBatch]:
    """Shard tallies into record batches with ``RUN_SCHEMA``."""
    return (
        split_into_runs(hash_to_shard(tally.keys, n_shards), **tally._asdict())
        for tally in tallies
    )


def count_run_keys(runs: DataFrame) -> int:
    """Return the total number of keys in the materialized runs."""
    return runs.agg(F.sum("size")).first()[0] or 0


@dataclass(frozen=True)
class StoredTally:
    """Materialized ``RUN_SCHEMA`` rows in which every key is unique."""

    runs: DataFrame
    n_shards: int

    @classmethod
    def of(
        cls,
        runs: DataFrame,
        build_tallies: Callable[[Iterator[tuple]], Iterator[Tally]],
        n_shards: int,
    ) -> "StoredTally":
        """Apply ``build_tallies`` to each partition's keys and counts, then sum by key."""

        def tally_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return shard_tallies(build_tallies(map(counted, batches)), n_shards)

        def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return shard_tallies(merge_tallies(map(counted, batches)), n_shards)

        merged_runs = (
            runs.mapInArrow(tally_partition, RUN_SCHEMA)
            .groupBy("shard")
            .applyInArrow(merge_shard, RUN_SCHEMA)
        )
        return cls(materialize(merged_runs), n_shards)

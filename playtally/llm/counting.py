"""Aggregate any number of rows into a fixed-size array of counts."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_NUM_STRIPES = 256
_SPARSE_COUNTS_SCHEMA = "stripe long, cells array<int>, counts array<long>"


def _to_sparse_stripes(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    cells = np.flatnonzero(counts).astype(np.int32)
    stripes, starts = np.unique(
        cells // -(-len(counts) // _NUM_STRIPES), return_index=True
    )
    offsets = np.r_[starts, len(cells)].astype(np.int32)
    if len(cells):
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (cells, counts[cells])
        ]
        yield pa.record_batch(
            [stripes.astype(np.int64), *list_columns], ["stripe", "cells", "counts"]
        )


def _sum_sparse_counts(batches: Iterable[pa.RecordBatch], n_cells: int) -> np.ndarray:
    counts = np.zeros(n_cells, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    return counts


def count_cells(
    df: DataFrame,
    extract_cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_cells: int,
) -> np.ndarray:
    """Count the cell indices yielded by ``extract_cells`` into an array of length ``n_cells``.

    Each task computes partial counts. These are summed by stripe (a range of cells) on the
    executors, so only the totals are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for cells in extract_cells(batch):
                np.add.at(counts, cells, 1)
        return _to_sparse_stripes(counts)

    totals_df = (
        df.mapInArrow(count_partition, _SPARSE_COUNTS_SCHEMA)
        .repartition("stripe")
        .mapInArrow(
            lambda batches: _to_sparse_stripes(_sum_sparse_counts(batches, n_cells)),
            _SPARSE_COUNTS_SCHEMA,
        )
    )
    return _sum_sparse_counts(totals_df.toArrow().to_batches(), n_cells)

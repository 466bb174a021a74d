"""Deterministic hash-based sampling and fold assignment, stable across task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIFORM_BITS = 53


def hash_to_uniform(purpose: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1). Each ``purpose`` gives an independent draw."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(purpose), *keys), 64 - _UNIFORM_BITS)
    return bits / float(1 << _UNIFORM_BITS)


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Check if the key string's CRC-32 modulo ``n_folds`` is ``fold``. Null keys are in no fold."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def bounded_sample(
    df: DataFrame,
    key: str,
    limit: int,
    row_count: int | None = None,
    purpose: str = "sample",
) -> DataFrame:
    """Sample up to ``limit`` rows by a hash of ``key``, returning all rows if within the limit.

    Rows are filtered before sorting, so the sorting task receives about ``limit`` rows in total
    rather than that many per partition. Pass ``row_count`` to avoid counting the input.
    """
    row_count = df.count() if row_count is None else row_count
    sort_key = hash_to_uniform(purpose, key)
    oversample_size = 1.1 * limit + 100
    return (
        df.filter(sort_key < oversample_size / max(row_count, 1))
        .orderBy(sort_key)
        .limit(limit)
    )

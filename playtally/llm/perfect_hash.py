"""Minimal perfect hashing: map n known keys to slots 0 to n - 1 with one lookup per key.

The construction follows Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress"
(2009). Keys are hashed into n buckets, and each bucket stores a pilot that displaces its keys to
free slots. Unknown keys also map to a slot, so the keys are stored and compared on lookup.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.terms import hash_terms
from playtally.llm.words import HASH_MULTIPLIER, concat_ranges, lengths_to_offsets

MISSING = -1

_SHARD_KEYS = 1 << 16
# Storage overhead per key: an offset, a pilot and a count.
_BYTES_PER_KEY = 16


def _scale_to_range(hashes: np.ndarray, limits: np.ndarray | int) -> np.ndarray:
    """Scale the high 32 bits of each hash to the range ``[0, limit)``."""
    return (hashes >> 32).view(np.int64) * limits >> 32


def _hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    return _scale_to_range(hashes * HASH_MULTIPLIER, n_buckets)


def _hash_to_slot(
    hashes: np.ndarray, pilots: np.ndarray, n_slots: np.ndarray | int
) -> np.ndarray:
    displaced = hashes + pilots.astype(np.uint64) * HASH_MULTIPLIER
    return _scale_to_range((displaced ^ displaced >> 32) * HASH_MULTIPLIER, n_slots)


def _find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket of distinct hashes, largest buckets first.

    All pending buckets of the same size try their next pilot together, and those that collide
    retry. The pilot of a single-key bucket is the bitwise complement of its slot.
    """
    n_keys = len(hashes)
    buckets = _hash_to_bucket(hashes, len(hashes))
    hashes = hashes[np.argsort(buckets)]
    sizes = np.bincount(buckets, minlength=n_keys)
    starts = lengths_to_offsets(sizes)
    pilots = np.zeros(n_keys, np.int32)
    is_free = np.ones(n_keys, bool)
    slot_owners = np.empty(n_keys, np.intp)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pending_hashes = hashes[concat_ranges(starts[pending], sizes[pending])]
            slots = _hash_to_slot(
                pending_hashes, np.repeat(pilots[pending], size), n_keys
            )
            slot_owners[slots] = np.arange(len(slots))
            owns_slot = is_free[slots] & (slot_owners[slots] == np.arange(len(slots)))
            is_placed = owns_slot.reshape(-1, size).all(axis=1)
            is_free[slots.reshape(-1, size)[is_placed]] = False
            pending = pending[~is_placed]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots


@dataclass(frozen=True)
class PerfectHash:
    """A sharded perfect hash: concatenated ``pilots``, with the shard boundaries in ``bounds``."""

    pilots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(cls, hashes: np.ndarray) -> "PerfectHash":
        """Build a single-shard perfect hash from distinct 64-bit hashes."""
        return cls(_find_pilots(hashes), np.array([0, len(hashes)]))

    @classmethod
    def of_shards(cls, shards: pa.Table, n_shards: int) -> "PerfectHash":
        """Combine rows of ``shard`` and ``pilots``, sorted by shard. Empty shards have no row."""
        sizes = np.zeros(n_shards, np.int64)
        sizes[shards["shard"].to_numpy()] = pc.list_value_length(shards["pilots"])
        return cls(
            pc.list_flatten(shards["pilots"]).to_numpy(), np.r_[0, np.cumsum(sizes)]
        )

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's slot, which is arbitrary if unknown. Requires at least one slot."""
        shards = (
            hash_to_shard(hashes, len(self.bounds) - 1) if len(self.bounds) > 2 else 0
        )
        starts = self.bounds[shards]
        sizes = np.diff(self.bounds)[shards]
        pilots = self.pilots.take(starts + _hash_to_bucket(hashes, sizes), mode="clip")
        slots = starts + np.where(
            pilots < 0, ~pilots, _hash_to_slot(hashes, pilots, sizes)
        )
        return np.minimum(slots, len(self.pilots) - 1, out=slots)


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard. The mapping is monotonically non-decreasing."""
    return _scale_to_range(hashes, n_shards)


@dataclass(frozen=True)
class Lexicon:
    """Binary ``keys`` in slot order, with the ``counts`` used to select them."""

    hashing: PerfectHash
    keys: pa.Array
    counts: np.ndarray

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key, or ``MISSING`` if it is not in the lexicon."""
        if not len(self.keys):
            return np.full(len(keys), MISSING)
        slots = self.hashing.slots(hash_terms(keys))
        return np.where(pc.equal(self.keys.take(slots), keys), slots, MISSING)


def find_min_count_threshold(
    sizes_by_count: Sequence[tuple[int, int]], budget: int
) -> int:
    """Return the lowest count threshold such that all entries at or above it fit in ``budget``."""
    for count, size in sorted(sizes_by_count, reverse=True):
        if (budget := budget - size) < 0:
            return count + 1
    return 0


def _build_lexicon_shard(rows: pa.Table) -> pa.Table:
    """Build one lexicon shard. On a hash collision, keep only the first key in sort order."""
    rows = rows.sort_by("key").combine_chunks()
    hashes, first_idx = np.unique(hash_terms(rows["key"].chunk(0)), return_index=True)
    perfect_hash = PerfectHash.over(hashes)
    rows_by_slot = rows.take(first_idx[np.argsort(perfect_hash.slots(hashes))])
    arrays = {
        "keys": rows_by_slot["key"].chunk(0),
        "counts": rows_by_slot["count"].chunk(0),
    }
    arrays["pilots"] = pa.array(perfect_hash.pilots)
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **columns})


def build_frequent_key_lexicon(counts: DataFrame, max_bytes: int) -> Lexicon:
    """Build a lexicon of the most frequent keys that fit in ``max_bytes``.

    ``counts`` must be materialized, with one ``count`` per distinct ``key``. Shards are built on
    the executors. Callers need a fallback for keys that are not in the lexicon.
    """
    total_bytes = F.sum(F.length("key") + _BYTES_PER_KEY)
    # Small enough to collect: k distinct counts require at least k^2 / 2 occurrences.
    histogram = counts.groupBy("count").agg(total_bytes, F.count("*")).collect()
    threshold = find_min_count_threshold([row[:2] for row in histogram], max_bytes)
    n_shards = (
        sum(n_keys for count, _, n_keys in histogram if count >= threshold)
        // _SHARD_KEYS
        + 1
    )

    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(hash_to_shard(hash_terms(keys), n_shards))

    schema = "shard long, keys array<binary>, counts array<long>, pilots array<int>"
    shards = (
        counts.filter(F.col("count") >= threshold)
        .select(
            "key", "count", F.arrow_udf(assign_shards, "long")("key").alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(_build_lexicon_shard, schema)
        .toArrow()
        .sort_by("shard")
    )
    keys, key_counts = (
        shards[name].combine_chunks().flatten() for name in ("keys", "counts")
    )
    return Lexicon(PerfectHash.of_shards(shards, n_shards), keys, key_counts.to_numpy())

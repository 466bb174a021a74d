"""Size-partitioned MinHash containment search over an in-memory index of items.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
even if the document contains it. As in Zhu et al., "LSH Ensemble" (2016), partitioning by size
turns a containment threshold into a usable Jaccard threshold. Items are partitioned by shingle
count, in powers of two, and for each partition a document is split into blocks no larger than its
items. If a document contains a fraction ``t`` of an item's shingles, at any positions, then under
one permutation some block has the same MinHash as the item with probability at least ``t / 2``.
This determines the number of permutations. Candidates are verified against the whole document.

An item shorter than the shingle width is treated as a single shingle. Such items get one partition
per word count, and documents are shingled at those widths too.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playtally.llm.tasks import iter_text_chunks
from playtally.llm.words import (
    Words,
    lengths_to_run_ids,
    concat_ranges,
    mix_bits,
    lengths_to_offsets,
)

MATCHES_SCHEMA = "array<struct<item_id:long,containment:double>>"

_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)
_FILTER_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class ContainmentSettings:
    """Match criteria for contamination, and the maximum false negative probability.

    Benchmarks up to ``shard_bytes`` are broadcast and larger ones are joined, with the same result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def permutations(self) -> np.ndarray:
        """Odd 32-bit hash multipliers, enough to meet ``miss_probability`` at the threshold."""
        n_permutations = math.ceil(
            math.log(self.miss_probability) / math.log(1 - self.threshold / 2)
        )
        return (
            mix_bits(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )


class _SizePartition:
    """An index of MinHash signatures for items with a shingle count in ``[size, 2 * size)``."""

    def __init__(
        self, size: int, items: dict[int, np.ndarray], permutations: np.ndarray
    ) -> None:
        self._size = size
        self._permutations = permutations
        hashes = np.concatenate(list(items.values())).astype(np.uint32)
        starts = lengths_to_offsets(
            np.array([len(shingles) for shingles in items.values()])
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in permutations
            ]
        )
        keys = (np.arange(len(permutations))[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.tile(list(items), len(permutations))[order]
        self._filter = np.zeros(_FILTER_MASK + 1, bool)
        self._filter[minhashes & _FILTER_MASK] = True

    def candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's index with the items that share a MinHash with one of its blocks."""
        n_blocks = -(-counts // self._size)
        text_indices = lengths_to_run_ids(n_blocks)
        positions = (
            concat_ranges(0, n_blocks) * self._size + np.arange(self._size)[:, None]
        )
        blocks = hashes.take(
            lengths_to_offsets(counts)[text_indices]
            + np.minimum(positions, counts[text_indices] - 1)
        )
        minhashes = np.stack(
            [(blocks * multiplier).min(axis=0) for multiplier in self._permutations],
            axis=1,
        )
        block_indices, permutation_indices = np.nonzero(
            self._filter.take(minhashes & _FILTER_MASK)
        )
        keys = permutation_indices << 32 | minhashes[block_indices, permutation_indices]
        left, right = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        hits = np.unique(
            np.column_stack([text_indices[block_indices], left, right - left])[
                right > left
            ],
            axis=0,
        )
        hit_text_indices, starts = np.unique(hits[:, 0], return_index=True)
        for text_index, text_hits in zip(hit_text_indices, np.split(hits, starts[1:])):
            yield text_index, np.unique(
                self._items[concat_ranges(text_hits[:, 1], text_hits[:, 2])]
            )


class Item(NamedTuple):
    """An item's distinct ``shingles`` of ``width`` words."""

    width: int
    shingles: np.ndarray

    @property
    def block_size(self) -> int:
        """The size partition key: the shingle count (must be > 0) floored to a power of two."""
        return 1 << len(self.shingles).bit_length() - 1


def shingle_items(texts: pa.Array, shingle_words: int) -> Iterator[Item]:
    """Shingle each text and yield it as an ``Item``."""
    for _, chunk in iter_text_chunks(texts):
        words = Words.of(chunk)
        widths = words.per_text.clip(1, shingle_words).tolist()
        shingles_by_width = {width: words.shingles(width) for width in set(widths)}
        yield from (
            Item(width, np.unique(shingles_by_width[width][i]))
            for i, width in enumerate(widths)
        )


class ItemIndex:
    """An in-memory search index built from a non-empty table of ``item_id`` and ``text``."""

    def __init__(self, rows: pa.Table, settings: ContainmentSettings) -> None:
        self._threshold = settings.threshold
        self._ids = np.array(rows["item_id"].to_pylist(), object)
        items = list(
            shingle_items(rows["text"].combine_chunks(), settings.shingle_words)
        )
        self._sizes = np.array([len(item.shingles) for item in items])
        self._starts = lengths_to_offsets(self._sizes)
        self._hashes = np.concatenate([item.shingles for item in items])
        items_by_partition = defaultdict(dict)
        self._partitions = defaultdict(list)
        for i in np.flatnonzero(self._sizes):
            items_by_partition[items[i].width, items[i].block_size][i] = items[
                i
            ].shingles
        for (width, size), partition_items in items_by_partition.items():
            # A single shingle is the minimum under every permutation, so one permutation is enough.
            permutations = settings.permutations[: 1 if size == 1 else None]
            self._partitions[width].append(
                _SizePartition(size, partition_items, permutations)
            )

    def _containment(self, items: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        sizes = self._sizes[items]
        text_shingles = np.sort(shingles)
        item_shingles = self._hashes[concat_ranges(self._starts[items], sizes)]
        is_present = (
            text_shingles.take(
                np.searchsorted(text_shingles, item_shingles), mode="clip"
            )
            == item_shingles
        )
        return np.bincount(lengths_to_run_ids(sizes), is_present) / sizes

    def search(self, texts: list[bytes]) -> pa.Array:
        """Return the verified matches for each text, typed as ``MATCHES_SCHEMA``."""
        words = Words.of(texts)
        matches = [[] for _ in texts]
        for width, partitions in self._partitions.items():
            shingles = words.shingles(width)
            hashes = np.concatenate(shingles).astype(np.uint32)
            counts = np.array([len(text_shingles) for text_shingles in shingles])
            candidates = (
                pair
                for partition in partitions
                for pair in partition.candidates(hashes, counts)
            )
            for text_index, items in candidates:
                scores = self._containment(items, shingles[text_index])
                is_match = scores >= self._threshold
                matches[text_index] += zip(
                    self._ids[items[is_match]].tolist(), scores[is_match].tolist()
                )
        return pa.array(matches, _MATCHES_ARROW_TYPE)

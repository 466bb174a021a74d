"""Join-based containment search for benchmarks that are too large to broadcast.

A block and an item share a MinHash only if it comes from the same shingle. Documents are therefore
scanned once, emitting only the shingles that pass a Bloom filter of the benchmark, each with the
permutations under which it is its block's minimum. Joining these rows to the item shingles yields
the candidates and then their exact containment. Identical texts are deduplicated before any join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.containment import ContainmentSettings, shingle_items
from playtally.llm.tasks import matrix_to_list_array, iter_text_chunks, share
from playtally.llm.words import (
    Words,
    lengths_to_run_ids,
    concat_ranges,
    lengths_to_offsets,
)
from playtally.sources.workspace import materialize, stored_briefly

_ITEM_SHINGLES_SCHEMA = (
    "item long, width long, size long, n_shingles long, shingle long, minima long"
)
_HITS_SCHEMA = "digest binary, shingle long, block_minima array<long>"

# Cap the Bloom filter at 32 MB. Each shingle sets three bits in one word, all chosen by its hash.
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (40, 46, 52)


def text_digest(text: Column | str) -> Column:
    """Return the 128-bit digest that identifies a text in the result."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _compute_minhash_masks(
    shingles: np.ndarray,
    positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    settings: ContainmentSettings,
) -> np.ndarray:
    """Return a bitmask per position of the permutations under which it is its block's minimum."""
    starts, first_indices, block_indices = np.unique(
        starts, return_index=True, return_inverse=True
    )
    lengths = ends[first_indices] - starts
    hashes = shingles.astype(np.uint32)
    block_hashes = hashes[concat_ranges(starts, lengths)]
    masks = np.zeros(len(positions), np.int64)
    for i, multiplier in enumerate(settings.permutations):
        minhashes = np.minimum.reduceat(
            block_hashes * multiplier, lengths_to_offsets(lengths)
        )
        masks |= (hashes[positions] * multiplier == minhashes[block_indices]).astype(
            np.int64
        ) << i % 64
    return masks


def _build_item_shingles(items: DataFrame, settings: ContainmentSettings) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows, _ in iter_text_chunks(batch["text"])
        ):
            chunk_items = list(shingle_items(chunk["text"], settings.shingle_words))
            counts = np.array([len(item.shingles) for item in chunk_items])
            shingles, item_indices = np.concatenate(
                [item.shingles for item in chunk_items]
            ), lengths_to_run_ids(counts)
            bounds = (
                lengths_to_offsets(counts)[item_indices],
                np.cumsum(counts)[item_indices],
            )
            masks = _compute_minhash_masks(
                shingles, np.arange(len(item_indices)), *bounds, settings
            )
            item_columns = {
                "item": chunk["item"].to_numpy(),
                "width": np.array([item.width for item in chunk_items]),
                "size": np.array(
                    [len(item.shingles) and item.block_size for item in chunk_items]
                ),
                "n_shingles": counts,
            }
            columns = {
                name: values[item_indices] for name, values in item_columns.items()
            }
            yield pa.record_batch(
                columns | {"shingle": shingles.view(np.int64), "minima": masks}
            )

    return items.mapInArrow(compute_signatures, _ITEM_SHINGLES_SCHEMA)


def _build_bloom_filter(item_shingles: DataFrame) -> np.ndarray:
    bloom_filter = np.zeros(
        min(1 << item_shingles.count().bit_length(), _MAX_FILTER_WORDS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    word_index = F.col("shingle").bitwiseAND(len(bloom_filter) - 1)
    nonzero_words = (
        item_shingles.groupBy(word_index).agg(F.bit_or(F.expr(bitmask_sql))).toArrow()
    )
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(shingles: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    filter_words = bloom_filter[shingles & np.uint64(len(bloom_filter) - 1)]
    might_contain = np.uint64(1)
    for shift in _FILTER_SHIFTS:
        might_contain = might_contain & filter_words >> (shingles >> shift & 63)
    return np.flatnonzero(might_contain)


def _find_candidate_shingles(
    texts: DataFrame,
    item_shingles: DataFrame,
    block_sizes: list[int],
    settings: ContainmentSettings,
) -> DataFrame:
    """Return each text's shingles that pass the Bloom filter, with a bitmask per block size."""
    widths = item_shingles.agg(F.collect_set("width")).first()[0]
    bloom_filter = share(texts.sparkSession, _build_bloom_filter(item_shingles))

    def find_hits_for_width(
        digests: pa.Array, words: Words, width: int
    ) -> pa.RecordBatch:
        shingles_by_text = words.shingles(width)
        shingles = np.concatenate(shingles_by_text)
        counts = np.array([len(text_shingles) for text_shingles in shingles_by_text])
        positions = _probe_bloom_filter(shingles, bloom_filter.value)
        masks = []
        text_indices = lengths_to_run_ids(counts)[positions]
        for size in block_sizes if width == settings.shingle_words else [1]:
            starts = (
                positions
                - (positions - lengths_to_offsets(counts)[text_indices]) % size
            )
            ends = np.minimum(starts + size, np.cumsum(counts)[text_indices])
            masks.append(
                _compute_minhash_masks(shingles, positions, starts, ends, settings)
            )
        columns = {
            "digest": digests.take(text_indices),
            "shingle": shingles[positions].view(np.int64),
        }
        return pa.record_batch(
            columns | {"block_minima": matrix_to_list_array(np.column_stack(masks))}
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                words = Words.of(chunk)
                yield from (
                    find_hits_for_width(batch["digest"][rows], words, width)
                    for width in widths
                )

    texts_with_digest = texts.select(text_digest("text").alias("digest"), "text")
    return texts_with_digest.mapInArrow(search_batches, _HITS_SCHEMA).distinct()


def find_matches_by_join(
    texts: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return one materialized row of ``digest``, ``item_id`` and ``containment`` per match."""
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    item_shingles = materialize(_build_item_shingles(items, settings))
    block_sizes = sorted(item_shingles.agg(F.collect_set("size")).first()[0])
    size_index = F.array_position(
        F.lit(block_sizes).cast("array<long>"), F.col("size")
    ).cast("int")
    shared_minhash_mask = F.try_element_at("block_minima", size_index).bitwiseAND(
        F.col("minima")
    )
    with stored_briefly(
        _find_candidate_shingles(texts, item_shingles, block_sizes, settings)
    ) as hits:
        signatures = item_shingles.filter(F.col("minima") != 0)
        candidates = hits.join(signatures, "shingle").filter(shared_minhash_mask != 0)
        return materialize(
            candidates.select("digest", "item")
            .distinct()
            .join(item_shingles, "item")
            .join(hits, ["digest", "shingle"], "left_semi")
            .groupBy("digest", "item")
            .agg((F.count("*") / F.max("n_shingles")).alias("containment"))
            .filter(F.col("containment") >= settings.threshold)
            .join(items, "item")
            .select("digest", "item_id", "containment")
        )

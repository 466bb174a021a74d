"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

To find fingerprints within Hamming distance ``d``, each is split into ``d // 2 + 1`` segments, so
at least one segment differs by at most one bit. Every distinct segment value is indexed once per
bit, with that bit as a wildcard. An equi-join on these variants finds the values that are one bit
apart, and the candidate fingerprints are verified by their exact distance.

Cost stays linear even when a third of the corpus is duplicates. Identical fingerprints are
deduplicated first. Hot keys (segment values shared by many distinct fingerprints) are never paired
with each other: their fingerprints are connected through midpoints, which is still exact.

Joins between tables that grow with the corpus use sort-merge hints. Spark would otherwise estimate
size from the compressed files, ignoring row expansion, and collect millions of rows to broadcast.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.tasks import broadcast_if_small, per_text
from playtally.operators.graph import connected_components
from playtally.operators.joins import join_aggregate
from playtally.sources.workspace import materialize

BITS = 64
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_SEGMENT_KEYS = ["segment", "value"]


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    packed = b"".join(_compute_fingerprint(text, shingle_words) for text in texts)
    return pa.array(np.frombuffer(packed, np.int64))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return per_text(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def _build_bitmask(positions) -> int:
    unsigned = sum(1 << int(position) for position in positions)
    return unsigned - (unsigned >> (BITS - 1) << BITS)


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _find_one_bit_neighbours(
    segment_values: DataFrame, segments: list[np.ndarray]
) -> DataFrame:
    """Pair each segment ``value`` with every ``other`` observed value at Hamming distance 1."""
    bit_masks = F.array(
        *(
            _long_array_literal([_build_bitmask([bit]) for bit in segment])
            for segment in segments
        )
    )
    variants = segment_values.select(
        *_SEGMENT_KEYS, F.posexplode(bit_masks[F.col("segment")]).alias("at", "bit")
    )
    variant = F.col("value").bitwiseAND(F.bitwise_not("bit")).alias("variant")
    is_bit_set = F.col("value").bitwiseAND(F.col("bit")) != 0
    set_variants, unset_variants = (
        variants.filter(condition).select("segment", "at", variant)
        for condition in (is_bit_set, ~is_bit_set)
    )
    low = F.col("variant")
    high = F.col("variant").bitwiseOR(bit_masks[F.col("segment")][F.col("at")])
    directed_pairs = [
        F.struct(a.alias("value"), b.alias("other"))
        for a, b in ((low, high), (high, low))
    ]
    matched = set_variants.join(
        unset_variants.hint("merge"), ["segment", "at", "variant"]
    )
    return matched.select("segment", F.inline(F.array(*directed_pairs)))


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as all near pairs, without enumerating pairs.

    Two fingerprints are within ``max_distance`` if and only if some midpoint is within the inner
    radius (``max_distance // 2``) of one and the remaining distance of the other. All fingerprints
    near a midpoint are linked to one within its inner radius. The number of bits bounds how many
    fingerprints can share a midpoint.
    """
    inner_radius = max_distance // 2
    flip_masks = [
        _build_bitmask(positions)
        for n_flips in range(max_distance - inner_radius + 1)
        for positions in combinations(range(BITS), n_flips)
    ]
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    representative_id = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("doc_id"))
    ).over(midpoint_window)
    with_flips = fingerprints.withColumn(
        "flip", F.explode(_long_array_literal(flip_masks))
    )
    return with_flips.select("doc_id", representative_id.alias("partner"))


def _build_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build (``doc_id``, ``partner``) edges between near duplicates with distinct fingerprints."""
    segments = np.array_split(np.arange(BITS), max_distance // 2 + 1)
    segment_values = F.array(
        *(
            F.col("fingerprint").bitwiseAND(F.lit(_build_bitmask(bits)))
            for bits in segments
        )
    )
    doc_segments = fingerprints.select(
        "doc_id", "fingerprint", F.posexplode(segment_values).alias(*_SEGMENT_KEYS)
    )
    bucket_sizes = materialize(doc_segments.groupBy(*_SEGMENT_KEYS).count())
    hot_keys = broadcast_if_small(
        bucket_sizes.filter(F.col("count") > max_bucket_size).select(*_SEGMENT_KEYS)
    )
    shared_keys = bucket_sizes.filter(F.col("count").between(2, max_bucket_size))
    matches = _find_one_bit_neighbours(bucket_sizes, segments).unionByName(
        shared_keys.select(*_SEGMENT_KEYS, F.col("value").alias("other"))
    )
    partners = doc_segments.join(hot_keys, _SEGMENT_KEYS, "left_anti").select(
        "segment",
        F.col("value").alias("other"),
        F.col("doc_id").alias("partner"),
        F.col("fingerprint").alias("partner_print"),
    )
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("partner_print"))
    )
    candidates = matches.join(partners.hint("merge"), ["segment", "other"])
    verified_pairs = doc_segments.join(candidates.hint("merge"), _SEGMENT_KEYS).filter(
        hamming_distance.between(1, max_distance)
    )
    hot_key_fingerprints = doc_segments.join(
        hot_keys, _SEGMENT_KEYS, "left_semi"
    ).select("doc_id", "fingerprint")
    return verified_pairs.select("doc_id", "partner").unionByName(
        _build_midpoint_edges(hot_key_fingerprints.distinct(), max_distance)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 16,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``n_rows`` for each integer key.

    ``component_id`` is the smallest key reachable through edges of Hamming distance at most
    ``max_distance``. Texts are not truncated; null and empty texts form one group. Rows with a null
    key are excluded. The ``n_rows`` rows sharing a key are treated as one document with the
    smallest of their fingerprints. Other columns are ignored. ``max_bucket_size``, the fingerprint
    count above which a segment value is a hot key, affects performance only. Empty input returns
    no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"need shingle_words >= 1 and max_distance from 0 to {MAX_DISTANCE}"
        )
    fingerprints = materialize(
        documents.filter(F.col(key).isNotNull())
        .select(
            F.col(key).alias("doc_id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(
        _build_near_duplicate_edges(
            distinct_fingerprints, max_distance, max_bucket_size
        ),
        "doc_id",
        "partner",
    )
    groups = distinct_fingerprints.join(
        components.hint("merge"), F.col("doc_id") == F.col("node"), "left"
    ).select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return join_aggregate(fingerprints.hint("merge"), groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each near-duplicate group, unchanged.

    Ties on the key are broken by smallest fingerprint, then by row content. All rows with a null
    key are kept.
    """
    groups = find_near_duplicate_groups(
        documents, shingle_words, max_distance, key=key, text=text
    )
    is_representative = F.col("doc_id") == F.col("component_id")
    duplicates = materialize(groups.filter(~is_representative | (F.col("n_rows") > 1)))

    def filter_by_ids(ids: DataFrame, join_type: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return documents.join(ids, documents[key] == ids["doc_id"], join_type)

    unique_rows = filter_by_ids(duplicates, "left_anti")
    if duplicates.filter(is_representative).isEmpty():
        return unique_rows
    duplicate_key_rows = filter_by_ids(
        duplicates.filter(is_representative), "left_semi"
    ).select(F.struct("*").alias("row"))
    tiebreaker = F.struct(
        fingerprint(F.col("row")[text], shingle_words), F.to_json("row")
    )
    deduplicated_rows = (
        duplicate_key_rows.withColumn("preference", tiebreaker)
        .groupBy(F.col("row")[key])
        .agg(F.min_by("row", "preference").alias("chosen"))
    )
    return unique_rows.union(deduplicated_rows.select("chosen.*"))

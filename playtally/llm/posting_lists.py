"""Balanced posting lists of vectors, based on Chen et al., "SPANN" (2021).

Each vector is assigned to the list of its nearest centroid, and vectors near a boundary are
replicated to additional lists. The root centroids are fitted to a bounded sample and form an
in-memory graph. Oversized lists are then split recursively on Spark, so the number of lists scales
with the number of rows. Sublist centroids are kept in materialized tables.

List ids are assigned so that neighbouring lists share a page, the unit of work for a task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    smallest_k_indices,
    chunk_rows,
    squared_distances,
)
from playtally.llm.sampling import bounded_sample, hash_to_uniform
from playtally.llm.tasks import (
    broadcast_if_small,
    matrix_to_list_array,
    list_array_to_matrix,
    share,
)
from playtally.operators.joins import union_by_name
from playtally.sources.workspace import materialize

PAGE_BITS = 5

_SAMPLE_PER_LIST = 8
# Each split yields up to a page of sublists, so this depth is enough for any table.
_MAX_SPLITS = 10
# A vector's replicas are chosen from its nearest (this factor * max_replicas) centroids.
_REPLICA_CANDIDATE_FACTOR = 4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and partitioning a vector index.

    ``list_size`` is the target number of vectors per centroid. Root centroids are fitted to a
    sample of at most ``max_sample_values`` scalar values. Lists with more than ``max_list_size``
    distinct vectors are split. A vector is assigned to up to ``max_replicas`` lists whose centroids
    are within ``replica_ratio`` times the distance to its nearest centroid. A task holds about
    ``shard_vectors`` vectors and ``block_queries`` queries at a time.
    """

    list_size: int = 64
    max_list_size: int = 256
    max_replicas: int = 3
    replica_ratio: float = 1.15
    max_sample_values: int = 1 << 22
    shard_vectors: int = 4096
    block_queries: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.list_size <= self.max_list_size or self.max_replicas < 1:
            raise ValueError(
                "list_size must lie between 1 and max_list_size, max_replicas above 0"
            )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized postings (``vec_id``, ``vector``, ``list``) and their routing metadata.

    ``graph`` holds the root centroids. Each DataFrame in ``splits`` maps a split ``list`` to every
    ``sublist`` and its centroid ``vector``. ``sizes`` holds the ``size`` of each ``list``, split or
    not, counting each id only toward its nearest lists and ignoring additional replicas.
    """

    postings: DataFrame
    graph: Broadcast
    splits: Sequence[DataFrame]
    sizes: DataFrame
    dimensions: int
    settings: IndexSettings


def filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``vec_id`` and ``vector`` of rows with a non-null key and a finite, nonzero vector."""
    vectors = df.select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")
    )
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_null = F.forall("vector", lambda x: x.isNotNull())
    return vectors.filter(
        F.col("vec_id").isNotNull() & has_no_null & (max_abs > 0) & (max_abs < math.inf)
    )


def count_vectors_by_dimension(vectors: DataFrame, at_most: int) -> dict[int, int]:
    """How many vectors have each length. It is an error if there are too many lengths."""
    counts = dict(
        vectors.groupBy(F.size("vector")).count().limit(at_most + 1).collect()
    )
    if len(counts) > at_most:
        raise ValueError(
            f"vectors come in too many lengths, among them {sorted(counts)}"
        )
    return counts


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    settings: IndexSettings,
) -> DataFrame:
    """Apply ``compare`` to each (left block, right shard) pair per key; either may be empty."""

    def count_buckets(df: DataFrame, bucket_size: int, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / bucket_size).alias(name))

    shard_counts = count_buckets(
        right, max(settings.shard_vectors, 1 << PAGE_BITS), "n_shards"
    )
    block_counts = count_buckets(left, settings.block_queries, "n_blocks")
    grid = broadcast_if_small(materialize(shard_counts.join(block_counts, key)))

    def salt_and_group(df: DataFrame, salt_col: str, exploded_col: str):
        salt = F.pmod(F.xxhash64(*df.columns), F.col(f"n_{salt_col}s")).alias(salt_col)
        exploded_salt = F.explode(
            F.sequence(F.lit(0), F.col(f"n_{exploded_col}s") - 1)
        ).alias(exploded_col)
        return (
            df.join(grid, key)
            .select(*df.columns, salt, exploded_salt)
            .groupBy(key, "shard", "block")
        )

    cogrouped = salt_and_group(left, "block", "shard").cogroup(
        salt_and_group(right, "shard", "block")
    )
    return cogrouped.applyInArrow(compare, schema)


def centroid_distances(
    vectors: pa.ChunkedArray, centroids: pa.ChunkedArray
) -> np.ndarray:
    """Return pairwise distances between vectors and the sublist centroids of one list.

    The points may be very close together, so they are recentred to preserve precision.
    """
    if not (len(vectors) and len(centroids)):
        return np.zeros((len(vectors), len(centroids)))
    points = list_array_to_matrix(vectors)
    centres = list_array_to_matrix(centroids)
    return np.sqrt(squared_distances(points - centres[0], centres - centres[0]))


def _fit_distinct_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = fit_balanced_centroids(sample, max(min(n_centroids, len(sample)), 1))
    _, unique_idx = np.unique(
        (centroids - sample[0]).astype(np.float32), axis=0, return_index=True
    )
    return centroids[np.sort(unique_idx)]


def _assign_posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, settings: IndexSettings
) -> pa.ListArray:
    """Return each vector's posting list ids, nearest first.

    A centroid is skipped if it is closer to an already selected centroid than to the vector: a
    query that probes it is likely to probe the selected one too.
    """
    sq_dists = squared_distances(vectors, centroids)
    list_ids = smallest_k_indices(
        sq_dists, _REPLICA_CANDIDATE_FACTOR * settings.max_replicas
    )
    sq_dists = np.take_along_axis(sq_dists, list_ids, axis=1)
    candidates = centroids[list_ids]
    sq_norms = (candidates**2).sum(axis=2)
    centroid_sq_dists = (
        sq_norms[:, :, None]
        + sq_norms[:, None]
        - 2 * candidates @ candidates.swapaxes(1, 2)
    )
    selected = sq_dists <= max(settings.replica_ratio, 1) ** 2 * sq_dists[:, :1]
    for rank in range(1, list_ids.shape[1]):
        already_selected = selected[:, :rank]
        is_redundant = (
            already_selected
            & (centroid_sq_dists[:, rank, :rank] < sq_dists[:, rank, None])
        ).any(axis=1)
        selected[:, rank] &= ~is_redundant & (
            already_selected.sum(axis=1) < settings.max_replicas
        )
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(selected.sum(axis=1))], list_ids[selected]
    )


def _fit_sublist_centroids(members: DataFrame, settings: IndexSettings) -> DataFrame:
    """Fit and materialize sublist centroids from a few hundred of each list's ``n`` vectors."""

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("hash")
        n_sublists = min(
            math.ceil(sample["n"][0].as_py() / settings.list_size), 1 << PAGE_BITS
        )
        centroids = _fit_distinct_centroids(
            list_array_to_matrix(sample["vector"]), n_sublists
        )
        sublist_ids = sample["first"][0].as_py() + np.arange(len(centroids))
        parent_ids = sample["list"][: len(centroids)]
        return pa.table(
            {
                "list": parent_ids,
                "sublist": sublist_ids,
                "vector": matrix_to_list_array(centroids),
            }
        )

    is_sampled = (
        hash_to_uniform("split", "list", "vector") * F.col("n")
        < 2 * _SAMPLE_PER_LIST << PAGE_BITS
    )
    # The sublists of each list get their own page in the negative id range.
    page = F.bitwise_not(F.shiftrightunsigned(F.xxhash64("list"), PAGE_BITS + 1))
    sample = members.filter(is_sampled).select("list", "n", "vector").distinct()
    first_sublist_id = F.shiftleft(page, PAGE_BITS)
    training_data = sample.withColumns(
        {"hash": F.xxhash64("vector"), "first": first_sublist_id}
    )
    schema = "list long, sublist long, vector array<double>"
    return materialize(training_data.groupBy("list").applyInArrow(fit, schema))


def _assign_nearest_sublist(members: pa.Table, sublists: pa.Table) -> pa.Table:
    sublists = sublists.sort_by("sublist")
    nearest = centroid_distances(members["vector"], sublists["vector"]).argmin(axis=1)
    postings = members.select(["vec_id", "vector", "above", "replica"])
    return postings.append_column("list", sublists["sublist"].take(nearest))


def _split_oversized_lists(
    postings: DataFrame, settings: IndexSettings
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized lists repeatedly, returning the final postings and each level's centroids."""
    finalized, splits = [], []
    while len(splits) < _MAX_SPLITS:
        list_sizes = postings.groupBy("list").agg(
            F.count_distinct(F.xxhash64("vector")).alias("n")
        )
        oversized = materialize(list_sizes.filter(F.col("n") > settings.max_list_size))
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        finalized.append(postings.join(oversized, "list", "left_anti"))
        members = postings.join(oversized, "list")
        splits.append(_fit_sublist_centroids(members, settings))
        to_reassign = members.drop("n").withColumn(
            "above", F.array_append("above", F.col("list"))
        )
        schema = postings.schema.toDDL()
        reassigned = cogroup_blocks(
            to_reassign, splits[-1], "list", _assign_nearest_sublist, schema, settings
        )
        postings = materialize(reassigned)
    return (
        materialize(union_by_name(postings, *finalized)) if finalized else postings
    ), splits


def _sizes(postings: DataFrame) -> DataFrame:
    path = F.min(F.array_append("above", F.col("list"))).alias("path")
    primary_paths = postings.filter(F.col("replica") == 0).groupBy("vec_id").agg(path)
    lists = primary_paths.select(F.explode("path").alias("list"))
    return materialize(lists.groupBy("list").agg(F.count("*").alias("size")))


def build_index(
    embeddings: DataFrame,
    settings: IndexSettings = IndexSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Index every row with an integer key and a valid vector; all must have the same dimension.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are skipped. Other
    columns are ignored, and an empty input produces an index that returns no results.
    """
    valid_df = filter_valid_vectors(embeddings, key, vector)
    ((dimensions, n_vectors),) = (
        count_vectors_by_dimension(valid_df, at_most=1) or {1: 0}
    ).items()
    max_sample_rows = max(settings.max_sample_values // dimensions, 1)
    sampled_vectors = bounded_sample(
        valid_df, "vec_id", max_sample_rows, n_vectors
    ).toArrow()["vector"]
    sample = (
        np.unique(list_array_to_matrix(sampled_vectors), axis=0)
        if len(sampled_vectors)
        else np.zeros((1, dimensions))
    )
    n_lists = min(
        math.ceil(n_vectors / settings.list_size), len(sample) // _SAMPLE_PER_LIST
    )
    graph = share(
        embeddings.sparkSession,
        CentroidGraph.over(_fit_distinct_centroids(sample, n_lists)),
    )

    def assign_lists(vectors: pa.Array) -> pa.Array:
        centroids = graph.value.centroids
        values_per_row = max(
            len(centroids),
            _REPLICA_CANDIDATE_FACTOR * settings.max_replicas * dimensions,
        )
        chunks = chunk_rows(list_array_to_matrix(vectors), values_per_row)
        return pa.concat_arrays(
            [_assign_posting_lists(chunk, centroids, settings) for chunk in chunks]
        )

    root_postings = valid_df.withColumn(
        "lists", F.arrow_udf(assign_lists, "array<long>")("vector")
    ).select(
        *valid_df.columns,
        F.array().cast("array<long>").alias("above"),
        F.posexplode("lists").alias("replica", "list"),
    )
    postings, splits = _split_oversized_lists(materialize(root_postings), settings)
    return VectorIndex(postings, graph, splits, _sizes(postings), dimensions, settings)

"""Approximate nearest neighbour search over balanced posting lists.

Each query traverses the in-memory centroid graph, descends into split lists, and probes the lists
whose centroid distance is close to that of the nearest centroid. Distances within the probed lists
are exact. To handle skew, each page of lists is partitioned into shards and its queries into
blocks, so even a cluster with a third of all vectors is spread over many tasks. Heavily duplicated
vectors are pruned to the copies that can win the tie-break.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.conditions import coalesce_zero
from playtally.llm.centroids import chunk_rows, squared_distances
from playtally.llm.posting_lists import (
    PAGE_BITS,
    IndexSettings,
    VectorIndex,
    build_index,
    centroid_distances,
    cogroup_blocks,
    filter_valid_vectors,
    count_vectors_by_dimension,
)
from playtally.llm.sampling import bounded_sample
from playtally.llm.tasks import (
    broadcast_if_small,
    list_array_to_matrix,
    to_struct_array,
)
from playtally.operators.joins import union_by_name
from playtally.sources.workspace import materialize

MAX_DISTINCT_DIMENSIONS = 16

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_ROUTE_SCHEMA = "array<struct<distance:double,list:long,size:long>>"
_ROUNDING_TOLERANCE = 1e-10
_MIN_BEAM, _WIDENING = 16, 1.2


@dataclass(frozen=True)
class ProbeSettings:
    """Settings that control how many posting lists a query probes.

    A query probes its ``min_lists`` nearest lists, and up to ``max_lists`` within
    ``distance_ratio``. If these hold too few vectors for a full result, it probes more lists until
    there are enough. ``beam`` is the beam width of the centroid search.
    """

    min_lists: int = 1
    max_lists: int = 16
    distance_ratio: float = 1.5
    beam: int = _MIN_BEAM


def _knn_in_block(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates by exact distance, then id, excluding itself."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(candidates):
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = list_array_to_matrix(queries["vector"])
        ids = candidates["vec_id"].to_numpy()
        vectors = list_array_to_matrix(candidates["vector"])
        # Keep extra rows so that duplicate ids cannot displace other neighbours.
        limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
        tolerance = _ROUNDING_TOLERANCE * (
            (query_vectors**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
        )
        for rows in chunk_rows(np.arange(len(query_vectors)), len(ids)):
            is_not_self = query_ids[rows, None] != ids
            approx_sq_dists = np.where(
                is_not_self, squared_distances(query_vectors[rows], vectors), np.inf
            )
            cutoff = (
                np.partition(approx_sq_dists, limit - 1, axis=1)[:, limit - 1]
                + tolerance[rows]
            )
            query_idx, candidate_idx = np.nonzero(
                is_not_self & (approx_sq_dists <= cutoff[:, None])
            )
            pair_chunks = chunk_rows(
                np.column_stack([rows[query_idx], candidate_idx]), vectors.shape[1]
            )
            scores = np.concatenate(
                [
                    np.linalg.norm(
                        query_vectors[chunk[:, 0]] - vectors[chunk[:, 1]], axis=1
                    )
                    for chunk in pair_chunks
                ]
            )
            ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            top_idx = np.lexsort((ids[candidate_idx], scores, query_idx))[ranks < limit]
            results.append(
                (
                    query_ids[rows[query_idx[top_idx]]],
                    ids[candidate_idx[top_idx]],
                    scores[top_idx],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _prune_duplicate_vectors(postings: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be among any query's ``k`` nearest neighbours.

    Identical vectors tie, and ties go to the smaller id. Keeping the first ``k + 1`` ids of each
    vector, one of which may be the query's own, therefore gives the same result as keeping all.
    """
    hashed = postings.withColumn("hash", F.xxhash64("vector"))
    counts = hashed.groupBy("hash").count()
    frequent_hashes = broadcast_if_small(
        materialize(counts.filter(F.col("count") > k + 1))
    )
    infrequent, duplicates = (
        hashed.join(frequent_hashes, "hash", how) for how in ("left_anti", "left_semi")
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all the duplicates.
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    top_duplicates = (
        duplicates.distinct().withColumn("place", rank).filter(F.col("place") <= k + 1)
    )
    return infrequent.unionByName(materialize(top_duplicates.drop("place"))).drop(
        "hash"
    )


def _filter_valid_queries(
    index: VectorIndex, queries: DataFrame, key: str, vector: str
) -> DataFrame:
    return filter_valid_vectors(queries, key, vector).filter(
        F.size("vector") == index.dimensions
    )


def _min_lists_for_k(k: int) -> Column:
    """Count the lists in ``route`` needed to cover ``k`` ids other than the query's own."""

    def accumulate(acc: Column, size: Column) -> Column:
        n_lists = acc["n_lists"] + (acc["n_ids"] <= k).cast("int")
        return F.struct(n_lists.alias("n_lists"), (acc["n_ids"] + size).alias("n_ids"))

    initial = F.struct(F.lit(0).alias("n_lists"), F.lit(0).cast("long").alias("n_ids"))
    return F.aggregate("route.size", initial, accumulate)["n_lists"]


def _sublist_distances(queries: pa.Table, sublists: pa.Table) -> pa.Table:
    sublists = sublists.sort_by("sublist")
    distances = centroid_distances(queries["vector"], sublists["vector"])
    query_idx, sublist_idx = np.indices(distances.shape).reshape(2, -1)
    columns = (
        queries["query"].take(query_idx),
        distances.ravel(),
        sublists["sublist"].take(sublist_idx),
    )
    return pa.table(list(columns), ["query", "distance", "list"])


def _route_queries(
    index: VectorIndex, valid_queries: DataFrame, beam: int, k: int
) -> DataFrame:
    """Materialize the queries with a ``route`` of their nearest leaf lists, sorted by distance."""
    graph = index.graph
    sizes = np.zeros(len(index.graph.value.centroids), np.int64)
    for list_id, size in index.sizes.filter(F.col("list") >= 0).collect():
        sizes[list_id] = size
    # At this beam width, even the smallest lists cover k ids other than the query's own.
    beam_width = max(beam, int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1)) + 1)

    def search_graph(vectors: pa.Array) -> pa.Array:
        lists, distances = graph.value.search(list_array_to_matrix(vectors), beam_width)
        entries = to_struct_array(
            distance=distances.ravel(), list=lists.ravel(), size=sizes[lists].ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(lists) + 1) * lists.shape[1], entries
        )

    columns = {
        "query": F.monotonically_increasing_id(),
        "route": F.arrow_udf(search_graph, _ROUTE_SCHEMA)("vector"),
    }
    routes = materialize(valid_queries.withColumns(columns))
    for split in index.splits:
        entries = routes.select("query", "vector", F.inline("route"))
        schema = "query long, distance double, list long"
        sublist_entries = cogroup_blocks(
            entries, split, "list", _sublist_distances, schema, index.settings
        )
        with_sizes = sublist_entries.join(index.sizes, "list", "left").withColumn(
            "size", coalesce_zero("size")
        )
        route = F.sort_array(
            F.collect_list(F.struct("distance", "list", "size"))
        ).alias("route")
        merged = union_by_name(
            with_sizes, entries.drop("vector").join(split, "list", "left_anti")
        )
        nearest = F.slice("route", 1, F.greatest(F.lit(beam), _min_lists_for_k(k)))
        refined = merged.groupBy("query").agg(route).withColumn("route", nearest)
        routes = materialize(routes.drop("route").join(refined, "query"))
    min_distance = F.greatest(F.col("route")[0]["distance"], F.lit(sys.float_info.min))
    ratios = F.transform("route.distance", lambda distance: distance / min_distance)
    return routes.withColumns({"ratios": ratios, "needed": _min_lists_for_k(k)})


def _find_exact_neighbours(index: VectorIndex, sample: pa.Table, k: int) -> list:
    """Collect the exact neighbours of the sampled queries, with their ``lists`` and ``roots``."""

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _knn_in_block(sample, batch, k).to_batches()

    primaries = index.postings.filter(F.col("replica") == 0).select("vec_id", "vector")
    root = F.coalesce(F.get("above", 0), F.col("list"))
    return (
        index.postings.join(
            F.broadcast(_ranked(primaries.mapInArrow(brute_force, _PAIRS_SCHEMA), k)),
            "vec_id",
        )
        .groupBy("query_id", "vec_id")
        .agg(F.collect_set("list").alias("lists"), F.collect_set(root).alias("roots"))
        .collect()
    )


def _find_cheapest_probing(
    routes: list[dict], ground_truth: list, min_hits: int, beam: int
) -> tuple[ProbeSettings, int]:
    """Return the settings that reach ``min_hits`` with the fewest probes, and their hit count.

    Each candidate ``max_lists`` is paired with the smallest sufficient distance ratio. If none
    finds enough true neighbours, fall back to probing every list in the beam.
    """
    routes_by_id = {row["vec_id"]: row for row in routes}
    hits = []
    for pair in ground_truth:
        entries = enumerate(
            zip(
                routes_by_id[pair.query_id]["list"],
                routes_by_id[pair.query_id]["ratios"],
            )
        )
        if hit := next(
            (
                (rank, ratio)
                for rank, (list_id, ratio) in entries
                if list_id in pair.lists
            ),
            None,
        ):
            hits.append(
                (0, 0) if hit[0] < routes_by_id[pair.query_id]["needed"] else hit
            )
    options = [(math.inf, beam, math.inf, len(hits))]
    for max_lists in {
        math.ceil(beam / _WIDENING**step) for step in range(4 * beam.bit_length())
    }:
        ratios = np.sort([ratio for rank, ratio in hits if rank < max_lists])
        if len(ratios) >= min_hits:
            ratio = max(float(ratios[min_hits - 1]), 1)
            list_counts = (
                np.searchsorted(row["ratios"], ratio, "right") for row in routes
            )
            cost = sum(min(n_lists, max_lists) for n_lists in list_counts)
            options.append((cost, max_lists, ratio, np.count_nonzero(ratios <= ratio)))
    _, max_lists, ratio, n_hits = min(options)
    return ProbeSettings(1, max_lists, ratio, beam), int(n_hits)


def tune_probing(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.96,
    max_sample_queries: int = 200,
    key: str = "vec_id",
    vector: str = "embedding",
) -> tuple[ProbeSettings, float]:
    """Return the cheapest probe settings that reach ``min_recall``, and the measured recall.

    Recall is measured on a bounded sample of the queries, against a brute-force scan of the
    whole index. It is 1 if there are no neighbours to find.
    """
    if not 0 < min_recall <= 1:
        raise ValueError(f"min_recall must lie between 0 and 1, got {min_recall}")
    # Sample independently of the centroid training set, whose vectors are unusually easy to route.
    valid_queries = _filter_valid_queries(index, queries, key, vector)
    sampled_queries = bounded_sample(
        valid_queries, "vec_id", max_sample_queries, purpose="recall"
    )
    sampled_queries = materialize(
        sampled_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    sample, graph, beam = sampled_queries.toArrow(), index.graph.value, _MIN_BEAM
    if not (ground_truth := _find_exact_neighbours(index, sample, k)):
        return ProbeSettings(), 1.0

    def measure_beam_recall(beam: int) -> float:
        root_lists = graph.search(list_array_to_matrix(sample["vector"]), beam)[
            0
        ].tolist()
        roots_by_query = dict(zip(sample["vec_id"].to_pylist(), map(set, root_lists)))
        return np.mean(
            [
                not roots_by_query[pair.query_id].isdisjoint(pair.roots)
                for pair in ground_truth
            ]
        )

    while (
        beam < len(graph.centroids) and measure_beam_recall(beam) < (1 + min_recall) / 2
    ):
        beam *= 2
    while True:
        routes = _route_queries(index, sampled_queries, beam, k).select(
            "vec_id", "route.list", "ratios", "needed"
        )
        min_hits = math.ceil(min_recall * len(ground_truth))
        probing, n_hits = _find_cheapest_probing(
            routes.toArrow().to_pylist(), ground_truth, min_hits, beam
        )
        if n_hits >= min_hits:
            return probing, n_hits / len(ground_truth)
        beam *= 4


def select_probed_lists(
    index: VectorIndex,
    queries: DataFrame,
    probing: ProbeSettings,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's ``vec_id`` and ``vector`` with the ``lists`` to probe."""
    valid_queries = _filter_valid_queries(index, queries, key, vector)
    routes = _route_queries(
        index, valid_queries, max(probing.beam, probing.max_lists, probing.min_lists), k
    )
    n_within_ratio = F.size(
        F.filter("ratios", lambda ratio: ratio <= probing.distance_ratio)
    )
    n_capped = F.least(n_within_ratio, F.lit(probing.max_lists))
    n_probes = F.greatest(n_capped, F.lit(probing.min_lists), "needed")
    return routes.select(
        "vec_id", "vector", F.slice("route.list", 1, n_probes).alias("lists")
    )


def _knn_in_page(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest ids among the given postings in its probed ``lists``."""
    lists = queries["lists"].combine_chunks()
    probed_lists = lists.flatten().to_numpy()
    query_idx = pc.list_parent_indices(lists).to_numpy()
    posting_lists = postings["list"].to_numpy()
    results = [_knn_in_block(queries, postings[:0], k)]
    for list_id in np.intersect1d(probed_lists, posting_lists):
        inputs = queries.take(query_idx[probed_lists == list_id]), postings.filter(
            posting_lists == list_id
        )
        results.append(_knn_in_block(*inputs, k))
    pairs = pa.concat_tables(results).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    query_ids, vec_ids, scores = (
        column.to_numpy() for column in pairs.aggregate([("score", "min")]).columns
    )
    order = np.lexsort((vec_ids, scores, query_ids))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[top_idx],
            "vec_id": vec_ids[top_idx],
            "score": scores[top_idx],
        }
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    probing: ProbeSettings,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``k`` neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance in double precision, and ties go to the smaller id. A query
    never matches its own id, and matches all others if there are fewer than ``k``. Queries that
    ``build_index`` would filter out, or whose dimension differs from the index's, return no rows.
    Rows that share an id are deduplicated, keeping the smallest distance.
    """

    def get_page_id(list_id: Column) -> Column:
        return F.shiftright(list_id, PAGE_BITS)

    probes = (
        select_probed_lists(index, queries, probing, k, key, vector)
        .withColumn(
            "page", F.explode(F.array_distinct(F.transform("lists", get_page_id)))
        )
        .withColumn(
            "lists",
            F.filter("lists", lambda list_id: get_page_id(list_id) == F.col("page")),
        )
    )
    postings = _prune_duplicate_vectors(
        index.postings.select("vec_id", "vector", "list"), k
    )
    paged_postings = postings.withColumn("page", get_page_id(F.col("list")))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _knn_in_page(block, shard, k)

    return _ranked(
        cogroup_blocks(
            probes, paged_postings, "page", search_shard, _PAIRS_SCHEMA, index.settings
        ),
        k,
    )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build an index, tune probing and run ``search``, adding the measured ``sample_recall``.

    Distance is undefined across dimensions, so each dimension is searched separately. Raises
    ``ValueError`` if the queries have more than ``MAX_DISTINCT_DIMENSIONS`` distinct dimensions.
    Empty inputs return no rows.
    """
    results = []
    for dimension in count_vectors_by_dimension(
        filter_valid_vectors(queries, key, vector), MAX_DISTINCT_DIMENSIONS
    ) or [0]:
        dim_embeddings, dim_queries = (
            df.filter(F.size(vector) == dimension) for df in (embeddings, queries)
        )
        index = build_index(dim_embeddings, settings, key, vector)
        probing, recall = tune_probing(index, dim_queries, k, key=key, vector=vector)
        neighbours = search(index, dim_queries, probing, k, key, vector)
        results.append(neighbours.withColumn("sample_recall", F.lit(recall)))
    return union_by_name(*results)

"""Tests for the vector index against brute-force nearest neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from playtally.llm.neighbours import (
    ProbeSettings,
    find_nearest_neighbours,
    select_probed_lists,
    search,
    tune_probing,
)
from playtally.llm.posting_lists import IndexSettings, build_index
from tests.llm.corpus import table
from tests.measuring import get_max_operator_rows
from tests.rows import values


def embeddings(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def run_neighbour_search(vectors_df, queries_df, settings=IndexSettings()):
    index = build_index(vectors_df, settings)
    probe_settings, recall = tune_probing(index, queries_df)
    return (
        index,
        probe_settings,
        recall,
        values(search(index, queries_df, probe_settings)),
    )


def test_clusters_are_balanced_and_graph_finds_nearest_centroids():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(8000, 8)) + 30 * rng.integers(0, 2, size=(8000, 8))
    centroids = fit_balanced_centroids(sample, 500)
    sq_distances = squared_distances(sample, centroids)
    assert np.bincount(sq_distances.argmin(axis=1)).max() < 4 * 16
    nearest_ids, distances = CentroidGraph.over(centroids).search(sample[:300], 16)
    assert (nearest_ids[:, 0] == sq_distances[:300].argmin(axis=1)).mean() > 0.97
    assert distances**2 == pytest.approx(
        np.take_along_axis(sq_distances[:300], nearest_ids, axis=1)
    )


def test_recall_with_one_third_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 12))
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    settings = IndexSettings(list_size=20, shard_vectors=200, block_queries=16)
    index, probe_settings, recall, neighbours = run_neighbour_search(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), settings
    )

    replica_counts_df = index.postings.groupBy("vec_id").count()
    replica_stats_df = replica_counts_df.agg(
        F.count("*"), F.min("count"), F.max("count")
    )
    assert tuple(replica_stats_df.first()) == (3000, 1, 3)
    assert probe_settings.max_lists < len(index.graph.value.centroids)
    assert [row[:2] for row in neighbours] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 11)
    ]
    hits = 0
    for query_id, _, vec_id, score in neighbours:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        assert score == pytest.approx(distances[vec_id], rel=1e-14)
        hits += vec_id in np.argsort(distances, kind="stable")[:10]
    assert hits / len(neighbours) == pytest.approx(recall) and recall >= 0.9
    assert [row[2:] for row in neighbours[:10]] == [
        (duplicate_id, 0) for duplicate_id in range(3, 33, 3)
    ]


def make_clustered_vectors(n_vectors):
    rng = np.random.default_rng(3)
    centres = 5 * rng.normal(size=(60, 8))
    return centres[rng.integers(60, size=n_vectors)] + rng.normal(size=(n_vectors, 8))


@pytest.mark.parametrize("n_vectors", [600, 6000])
def test_list_size_is_bounded_beyond_sample_and_ratios_prune_replicas_and_probes(
    spark, n_vectors
):
    vectors = make_clustered_vectors(n_vectors)
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(
        vectors_df, IndexSettings(16, max_list_size=40, max_sample_values=32 * 8)
    )
    list_sizes = dict(index.postings.groupBy("list").count().collect())
    assert len(index.graph.value.centroids) == 4 and max(list_sizes.values()) <= 40
    assert n_vectors < sum(list_sizes.values()) < 1.6 * n_vectors

    probe_settings, _ = tune_probing(index, vectors_df.filter("vec_id % 4 = 1"))
    held_out_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours = values(
        search(index, held_out_df, probe_settings), "query_id", "vec_id"
    )
    ground_truth = np.argsort(squared_distances(vectors[::20], vectors))[:, 1:11]
    assert (
        sum(vec_id in ground_truth[query_id // 20] for query_id, vec_id in neighbours)
        >= 0.9 * ground_truth.size
    )

    def mean_comparisons(probe_settings):
        probed_lists = values(
            select_probed_lists(index, held_out_df, probe_settings), "lists"
        )
        return np.mean(
            [
                sum(list_sizes.get(list_id, 0) for list_id in list_ids)
                for list_ids in probed_lists
            ]
        )

    assert mean_comparisons(probe_settings) < min(
        300, mean_comparisons(replace(probe_settings, distance_ratio=math.inf))
    )


def test_duplicate_vectors_avoid_all_pairs_comparison(spark):
    vectors_df = embeddings(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in [*range(600), *[0, 1] * 20]]
    )
    index = build_index(vectors_df, IndexSettings(shard_vectors=16, block_queries=16))
    expected = [
        (query_id, rank, duplicate_id, 0)
        for query_id in range(600)
        for rank, duplicate_id in enumerate(
            [duplicate_id for duplicate_id in range(4) if duplicate_id != query_id][:3],
            1,
        )
    ]
    assert values(search(index, vectors_df, ProbeSettings(), k=3)) == expected
    assert (
        get_max_operator_rows(
            spark, lambda: [search(index, vectors_df, ProbeSettings(), k=3)]
        )
        <= 3 * 640
    )


@pytest.mark.parametrize("k", [40, 500])
def test_search_probes_more_lists_until_k_neighbours_are_found(spark, k):
    vectors = np.random.default_rng(2).normal(size=(200, 4)).tolist()
    vectors_df = embeddings(spark, list(enumerate(vectors)) * 2)
    index = build_index(vectors_df, IndexSettings(list_size=8))
    neighbours_df = search(
        index,
        vectors_df.filter("vec_id < 5"),
        ProbeSettings(min_lists=1, max_lists=1),
        k=k,
    )
    ranks = range(1, min(k, 199) + 1)
    assert values(neighbours_df, "query_id", "rank") == [
        (q, rank) for q in range(5) for rank in ranks
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (3, [9.0, 9.0]),
        (3, [1.0, 2.0]),
        (2, [-1.0, 0.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    assert run_neighbour_search(vectors_df, vectors_df.filter("vec_id != 3"))[-1] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, math.sqrt(8)),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors = [[1.0], [1.0, 2.0], [4.0], [1.0, 4.0], [6.0], [1.0, 2.0, 3.0]]
    vectors_df = embeddings(spark, list(enumerate(vectors)))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 2"), k=1
    )
    assert values(neighbours_df) == [(0, 1, 2, 3.0, 1.0), (1, 1, 3, 2.0, 1.0)]
    with pytest.raises(ValueError, match="too many lengths"):
        build_index(vectors_df)


def test_empty_table_has_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert run_neighbour_search(empty_df, empty_df)[2:] == (1, [])
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []

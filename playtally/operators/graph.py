"""Connected components using alternating large-star and small-star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is polylogarithmic in component size, regardless of diameter, and the
number of edges never increases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.ordered import overall, with_salted_aggregates
from playtally.sources.workspace import IterativeMaterializer


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_salted_aggregates(
        edges, ["node"], "neighbour", smallest=overall(F.min, F.col("neighbour"))
    )


def _edge(node: Column | str, neighbour: Column | str) -> Column:
    return F.struct(node, neighbour).cast("struct<node:bigint,neighbour:bigint>")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(F.array(_edge("node", "neighbour"), _edge("neighbour", "node")))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_smallest_neighbour(_symmetrize_edges(edges))
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("smallest", "node").alias("neighbour"),
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_smallest = F.col("neighbour") == F.col("smallest")
    return (
        _with_smallest_neighbour(edges)
        .select(
            F.when(is_smallest, F.col("node"))
            .otherwise(F.col("neighbour"))
            .alias("node"),
            F.col("smallest").alias("neighbour"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
        .filter((F.col("smallest") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated integer ``node`` with the smallest node ID in its ``component``."""
    materializer = IterativeMaterializer()
    edges = materializer.store(
        df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materializer.store(_small_star(_large_star(edges)))
    roots = edges.select(F.col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")

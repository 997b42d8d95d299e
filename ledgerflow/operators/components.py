"""Connected components by iterative graph contraction.

In each iteration, every node merges into the highest-degree node among itself and its neighbours,
with ties broken by a reseeded hash. Stars collapse in one iteration and paths shrink by a constant
factor, so the iteration count is logarithmic in the longest path and the edge set keeps shrinking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join
from ledgerflow.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns ``node`` and ``component`` for every node with an edge to another node. Each component
    is identified by one of its nodes.
    """
    edges = _distinct_edges(edges.toDF("a", "b"))
    merge_history = []
    while not edges.isEmpty():
        merges = materialise(_choose_merges(edges, seed=len(merge_history)))
        merge_history.append(merges)
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, merges)
        edges = _distinct_edges(edges)

    if not merge_history:
        return edges.toDF("node", "component")
    labels = merge_history.pop()
    for merges in reversed(merge_history):
        labels = materialise(_relabel(merges, "component", labels))
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialise(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.union(edges.select("b", "a")).toDF("node", "component")
    degrees = candidates.groupBy("component").agg(F.count("*").alias("degree"))
    self_loops = degrees.withColumn("node", F.col("component"))
    priority = F.struct("degree", F.xxhash64("component", F.lit(seed)), "component")
    return (
        lookup_join(candidates, degrees, ["component"], "inner")
        .unionByName(self_loops)
        .groupBy("node")
        .agg(F.max(priority)["component"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = lookup_join(df, merges.toDF(column, "_merged"), [column])
    return joined.withColumn(column, F.coalesce("_merged", column)).select(*df.columns)

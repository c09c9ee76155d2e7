"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import HotKeys, find_hot_keys, salted_join
from orderloom.operators.lineage import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`node`, `neighbour`) edges with the minimum id in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until every
    component is a star around its minimum node. The edge count never grows, and even a long chain
    converges in a logarithmic number of iterations. Edge direction and self-loops are ignored.
    """
    checkpointer = IterationCheckpointer()
    endpoints = edges.select(
        F.greatest("node", "neighbour"), F.least("node", "neighbour")
    )
    graph = checkpointer.advance(
        endpoints.toDF("high", "low").filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(graph):
        # A large-star step does not change the `high` endpoints, so their hot keys stay the same.
        graph = checkpointer.advance(
            _small_star(_large_star(graph), hubs=find_hot_keys(graph, "high"))
        )
    roots = graph.select("low", "low").distinct()
    return graph.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = salted_join(min_neighbours, edges, "low", "right")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(_min_neighbours(edges), edges, "high", hot=hubs)
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    violates_star = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )

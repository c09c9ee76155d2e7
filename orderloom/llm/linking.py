"""Shared near-duplicate search utilities: tiled pairwise comparison and connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.runtime import store
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import lookup_join


def deal_into_tiles(
    members: DataFrame, is_query: Column, side: int, is_candidate: Column | None = None
) -> DataFrame:
    """Partition the query-by-candidate comparison matrix of each `cell` into tiles.

    By default all members are candidates. A tile has at most about `side` rows and columns, so a
    skewed cell is spread over many tasks without losing any pair. Members are identified by `node`.
    Returns one row per member and `tile` it belongs to, with the flags `in_rows` (queries only) and
    `in_columns` (candidates only).
    """
    is_candidate = F.lit(True) if is_candidate is None else is_candidate

    def count_splits(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / side), F.lit(1))

    grid_rows = F.col("down")
    grid_cols = F.col("across")
    grid_sizes = members.groupBy("cell").agg(
        count_splits(is_query).alias("down"), count_splits(is_candidate).alias("across")
    )
    large_cells = store(grid_sizes.filter(grid_rows * grid_cols > 1))
    with_grid_size = lookup_join(members, large_cells, "cell").fillna(
        1, ["down", "across"]
    )

    row = F.pmod(F.xxhash64("node"), grid_rows)
    column = F.pmod(F.xxhash64("node"), grid_cols)
    column_tiles = F.sequence(column, grid_rows * grid_cols - 1, grid_cols)
    row_tiles = F.sequence(row * grid_cols, (row + 1) * grid_cols - 1)
    tiles = (
        F.when(~is_candidate, row_tiles)
        .when(is_query & (grid_cols > 1), F.array_union(column_tiles, row_tiles))
        .otherwise(column_tiles)
    )
    return with_grid_size.withColumn("tile", F.explode(tiles)).select(
        *members.columns,
        "tile",
        (is_query & (F.floor(F.col("tile") / grid_cols) == row)).alias("in_rows"),
        (is_candidate & (F.col("tile") % grid_cols == column)).alias("in_columns"),
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply edges to the union-find array `roots` in place. Each root is its component's minimum.

    Tasks emit these roots instead of edges, whose count is quadratic in a group of duplicates.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots[:] = next_roots


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`: the minimum `first_id` in each `node`'s connected component.

    Expects checkpointed `nodes`, and `edges` as (`node`, `neighbour`) pairs.
    """
    assigned = nodes.join(connected_components(edges), "node", "left")
    assigned = store(assigned.withColumn("component", F.coalesce("component", "node")))
    min_ids = assigned.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("nodes")
    )
    labeled = lookup_join(
        assigned, store(min_ids.filter(F.col("nodes") > 1).drop("nodes")), "component"
    )
    component_id = F.coalesce("component_id", "first_id").alias("component_id")
    return labeled.select(*nodes.columns, component_id)

"""Near-duplicate embedding detection with an exact metric range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance r. Each
vector's primary cell is that of its nearest pivot. The line between two vectors in different cells
crosses the hyperplane bisecting their pivots, so by the triangle inequality their distances to that
hyperplane sum to at most their distance from each other. If they match, one of them is therefore
within r/2 of the hyperplane and is replicated into the other's cell. Cells are then joined
independently.

Hyperplanes cannot separate a dense cluster of near-duplicates, so such a cluster gets its own cell:
the ball of radius r/2 around its centroid. By the same inequality, all vectors in the ball match
each other and are counted without pairwise comparison. They are compared only with the replicas in
that cell, which are all other vectors within 3r/2 of the centroid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import Batches, lengths_to_offsets, to_list_array
from orderloom.llm.linking import deal_into_tiles, union_components, with_component_id
from orderloom.llm.runtime import prepare_session, store
from orderloom.operators.joins import lookup_join

# The pivots are broadcast and take at most 64 MiB. The choice of pivots does not affect the matches.
MAX_PIVOTS = 8192
MAX_PIVOT_COMPONENTS = 1024

# Minimum number of nearby sampled vectors that indicates a dense cluster.
MIN_DENSE_CELL_SAMPLES = 3

# Tolerance so that rounding never drops a required replica or wrongly puts a vector in a ball.
_MARGIN = 1e-6
_VECTORS_PER_BATCH = 256

_CELL_ASSIGNMENT_SCHEMA = (
    "node string, space string, copies long, unit array<double>, "
    "home int, in_ball boolean, visits array<int>"
)
_MATCHES_SCHEMA = "node string, neighbour string, partners long"


@dataclass(frozen=True)
class _Layout:
    """Cell layout for matches within `radius`: balls around `centres` first, then pivot cells."""

    centres: np.ndarray
    pivots: np.ndarray
    radius: float

    @classmethod
    def around(cls, sample: np.ndarray, radius: float) -> "_Layout":
        """Use sampled unit vectors as pivots, reducing each dense cluster to a ball and one pivot."""
        centres, is_pivot = [], np.ones(len(sample), bool)
        for i, vector in enumerate(sample):
            if is_pivot[i]:
                is_near = is_pivot[i:] & (sample[i:] @ vector >= 1 - radius**2 / 2)
                if (
                    len(cluster := i + np.flatnonzero(is_near))
                    >= MIN_DENSE_CELL_SAMPLES
                ):
                    centres.append(sample[cluster].mean(axis=0))
                    is_pivot[cluster[1:]] = False
        return cls(
            np.reshape(centres, (len(centres), sample.shape[1])),
            sample[is_pivot],
            radius,
        )

    def cells_of(
        self, unit_vectors: np.ndarray, n_pivots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's primary cell and a mask of the other cells it is replicated to."""
        n_dims = min(unit_vectors.shape[1], self.pivots.shape[1])
        unit_vectors = unit_vectors[:, :n_dims]
        centres = self.centres[:, :n_dims]
        distances = np.sqrt(
            (1 + np.square(centres).sum(axis=1) - 2 * unit_vectors @ centres.T).clip(
                min=0
            )
        )
        in_balls = distances <= self.radius / 2 - _MARGIN
        nearest, bordering = self._nearest_and_bordering(
            unit_vectors, self.pivots[:n_pivots, :n_dims]
        )
        bordering[in_balls.any(axis=1)] = False

        primary_cells = np.hstack([in_balls, nearest]).argmax(axis=1)
        replica_mask = np.hstack(
            [distances <= 3 * self.radius / 2 + _MARGIN, bordering]
        )
        replica_mask[np.arange(len(unit_vectors)), primary_cells] = False
        return primary_cells, replica_mask

    def _nearest_and_bordering(
        self, unit_vectors: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of each vector's nearest pivot and of the pivot cells within r/2 of it."""
        similarity = unit_vectors @ pivots.T
        nearest = similarity.argmax(axis=1)
        sq_norms = np.square(pivots).sum(axis=1)
        pivot_dist = np.sqrt(
            (sq_norms[nearest, None] + sq_norms - 2 * pivots[nearest] @ pivots.T).clip(
                min=0
            )
        )
        # The distance to the hyperplane bisecting two pivots is `gap / pivot_dist`.
        gap = similarity.max(axis=1, keepdims=True) - similarity
        return (
            np.arange(len(pivots)) == nearest[:, None],
            gap <= self.radius / 2 * pivot_dist + _MARGIN,
        )


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    cell_size: int = 512,
    tile_side: int = 2048,
) -> DataFrame:
    """Group rows whose `embedding` cosine similarity is at least `min_cosine`, in double precision.

    Rows are compared only if they have the same dimension and the same non-null value of `within`.
    A vector that is null, zero, or has a null or non-finite element matches nothing. Identical
    vectors are deduplicated before the search; duplicate rows still match each other.

    Returns `vec_id`, `n_links` (the number of directly matching rows), `component_id` (the minimum
    id in the connected component, null only if all its ids are null) and `kept` (whether
    `component_id` is the row's own id).
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    prepare_session(vectors.sparkSession)
    rows = _with_comparison_keys(
        vectors, F.col(within).cast("string") if within else F.lit("")
    )
    nodes = store(
        rows.dropna(subset="node")
        .groupBy("node", "space", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    assignments = store(
        _partition_into_cells(nodes, math.sqrt(2 - 2 * min_cosine), cell_size)
    )
    matches = store(
        _join_cells(assignments, min_cosine, tile_side).union(
            _count_ball_edges(assignments)
        )
    )

    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_component_id(nodes.select("node", "first_id", "copies"), matches)
    components = store(components.join(match_counts, "node", "left"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "partners", F.lit(0)
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(store(rows.select("vec_id", "node")), components, "node").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_comparison_keys(vectors: DataFrame, label: Column) -> DataFrame:
    """Add the blocking key `space` and the deduplication key `node` (null for invalid rows)."""
    rows = vectors.select(
        "vec_id",
        label.alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    blocking_key = F.concat_ws(":", F.size("vector"), "label")
    digest = F.concat_ws(
        ":",
        *(F.hex(F.xxhash64(F.lit(salt), blocking_key, "vector")) for salt in (0, 1)),
    )
    node = F.when(is_valid, digest)
    return rows.select(
        "vec_id", "vector", blocking_key.alias("space"), node.alias("node")
    )


def _partition_into_cells(nodes: DataFrame, radius: float, cell_size: int) -> DataFrame:
    """Assign vectors to cells. Each `space` takes one pivot per cell from a shared random sample."""
    n_cells = F.least(F.ceil(F.count("*") / cell_size), F.lit(MAX_PIVOTS)).alias(
        "cells"
    )
    cell_counts = store(nodes.groupBy("space").agg(n_cells))
    sampled = nodes.orderBy(F.hash("node")).limit(
        cell_counts.agg(F.max("cells")).first()[0] or 0
    )
    sampled = (
        sampled.select(F.slice("vector", 1, MAX_PIVOT_COMPONENTS))
        .toArrow()[0]
        .to_numpy()
    )
    sample_matrix = np.zeros((len(sampled), max(map(len, sampled), default=0)))
    for padded, vector in zip(sample_matrix, sampled):
        padded[: len(vector)] = _l2_normalize(vector)
    layout = nodes.sparkSession.sparkContext.broadcast(
        _Layout.around(sample_matrix, radius)
    )
    assign = partial(_assign_cells, layout=layout)
    return lookup_join(nodes, cell_counts, "space").mapInArrow(
        assign, _CELL_ASSIGNMENT_SCHEMA
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale nonzero vectors to unit length. Dividing by the max magnitude first avoids overflow."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True).clip(min=1)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _assign_cells(
    batches: Batches, layout: Broadcast[_Layout]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.column_stack(
            [pc.list_value_length(batch["vector"]), batch["cells"]]
        )
        for n_dims, n_cells in np.unique(shapes, axis=0):
            shape_group = batch.filter((shapes == (n_dims, n_cells)).all(axis=1))
            for start in range(0, len(shape_group), _VECTORS_PER_BATCH):
                rows = shape_group.slice(start, _VECTORS_PER_BATCH)
                unit_vectors = _l2_normalize(_to_matrix(rows["vector"]))
                primary_cells, replica_mask = layout.value.cells_of(
                    unit_vectors, n_cells
                )
                yield pa.record_batch(
                    {
                        **{name: rows[name] for name in ("node", "space", "copies")},
                        "unit": to_list_array(
                            unit_vectors.ravel(), np.arange(len(rows) + 1) * n_dims
                        ),
                        "home": primary_cells.astype(np.int32),
                        "in_ball": primary_cells < len(layout.value.centres),
                        "visits": to_list_array(
                            replica_mask.nonzero()[1].astype(np.int32),
                            lengths_to_offsets(replica_mask.sum(axis=1)),
                        ),
                    }
                )


def _count_ball_edges(assignments: DataFrame) -> DataFrame:
    """Count the matches within each ball, in the same output format as `_join_tile`."""
    members = assignments.filter("in_ball").select(
        "node", "copies", _cell_key("home").alias("cell")
    )
    balls = members.groupBy("cell").agg(
        F.min("node").alias("neighbour"), F.sum("copies").alias("rows")
    )
    match_count = (F.col("rows") - F.col("copies")).alias("partners")
    return lookup_join(members, store(balls), "cell").select(
        "node", "neighbour", match_count
    )


def _cell_key(index_column: str) -> Column:
    return F.concat_ws(":", index_column, "space")


def _join_cells(assignments: DataFrame, min_cosine: float, tile_side: int) -> DataFrame:
    members = assignments.withColumn(
        "pivot", F.explode(F.array_prepend("visits", F.col("home")))
    )
    is_primary = F.col("pivot") == F.col("home")
    members = members.withColumns(
        {"cell": _cell_key("pivot"), "visits": F.when(is_primary, F.col("visits"))}
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    is_candidate = ~(is_primary & F.col("in_ball"))
    tiles = deal_into_tiles(members.drop("space"), is_primary, tile_side, is_candidate)
    return tiles.groupBy("cell", "tile").applyInArrow(join_tile, _MATCHES_SCHEMA)


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched `node` with its number of matching rows in this tile (`partners`) and
    the root of its connected component within the tile (`neighbour`).
    """
    left, right = _find_tile_edges(tile, min_cosine)
    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(left, copies[right], len(tile))
    match_counts = (match_counts + np.bincount(right, copies[left], len(tile))).astype(
        np.int64
    )
    sort_order = pc.sort_indices(tile["node"]).to_numpy()
    rank = np.argsort(sort_order)
    roots = np.arange(len(tile))
    union_components(roots, rank[left], rank[right])
    neighbours = tile["node"].take(sort_order[roots[rank]])
    matches = pa.table(
        {"node": tile["node"], "neighbour": neighbours, "partners": match_counts}
    )
    return matches.filter(match_counts > 0)


def _find_tile_edges(
    tile: pa.Table, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges owned by this tile, so that each edge is counted exactly once."""
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_rows", "in_columns")
    )
    unit_vectors = _to_matrix(tile["unit"])
    left, right = np.nonzero(unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine)
    left, right = rows[left], columns[right]

    cell = tile["pivot"][0].as_py()
    primary_cells = tile["home"].to_numpy()
    rank = pc.rank(tile["node"]).to_numpy()
    replicas = tile["visits"].combine_chunks()
    replica_keys = (
        pc.list_parent_indices(replicas).to_numpy() * MAX_PIVOTS
        + replicas.flatten().to_numpy()
    )
    # Vectors replicated into each other's cells match twice. The lower-numbered cell owns the edge.
    is_duplicate = (primary_cells[right] < cell) & np.isin(
        left * MAX_PIVOTS + primary_cells[right], replica_keys
    )
    is_owned = np.where(
        primary_cells[right] == cell, rank[left] < rank[right], ~is_duplicate
    )
    return left[is_owned], right[is_owned]

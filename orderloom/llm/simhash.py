"""Near-duplicate document detection with SimHash and pigeonring filtering.

Split the 64 bits into a ring of m segments. If two fingerprints differ in at most t bits, there is
a starting segment from which every chain of l consecutive segments differs in at most l * t / m
bits (Qin and Xiao, PVLDB 2018). The first segments of a chain form the join keys, the later ones
prune candidates that share a key, and only the remaining pairs get a full Hamming distance check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    positions_within_segments,
    slice_by_weight,
)
from orderloom.llm.corpus import document_key, sanitized_text
from orderloom.llm.linking import deal_into_tiles, union_components, with_component_id
from orderloom.llm.runtime import prepare_session, store
from orderloom.operators.joins import lookup_join

HASH_SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS

_PAIRS_PER_BATCH = 1 << 20
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class Ring:
    """Pigeonring filter for `max_distance`. A chain's first `key_segments` form the join keys.

    Longer keys replicate each fingerprint more often but produce fewer false-positive candidates;
    the matches are the same. The defaults give 24 keys of 32 bits, and seven segments give 56 keys
    of 40 bits.
    """

    max_distance: int = 3
    key_segments: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance < SEGMENTS
            or not 0 < self.key_segments <= SEGMENTS
        ):
            raise ValueError(f"a ring of {SEGMENTS} segments cannot serve {self}")

    def budget(self, chain_length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of `chain_length` segments."""
        return chain_length * self.max_distance // SEGMENTS

    def key_masks(self) -> Iterator[int]:
        """Yield a mask of the bits that must match for each allowed set of differing segments."""
        segments = range(self.key_segments)
        for differing in combinations(segments, self.budget(self.key_segments)):
            if all(
                distance <= self.budget(i + 1)
                for distance, i in enumerate(differing, start=1)
            ):
                yield sum(
                    _chain_mask(i + 1) - _chain_mask(i)
                    for i in segments
                    if i not in differing
                )

    def linked(self, xor_values: np.ndarray) -> np.ndarray:
        """Return the indices of XOR values within every budget of the chain starting at bit 0."""
        candidates = np.arange(len(xor_values))
        for length in range(self.key_segments, SEGMENTS):
            distances = np.bitwise_count(
                xor_values[candidates] & np.uint64(_chain_mask(length))
            )
            candidates = candidates[distances <= self.budget(length)]
        return candidates[np.bitwise_count(xor_values[candidates]) <= self.max_distance]


def group_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 3,
    ring: Ring = Ring(),
    tile_side: int = 1024,
) -> DataFrame:
    """Return each `doc_id` with the `fingerprint` of its `text`, its `component_id` and join `key`.

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the text's word shingles,
    with A-Z lowercased. A text shorter than `shingle_size` words is a single shingle. A text with
    no words has fingerprint zero, which is matched like any other. `component_id` is the minimum id
    in the connected component of fingerprints within `ring.max_distance`, and is null only if all
    its ids are null. Fingerprints are deduplicated before the search.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_session(documents.sparkSession)
    fingerprints = store(
        documents.select("doc_id", _fingerprint(shingle_size), document_key("text"))
    )
    nodes = store(fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    # A retried task may emit different edges for the same components. Materialize the edges first
    # so that a shuffle cannot mix the output of two attempts.
    edges = store(_find_near_duplicate_edges(nodes, ring, tile_side))
    components = store(with_component_id(nodes, edges))
    return lookup_join(fingerprints, components, "node").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id", "key"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, ring: Ring = Ring()
) -> DataFrame:
    """Deduplicate documents, keeping exactly one full row with the minimum id per component.

    If all ids in a component are null, keep one row per fingerprint.
    """
    components = group_near_duplicates(documents, shingle_size, ring)
    representatives = (
        components.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(
            "component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))
        )
        .agg(F.min("key").alias("key"))
    )
    rows = documents.select(document_key("text"), F.struct("*").alias("row"))
    return (
        rows.join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _chain_mask(length: int) -> int:
    """Return a bit mask covering the lowest `length` segments."""
    return (1 << length * SEGMENT_BITS) - 1


def _fingerprint(shingle_size: int) -> Column:
    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return compute_fingerprints(sanitized_text().cast("binary")).alias("node")


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    byte_counts = [
        np.bincount(byte, minlength=256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bit_counts = np.array(byte_counts) @ _BITS_OF_BYTE
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _find_near_duplicate_edges(
    nodes: DataFrame, ring: Ring, tile_side: int
) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints within `ring.max_distance`."""
    rotated = nodes.select(
        "node", F.explode(F.lit(list(range(0, 64, SEGMENT_BITS)))).alias("turn")
    ).withColumn(
        "node", F.expr("shiftrightunsigned(node, turn) | shiftleft(node, 64 - turn)")
    )
    masks = np.array(list(ring.key_masks()), np.uint64).view(np.int64)
    cell = F.xxhash64("turn", "mask", F.col("node").bitwiseAND(F.col("mask"))).alias(
        "cell"
    )
    members = rotated.withColumn("mask", F.explode(F.lit(masks))).select(
        "node", "turn", cell
    )
    tiles = (
        deal_into_tiles(members, F.lit(True), tile_side)
        .repartition("cell", "turn", "tile")
        .groupBy("cell", "turn", "tile")
        .agg(
            F.collect_list(F.when(F.col("in_rows"), F.col("node"))).alias("rows"),
            F.collect_list(F.when(F.col("in_columns"), F.col("node"))).alias("columns"),
        )
        .filter(F.array_min("rows") < F.array_max("columns"))
    )
    search = partial(_search_tiles, ring=ring)
    return tiles.select("turn", "rows", "columns").mapInArrow(
        search, "node long, neighbour long"
    )


def _search_tiles(batches: Batches, ring: Ring) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges from tiles of fingerprints rotated to start chains at bit 0."""
    for batch in filter(len, batches):
        rows, row_tiles, row_hashes = _unpack_tile_side(batch, "rows")
        columns, _, column_hashes = _unpack_tile_side(batch, "columns")
        hashes, node_ids = np.unique(
            np.concatenate([row_hashes, column_hashes]), return_inverse=True
        )
        roots = np.arange(len(hashes))

        widths = pc.list_value_length(batch["columns"]).to_numpy()
        pair_counts = widths[row_tiles]
        column_offsets = lengths_to_offsets(widths)[row_tiles]
        for row_slice in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
            left = np.repeat(
                np.arange(row_slice.start, row_slice.stop), pair_counts[row_slice]
            )
            right = column_offsets[left] + positions_within_segments(
                pair_counts[row_slice]
            )
            matches = ring.linked(rows[left] ^ columns[right])
            union_components(
                roots, node_ids[left[matches]], node_ids[len(rows) + right[matches]]
            )

        forest = pa.record_batch({"node": hashes, "neighbour": hashes[roots]})
        yield forest.filter(roots != np.arange(len(hashes)))


def _unpack_tile_side(
    tiles: pa.RecordBatch, side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rotated fingerprints, tile indices and original fingerprints for one side."""
    rotated = tiles[side].flatten().to_numpy().view(np.uint64)
    tile_indices = np.repeat(
        np.arange(len(tiles)), pc.list_value_length(tiles[side]).to_numpy()
    )
    shifts = tiles["turn"].to_numpy().astype(np.uint64)[tile_indices]
    return (
        rotated,
        tile_indices,
        (rotated << shifts | rotated >> (64 - shifts) % 64).view(np.int64),
    )

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderloom.llm import queries, statements
from orderloom.llm.linking import deal_into_tiles
from orderloom.llm.simhash import Ring, drop_near_duplicates, group_near_duplicates
from orderloom.llm.vectors import group_similar_vectors
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_documents_df,
    connected_component_ids,
    edge_case_rows,
    generate_text,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_groups(rows, max_distance=3):
    ids = [row[0] for row in rows]
    fingerprints = [simhash(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return list(zip(ids, fingerprints, connected_component_ids(ids, edges)))


def near_duplicate_chain():
    """Yield documents one word apart, so the first and last are only transitively connected."""
    words = generate_text(5, 600).split()
    rng = random.Random(0)
    for i in range(150):
        words[rng.randrange(len(words))] = f"changed{i}"
        yield 1000 + rng.randrange(10**6), " ".join(words)


@pytest.mark.parametrize(
    "ring", [Ring(3, 2), Ring(3, 5), Ring(3, 7), Ring(2, 8), Ring(0, 4)]
)
def test_rotations_cover_all_differences_within_max_hamming_distance(ring):
    bit_flips = (
        c for n in range(ring.max_distance + 1) for c in combinations(range(64), n)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    covered = np.zeros(len(differences), bool)
    for shift in range(0, 64, 8):
        rotated = differences >> shift | differences << (64 - shift) % 64
        shares_key = np.any(
            [rotated & np.uint64(mask) == 0 for mask in ring.key_masks()], axis=0
        )
        linked = ring.linked(rotated)
        covered[linked[shares_key[linked]]] = True
    assert covered.all()


@pytest.mark.parametrize(("ring", "tile_side"), [(Ring(3), 4), (Ring(6, 4), 1024)])
def test_simhash_groups_match_reference(spark, nothing_is_small, ring, tile_side):
    rows = [*edge_case_rows(), *near_duplicate_chain()]
    result_df = group_near_duplicates(
        make_documents_df(spark, rows), ring=ring, tile_side=tile_side
    ).drop("key")
    expected = simhash_groups(rows, ring.max_distance)
    assert (
        len({bits for _, bits, _ in expected})
        > len({group for *_, group in expected}) + 30
    )
    assert_rows(
        result_df,
        [
            (doc_id, bits - (bits >> 63 << 64), group)
            for doc_id, bits, group in expected
        ],
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = edge_case_rows()
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert deduplicated_df.columns == make_documents_df(spark, rows).columns
    representative_ids = {
        (group,) for *_, group in simhash_groups(rows) if group is not None
    }
    assert_rows(
        deduplicated_df.select("doc_id"), [*representative_ids, (None,), (None,)]
    )


def test_sample_simhash_groups_match_reference(spark, sample_shop, sample_documents):
    expected = simhash_groups(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    expected_hex = [(doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected]
    assert_rows(queries.simhash_groups(spark, sample_shop), expected_hex)


def test_skewed_cell_splits_into_small_tiles_covering_each_pair_once(
    spark, nothing_is_small
):
    members_df = spark.range(600).select(
        F.col("id").alias("node"), F.lit(1).alias("cell")
    )
    tiles = deal_into_tiles(members_df, F.col("node") < 200, side=50).groupBy("tile")
    tile_shapes = tiles.agg(F.count_if("in_rows"), F.count_if("in_columns")).collect()
    assert sum(n_rows * n_cols for _, n_rows, n_cols in tile_shapes) == 200 * 600
    assert max(max(n_rows, n_cols) for _, n_rows, n_cols in tile_shapes) < 80


def edge_case_vectors():
    rng = np.random.default_rng(0)
    background = rng.normal(size=(700, 5))
    cluster = rng.normal(size=5) + rng.normal(size=(200, 5)) * 0.05
    rows = [
        (n, vector, n % 2)
        for n, vector in enumerate([*background.tolist(), *cluster.tolist()])
    ]
    rows += [(2000 + n, rows[0][1], 0) for n in range(400)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(3000 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (4000, rows[0][1], None),
        (4001, rows[0][1], None),
        (None, rows[1][1], 1),
        rows[3],
    ]
    return rows + [(None, [9.0], 5), (-1, [3.0, 4.0], 0), (-2, [3e200, 4e200], 0)]


def vector_groups(rows, min_cosine):
    def normalize(vector):
        values = np.array(vector or [0], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            return values / np.linalg.norm(values)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    valid_indices = [
        n
        for n, row in enumerate(rows)
        if unit_vectors[n] is not None and row[2] is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (i, n, g, i == g)
        for i, n, g in zip(ids, degrees, connected_component_ids(ids, edges))
    ]


@pytest.mark.parametrize(("min_cosine", "cell_size"), [(0.98, 8), (0.9, 60)])
def test_vector_groups_match_reference(spark, as_if_large, min_cosine, cell_size):
    vectors_df = spark.createDataFrame(edge_case_vectors(), VECTOR_SCHEMA)
    vectors_df = vectors_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))
    result_df = group_similar_vectors(
        vectors_df, min_cosine, cell_size=cell_size, tile_side=32
    )
    assert_rows(result_df, vector_groups(edge_case_vectors(), min_cosine))


@pytest.mark.parametrize("min_cosine", [0.98, 0.5, -1.0])
def test_overlapping_clusters_match_reference(spark, as_if_large, min_cosine):
    rng = np.random.default_rng(1)
    centroids = [[np.cos(angle), np.sin(angle), 0, 0] for angle in (0, 0.21, 0.45, 2)]
    means = np.repeat(centroids, 100, axis=0)
    points = means + rng.normal(size=means.shape) * rng.choice(
        [0.01, 0.04, 0.15], (400, 1)
    )
    rows = [(n, vector, int(n % 5 == 0)) for n, vector in enumerate(points.tolist())]
    rows += [(1000 + n, *rows[7 * n][1:]) for n in range(50)]
    rows += [
        (2000 + n, rows[n][1][:2] + [0.05] * (n % 2 * 4), 0) for n in range(0, 300, 7)
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = group_similar_vectors(vectors_df, min_cosine, cell_size=6, tile_side=40)
    assert_rows(result_df, vector_groups(rows, min_cosine))


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    pair_counts = []

    def spy_deal_into_tiles(*args):
        tiles_df = deal_into_tiles(*args)
        sizes_df = tiles_df.groupBy("cell", "tile").agg(
            F.count_if("in_rows") * F.count_if("in_columns")
        )
        pair_counts.extend(n_pairs for *_, n_pairs in sizes_df.collect())
        return tiles_df

    monkeypatch.setattr("orderloom.llm.vectors.deal_into_tiles", spy_deal_into_tiles)
    in_cluster = F.col("id") < 20_000
    coordinates = [
        F.when(in_cluster, 1 + F.randn(n) / 50).otherwise(F.randn(n))
        for n in range(0, 320, 10)
    ]
    vectors_df = (
        spark.range(20_300)
        .select("id", F.array(*coordinates))
        .toDF("vec_id", "embedding")
    )
    result_df = group_similar_vectors(vectors_df, within=None)
    summary_df = result_df.groupBy("n_links").agg(F.count("*"), F.count_if("kept"))
    assert_rows(summary_df, [(19_999, 20_000, 1), (0, 300, 300)])
    assert sum(pair_counts) <= 300**2


def test_sample_embedding_groups_match_sql(spark, large_shop):
    result_df = queries.embedding_groups(spark, large_shop)
    assert_matches_sql(result_df, statements.EMBEDDING_GROUPS_SQL, large_shop)


def test_empty_tables_have_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert (
        group_similar_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
    )

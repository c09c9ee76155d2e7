import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.sharding import assign_shards, partition_by_differencing
from tests.llm.corpora import make_documents_df, edge_case_rows


def validated_shard_sizes(assignments, rows, shards):
    """Validate document sizes, slots and group co-location; return sorted shard sizes in bytes."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert (
        Counter((row.doc_id, row["size"], row.text_crc32) for row in assignments)
        == expected
    )
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = [0] * shards
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row.text_crc32].add(row.shard)
        shard_sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    return sorted(shard_sizes)


def test_differencing_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0]), sizes)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0, 0]), sizes)) == [
        8,
        11,
        11,
    ]
    assert partition_by_differencing([3, 2], [9, 0]) == [1, 1]


def test_differencing_balances_better_than_largest_first():
    sizes = random.Random(0).sample(range(10**5, 10**6), 1000)
    greedy = np.zeros(16)
    for size in sorted(sizes, reverse=True):
        greedy[greedy.argmin()] += size
    assert (
        np.ptp(np.bincount(partition_by_differencing(sizes, [0] * 16), sizes))
        < np.ptp(greedy) / 10
    )


def test_bucketing_balances_shards_with_skewed_groups(spark, nothing_is_small):
    rng = random.Random(1)
    rows = [(n, f"{n}" + "é" * rng.randrange(200)) for n in range(3000)]
    rows += [
        (5000 + n, "a third of all rows are copies of this text " * 2)
        for n in range(1500)
    ]
    assignments = assign_shards(
        make_documents_df(spark, rows), 5, bucket_groups=300
    ).collect()
    shard_sizes = validated_shard_sizes(assignments, rows, 5)
    assert shard_sizes[-1] - shard_sizes[0] <= 5


def test_oversized_group_gets_a_single_dedicated_shard(spark):
    assignments = assign_shards(make_documents_df(spark, edge_case_rows()), 3).collect()
    small, middle, large = validated_shard_sizes(assignments, edge_case_rows(), 3)
    assert large == max(row["size"] for row in assignments) and middle - small <= 2


def test_custom_group_column_and_empty_input(spark):
    rows = [(n, f"text {n}", None, [None, "a", "b"][n % 3]) for n in range(30)]
    assignments = assign_shards(
        make_documents_df(spark, rows), 8, group=F.col("source")
    ).collect()
    assert len({(row.doc_id % 3, row.shard) for row in assignments}) == 3
    assert len({row.shard for row in assignments}) == 3
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []


def test_balanced_shards_on_sample_data(spark, sample_shop, sample_documents):
    assignments = queries.balanced_shards(spark, sample_shop).collect()
    shard_sizes = validated_shard_sizes(
        assignments, [(row["doc_id"], row["text"]) for row in sample_documents], 16
    )
    assert shard_sizes[-1] - shard_sizes[0] <= 20
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}

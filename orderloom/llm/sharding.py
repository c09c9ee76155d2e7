"""Balance shards by byte size using the Karmarkar-Karp largest differencing method.

Each group starts as a partial partition with a single non-empty part. The two partial partitions
with the largest spread are merged, pairing the largest part of one with the smallest of the other,
until only one remains. Large inputs are split into bounded-size buckets and balanced in parallel.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.runtime import prepare_session, store
from orderloom.operators.joins import max_salt_buckets, lookup_join
from orderloom.operators.ranking import running_totals_by_range

# A group is heavy if this many groups of its size would exceed one shard's share of a bucket.
HEAVY_PER_PART = 4

# The non-empty parts of a partial partition as (load, representative item), by descending load.
_Parts = list[tuple[float, int]]


def assign_shards(
    documents: DataFrame,
    shards: int,
    group: Column | None = None,
    bucket_groups: int = 8192,
) -> DataFrame:
    """Assign each row to a shard, co-locating rows with the same `group` key (default: the text).

    Returns `doc_id`, `size` (UTF-8 bytes of `text` plus one for a separator), `text_crc32`,
    `shard` and `slot`. The slot is the row's zero-based position in its shard, in a deterministic
    pseudo-random order. Duplicate rows get separate slots, and null keys form one group. A group
    larger than the target shard size is not split; the other shards are balanced among themselves.
    Each task processes about `bucket_groups` groups at a time.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_session(documents.sparkSession)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    group_key = (
        text_bytes if group is None else F.to_json(F.struct(group.alias("group")))
    )
    metadata = store(
        documents.select(
            "doc_id",
            (F.length(text_bytes).cast("bigint") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.md5(group_key).alias("group"),
        )
    )
    groups = store(metadata.groupBy("group").agg(F.sum("size").alias("bytes")))
    assigned = _assign_group_shards(
        groups, shards, max(bucket_groups, 4 * HEAVY_PER_PART * shards)
    )
    return _with_slots(
        store(lookup_join(metadata, assigned.drop("bytes"), "group").drop("group"))
    )


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> list[int]:
    """Return the shard index for each item, accounting for the shards' existing `loads`."""
    n_items, n_shards = len(sizes), len(loads)
    parent = list(range(n_items + n_shards))

    def make_heap_entry(parts: _Parts) -> tuple[float, _Parts]:
        parts.sort(reverse=True)
        return (parts[-1][0] if len(parts) == n_shards else 0) - parts[0][0], parts

    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, n_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        # The largest parts of each side pair with the other's empty parts, so they are unchanged.
        left_split = n_shards - len(right)
        right_split = n_shards - len(left)
        parts = left[:left_split] + right[:right_split]
        for (load, item), (other_load, other_item) in zip(
            left[left_split:], right[right_split:][::-1]
        ):
            parent[min(item, other_item)] = max(item, other_item)
            parts.append((load + other_load, max(item, other_item)))
        heapq.heappush(heap, make_heap_entry(parts))

    for item in reversed(range(n_items)):
        parent[item] = parent[parent[item]]
    return [root - n_items for root in parent[:n_items]]


def _assign_group_shards(
    groups: DataFrame, shards: int, bucket_groups: int
) -> DataFrame:
    """Add each group's `shard`.

    No single bucket can offset a heavy group, so heavy groups are assigned first and all buckets
    compensate for the resulting skew. Bucket 0 is assigned last to correct any remaining imbalance.
    """
    n_groups, total_bytes = groups.agg(F.count("*"), F.sum("bytes")).first()
    n_buckets = math.ceil(n_groups / bucket_groups)
    if n_buckets <= 1:
        return _balance_buckets(groups.withColumn("bucket", F.lit(0)), np.zeros(shards))

    is_heavy = F.col("bytes") > total_bytes / (n_buckets * shards * HEAVY_PER_PART)
    assigned = _assign_group_shards(groups.filter(is_heavy), shards, bucket_groups)
    light_groups = groups.filter(~is_heavy).withColumn(
        "bucket", F.pmod(F.xxhash64("group"), n_buckets)
    )
    for bucket_filter in (F.col("bucket") > 0, F.col("bucket") == 0):
        bytes_by_shard = dict(assigned.groupBy("shard").agg(F.sum("bytes")).collect())
        loads = np.array([bytes_by_shard.get(shard, 0) for shard in range(shards)])
        assigned = assigned.union(
            _balance_buckets(light_groups.filter(bucket_filter), loads - loads.min())
        )
    return assigned


def _balance_buckets(groups: DataFrame, loads: np.ndarray) -> DataFrame:
    """Run Karmarkar-Karp on each `bucket`, scaling `loads` by the bucket's share of total bytes."""
    total_bytes = (groups.agg(F.sum("bytes")).first()[0] if loads.any() else None) or 1

    def balance_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["group", "bytes"]).sort_by("group")
        sizes = bucket["bytes"].to_pylist()
        shard_ids = partition_by_differencing(
            sizes, (loads * (sum(sizes) / total_bytes)).tolist()
        )
        return bucket.append_column("shard", pa.array(shard_ids, pa.int32()))

    by_bucket = groups.groupBy("bucket")
    return store(
        by_bucket.applyInArrow(balance_bucket, "group string, bytes long, shard int")
    )


def _with_slots(stored_df: DataFrame) -> DataFrame:
    row_hash = F.xxhash64("doc_id", "text_crc32")
    bucketed = stored_df.withColumn(
        "range", F.shiftright(row_hash, 64 - max_salt_buckets(stored_df).bit_length())
    )
    # Tied rows are identical in every output column, so an arbitrary tiebreaker is safe.
    bucketed = bucketed.withColumn("copy", F.monotonically_increasing_id())
    numbered = running_totals_by_range(
        bucketed,
        ["shard"],
        "range",
        [row_hash, *stored_df.columns, "copy"],
        {"number": F.lit(1)},
    )
    return numbered.select(*stored_df.columns, (F.col("number") - 1).alias("slot"))

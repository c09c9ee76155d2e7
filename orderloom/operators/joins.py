"""Joins that handle data skew by salting hot keys.

Adaptive query execution splits some skewed partitions, but not on the null-supplying side of an
outer join, next to an aggregation, or in a stateful stream. It also relies on compressed size, and
rows that share a key compress so well that skew can go undetected. Large joins therefore detect hot
keys in a sample and salt only those, spreading their rows over buckets that are joined separately.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.scalars import is_member
from orderloom.session import MAX_PUSHDOWN_IN_VALUES, shuffle_partitions

# A key is hot if it exceeds both this fraction of an average partition and this many sampled rows.
HOT_PARTITION_FRACTION = 0.25
MIN_HOT_ROWS = 32

# Salt buckets are hash-partitioned, so an even load needs many buckets per partition.
SALTS_PER_PARTITION = 16

# Sample size for hot key detection, on the order of a hundred rows per partition. The sampling
# fraction has a lower bound because size estimates can be far too high.
SAMPLE_BYTES_PER_PARTITION = 16 << 10
MIN_SAMPLE_FRACTION = 1e-4

# A table up to this multiple of the broadcast threshold is cheaper to shuffle than to pre-filter.
NARROW_FROM_THRESHOLDS = 16

# Maximum number of key values pushed down into a table scan for data skipping.
MAX_PUSHED_KEYS = 2000

# Maximum measured size of a key set that can be broadcast.
KEYS_BROADCAST_BYTES = 128 << 20
_HASH_ENTRY_BYTES = 64

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[str | int | None, int]


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame, times: int = 1) -> bool:
    """Return whether the estimated size is within the broadcast threshold multiplied by `times`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= times * sql_conf.autoBroadcastJoinThreshold()


def _partition_count(rows: DataFrame) -> int:
    return max(shuffle_partitions(rows.sparkSession), 4)


def max_salt_buckets(rows: DataFrame) -> int:
    """Return the number of salt buckets for a key that accounts for every row."""
    return SALTS_PER_PARTITION * _partition_count(rows)


class KeyProfile:
    """Join key statistics for the `keys` columns of a stored or cached DataFrame.

    Each statistic is computed lazily, in a single pass that covers all key columns.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._rows = rows
        self._keys = keys

    def hot(self, key: str, with_null: bool = False) -> HotKeys:
        """Return the hot keys of one column; see `find_hot_keys`."""
        return self._hot[key] if with_null else _drop_null_key(self._hot[key])

    def fits_broadcast(self, key: str) -> bool:
        return key in self._broadcastable

    def narrow(self, table: DataFrame, key: str) -> DataFrame:
        """Pre-filter a large table to the profiled key values to avoid shuffling it in a join.

        Small key sets are pushed down into the scan; larger ones use a broadcast semi join. If they
        are too large to broadcast, the table is not filtered. The caller must still join on `key`.
        """
        if is_small(table, times=NARROW_FROM_THRESHOLDS) or not self.fits_broadcast(
            key
        ):
            return table
        if self._broadcastable[key] <= MAX_PUSHED_KEYS:
            return table.filter(_chunked_isin(key, self._few_values[key]))
        distinct_keys = self._rows.select(key).dropna().distinct()
        return table.join(F.broadcast(distinct_keys), key, "left_semi").select(
            *table.columns
        )

    @cached_property
    def _hot(self) -> dict[str, HotKeys]:
        return _sample_hot_keys(self._rows, {key: F.col(key) for key in self._keys})

    @cached_property
    def _broadcastable(self) -> dict[str, int]:
        """Approximate distinct count of each key column that is small enough to broadcast.

        The measured size includes duplicates, which gives an upper bound without a shuffle.
        """

        def count_if_broadcastable(key: str) -> Column:
            size_bytes = F.coalesce(
                F.sum(F.octet_length(key) + _HASH_ENTRY_BYTES), F.lit(0)
            )
            return F.when(
                size_bytes <= KEYS_BROADCAST_BYTES, F.approx_count_distinct(key)
            )

        counts = self._rows.agg(*map(count_if_broadcastable, self._keys)).first()
        return {
            key: count for key, count in zip(self._keys, counts) if count is not None
        }

    @cached_property
    def _few_values(self) -> dict[str, list]:
        keys = [
            key
            for key, count in self._broadcastable.items()
            if count <= MAX_PUSHED_KEYS
        ]
        return dict(zip(keys, self._rows.agg(*map(F.collect_set, keys)).first()))


def find_hot_keys(
    rows: DataFrame, key: str, derive: Column | None = None, with_null: bool = False
) -> HotKeys:
    """Find the keys that would overload their shuffle partition, at most a few per partition.

    Each gets salt buckets in proportion to its row count, rounded up to a power of two, for a total
    of at most twice `max_salt_buckets`. Sampling is safe because the result only affects
    partitioning, never join output. An expensive `derive` expression runs on the sample only.
    """
    hot_keys = _sample_hot_keys(rows, {key: F.col(key) if derive is None else derive})[
        key
    ]
    return hot_keys if with_null else _drop_null_key(hot_keys)


def _sample_hot_keys(rows: DataFrame, keys: Mapping[str, Column]) -> dict[str, HotKeys]:
    """Return the hot keys per column; `keys` maps each column to the key derived from it."""
    hot_keys = {key: {} for key in keys}
    if is_small(rows):
        return hot_keys
    keys_df = rows.select(*keys)
    target_bytes = SAMPLE_BYTES_PER_PARTITION * _partition_count(rows) * len(keys)
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, target_bytes / max(estimated_bytes(keys_df), 1))
    )
    sample_df = keys_df.sample(fraction, seed=0).withColumns(dict(keys))
    grouping_key = F.coalesce(
        *(F.when(F.grouping(key) == 0, F.lit(key)) for key in keys)
    )
    counts = sample_df.groupingSets([[], *([key] for key in keys)], *keys).agg(
        F.count("*").alias("_rows"), grouping_key.alias("_counted")
    )
    max_hot_keys = round(_partition_count(rows) / HOT_PARTITION_FRACTION)
    top_groups = counts.orderBy(F.desc("_rows")).take(max_hot_keys * len(keys) + 1)
    total = top_groups[0]["_rows"] if top_groups else 0
    max_buckets = max_salt_buckets(rows)
    for group in top_groups:
        key, count = group["_counted"], group["_rows"]
        if key and count > max(total / max_hot_keys, MIN_HOT_ROWS):
            hot_keys[key][group[key]] = 2 ** math.ceil(
                math.log2(max_buckets * count / total)
            )
    return hot_keys


def _chunked_isin(key: str, values: list) -> Column:
    """Build an `isin` filter in chunks, so that Parquet scans can skip pages between the values."""
    num_chunks = len(values) // MAX_PUSHDOWN_IN_VALUES + 1
    return reduce(
        or_, (F.col(key).isin(values[i::num_chunks]) for i in range(num_chunks))
    )


def _drop_null_key(hot: HotKeys) -> HotKeys:
    return {
        value: num_buckets for value, num_buckets in hot.items() if value is not None
    }


def salt_buckets_for_key(key: str, hot: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    cases = [
        F.when(
            is_member(key, [value for value in hot if hot[value] == num_buckets]),
            num_buckets,
        )
        for num_buckets in sorted(set(hot.values()))
    ]
    return F.coalesce(*cases, F.lit(1))


def salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    lanes: Column,
    lane: str,
    hash_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, named by `lane`, to both sides of a join.

    `lanes` is the number of salt buckets for each row's key. Each row of `skewed_df` is assigned to
    one bucket, and each row of `other_df` is replicated to all of them. Rows with hot keys are
    sorted and assigned round-robin, which spreads even exact duplicates. Salting by the hash of
    `hash_cols` is cheaper and also works on a stream. Both methods are deterministic across task
    retries; with a random salt, losing an executor would drop some rows and duplicate others.
    """

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        bucket = F.pmod(salt + F.spark_partition_id(), lanes).cast("int")
        return rows.withColumn(lane, F.when(lanes > 1, bucket).otherwise(0))

    if hash_cols:
        skewed_df = add_salt(skewed_df, F.hash(*hash_cols).cast("bigint"))
    else:
        hot_df = skewed_df.filter(lanes > 1).sortWithinPartitions(*skewed_df.columns)
        non_hot_df = skewed_df.filter(lanes == 1).withColumn(lane, F.lit(0))
        skewed_df = non_hot_df.union(add_salt(hot_df, F.monotonically_increasing_id()))
    return skewed_df, other_df.withColumn(
        lane, F.explode(F.sequence(F.lit(0), lanes - 1))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
    hot_left: HotKeys | None = None,
) -> DataFrame:
    """Perform `left.join(right, key, how)`, salting hot keys to avoid skew.

    `hot` holds the hot keys of `right`. Pass them if they are known, or cheaper to find elsewhere.
    Inner and left joins also accept the hot keys of `left` as `hot_left`; those rows are salted by
    the hash of their first non-key column.
    """
    if hot is None:
        hot = find_hot_keys(right, key)
    elif hot and how == "left":
        # Unmatched salt buckets are dropped below, so keys missing from `right` must not be salted.
        present_keys = (
            right.select(key).filter(is_member(key, hot)).dropna().distinct().collect()
        )
        hot = {value: hot[value] for (value,) in present_keys}
    join_keys = [key]
    if hot_left:
        hash_cols = left.drop(key).columns[:1]
        left, right = salt_join_sides(
            left, right, salt_buckets_for_key(key, hot_left), "_left_lane", hash_cols
        )
        join_keys.append("_left_lane")
    if hot:
        right, left = salt_join_sides(
            right, left, salt_buckets_for_key(key, hot), "_right_lane"
        )
        join_keys.append("_right_lane")
    joined_df = left.join(right.withColumn("_matched", F.lit(True)), join_keys, how)
    if hot and how == "left":
        joined_df = joined_df.filter(
            F.col("_matched").isNotNull() | (salt_buckets_for_key(key, hot) == 1)
        )
    return joined_df.drop("_matched", *join_keys[1:])


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    origin: DataFrame | KeyProfile | None = None,
    unique: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join `rows` to `table`, preserving column order. Handles skew on any key, even null.

    Spark broadcasts a table that it estimates to be small. For a larger one, hot keys are detected
    in `rows` or in `origin`, the stored DataFrame it derives from; several joins can share that
    profile. If the key is not `unique` in the table, the table's hot keys are detected too, unless
    they are passed as `hot`.
    """
    if is_small(table):
        joined_df = rows.join(table, key, "left")
    else:
        if not isinstance(origin, KeyProfile):
            origin = KeyProfile(rows if origin is None else origin, key)
        hot_left = origin.hot(key, with_null=True)
        joined_df = salted_join(
            rows, table, key, "left", hot={} if unique else hot, hot_left=hot_left
        )
    return joined_df.select(
        *rows.columns, *(name for name in table.columns if name != key)
    )


def filter_to_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Pre-filter `table` to a micro-batch's values of one join key; see `KeyProfile.narrow`."""
    return KeyProfile(batch, key).narrow(table, key)


def flag_unknown_keys(
    rows: DataFrame, table: DataFrame, key: str, origin: KeyProfile | None = None
) -> DataFrame:
    """Add `unknown_<key>`: true if the key is null or not in `table`, where it must be unique."""
    flag_col = f"unknown_{key}"
    known_keys = table.select(key, F.lit(False).alias(flag_col))
    return lookup_join(rows, known_keys, key, origin).fillna({flag_col: True})


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )

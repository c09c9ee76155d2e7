"""Spark session configuration shared by all jobs."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These can only be set before a session starts. They do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Plans are rebuilt for every micro-batch, and capturing the Python call site of each column
    # takes longer than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session. Let the clones share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# IN lists up to this length are pushed down to Parquet value by value; longer lists skip pages by
# min/max only. Parquet recurses once per value, so thousands of values would overflow the stack.
MAX_PUSHDOWN_IN_VALUES = 500

# Applied only to keys that are not already set on the session.
DEFAULTS = {
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Coalesce the partitions of small cached aggregates to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Exact deduplication and stream joins keep more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_IN_VALUES),
}

# Target on-disk input size per shuffle partition.
PARTITION_INPUT_BYTES = 512 << 20

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session; the master and resources come from `spark-submit` or from `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all dates and hours assume, and apply defaults."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(200, 3 * cores)
    for key, value in {
        **DEFAULTS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """On a cluster, scale the initial shuffle partition count to the input, unless already set.

    Adaptive query execution coalesces partitions when a shuffle is small, but never adds any.
    """
    if not is_local(spark) and spark.conf.get(_INITIAL_PARTITIONS, None) is None:
        required_partitions = get_input_bytes() // PARTITION_INPUT_BYTES
        if required_partitions > shuffle_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS, str(required_partitions))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))

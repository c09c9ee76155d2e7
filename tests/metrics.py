"""Helpers for reading Spark execution metrics in tests."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by a local session while running `action`."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - before

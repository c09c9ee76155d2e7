"""Test how jobs configure an existing SparkSession."""

import pytest

from orderloom.session import (
    PARTITION_INPUT_BYTES,
    configure,
    tune_shuffle_partitions,
    shuffle_partitions,
)

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return an isolated session with the master patched to simulate a YARN cluster."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return spark.newSession()


def test_configure_preserves_user_settings_except_time_zone(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "13")
    cluster.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(cluster)
    assert shuffle_partitions(cluster) == 13
    assert cluster.conf.get("spark.sql.session.timeZone") == "UTC"


def test_initial_shuffle_partitions_scale_with_input_size(cluster):
    tune_shuffle_partitions(cluster, lambda: PARTITION_INPUT_BYTES)
    assert cluster.conf.get(INITIAL_PARTITIONS, None) is None
    tune_shuffle_partitions(cluster, lambda: 50_000 * PARTITION_INPUT_BYTES)
    assert cluster.conf.get(INITIAL_PARTITIONS) == "50000"

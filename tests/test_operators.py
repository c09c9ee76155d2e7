"""Test the shared operators against native Spark or plain Python equivalents."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.operators import joins
from orderloom.operators.graph import connected_components
from orderloom.operators.places import LocationFilter
from orderloom.operators.ranking import (
    replicate_rows,
    number_runs,
    row_number_by_group,
    running_maximum,
    running_totals,
)
from tests.compare import assert_rows, sorted_rows


@pytest.fixture
def children(spark):
    """Return a skewed DataFrame where key 1 has a third of the rows, all exact duplicates."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 1).when(row_id % 50 != 1, row_id % 500).cast("string")
    return spark.range(6000, numPartitions=16).select(
        key.alias("key"), F.when(row_id % 3 != 0, row_id).alias("child")
    )


def test_hot_key_detection_skips_small_tables(children, settings):
    assert joins.find_hot_keys(children, "key") == {}
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert joins.find_hot_keys(children, "key") == {"1": 64}


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_unsalted_join(spark, children, nothing_is_small, how):
    keys = ["1", "1", "2", "7", "childless", None]
    parents_df = spark.createDataFrame(
        list(zip(keys, range(6))), "key string, parent int"
    )
    joined_df = joins.salted_join(
        parents_df, children, "key", how, hot={"1": 64, "2": 2, "childless": 4}
    )
    assert_rows(joined_df, sorted_rows(parents_df.join(children, "key", how)))


def test_salted_join_distributes_duplicate_rows(
    spark, children, nothing_is_small, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    parents_df = spark.createDataFrame([("1",)], "key string")
    joined_df = joins.salted_join(parents_df, children, "key", "left")
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 2000
    assert max(sizes) < 800


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame with key 1 in a third of the rows and 2 or null in another third."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, 1)
        .when(row_id % 6 == 1, 2)
        .when(row_id % 3 == 2, row_id + 1)
    )
    return spark.range(1200, numPartitions=1).select(
        "id", key.cast("string").alias("key")
    )


def test_lookup_join_matches_left_join_with_hot_keys_on_both_sides(
    facts, children, nothing_is_small
):
    assert joins.find_hot_keys(facts, "key", with_null=True).keys() == {"1", "2", None}
    expected_df = (
        facts.join(children, "key", "left").groupBy("id", "key", "child").count()
    )
    joined_df = joins.lookup_join(facts, children, "key", unique=False)
    assert_rows(joined_df.groupBy(*joined_df.columns).count(), sorted_rows(expected_df))


def test_lookup_join_distributes_hot_and_null_keys(
    spark, facts, nothing_is_small, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    lookup_df = spark.createDataFrame(
        [("1", "one"), (None, "none")], "key string, name string"
    )
    joined_df = joins.lookup_join(facts, lookup_df, "key")
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 250
    assert_rows(joined_df.groupBy("name").count(), [("one", 400), (None, 800)])


@pytest.mark.parametrize("by", [(), ("id",)])
def test_salting_is_deterministic_when_retry_reorders_rows(facts, by):
    def collect_salted_rows(sort_order) -> list[tuple]:
        reordered_df = facts.sortWithinPartitions(sort_order)
        return sorted_rows(
            joins.salt_join_sides(reordered_df, facts, F.lit(7), "lane", by)[0]
        )

    assert (
        collect_salted_rows(F.asc("id"))
        == collect_salted_rows(F.desc("id"))
        == collect_salted_rows(F.hash("id"))
    )


def test_salted_join_recovers_from_lost_shuffle_files(
    spark, facts, children, nothing_is_small, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    subset_df = facts.filter("id < 120")
    rdd = joins.lookup_join(
        subset_df.repartition(3, "id"), children, "key", unique=False
    ).rdd
    sc = spark.sparkContext
    partitions = list(range(rdd.getNumPartitions()))
    before = sc.runJob(rdd, list, partitions[::2])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after = sc.runJob(rdd, list, partitions[1::2])
    expected_df = subset_df.join(children, "key", "left").select("id", "key", "child")
    assert (
        before and after and Counter(before + after) == Counter(expected_df.collect())
    )


def test_batch_key_filter_applies_only_within_broadcast_limit(
    spark, children, nothing_is_small, monkeypatch
):
    batch_df = spark.createDataFrame([("2",), ("2",), (None,)], "key string")
    assert_rows(
        joins.filter_to_batch_keys(children, batch_df, "key"),
        sorted_rows(children.filter("key = '2'")),
    )
    monkeypatch.setattr(joins, "KEYS_BROADCAST_BYTES", 10)
    assert joins.filter_to_batch_keys(children, batch_df, "key") is children


def test_key_profile_finds_hot_keys_per_column(facts, nothing_is_small):
    df = facts.withColumns({"half": F.col("id") % 2, "same": F.lit("1")})
    profile = joins.KeyProfile(df, *df.columns)
    assert profile.hot("id") == {}
    assert profile.hot("key") == {"1": 64, "2": 32}
    assert profile.hot("key", with_null=True) == {"1": 64, "2": 32, None: 32}
    assert profile.hot("half", with_null=True) == {0: 64, 1: 64}
    assert profile.hot("same", with_null=True) == {"1": 128}
    assert (
        joins.KeyProfile(df.filter("id < 0"), "id", "key").hot("key", with_null=True)
        == {}
    )


def test_key_profile_runs_no_extra_jobs_for_additional_columns(
    spark, facts, nothing_is_small
):
    def get_last_job_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    profile = joins.KeyProfile(facts.filter("id < 300"), "key", "id")
    profile.hot("key")
    profile.narrow(facts, "key")
    job_id_before = get_last_job_id()
    hot_keys = profile.hot("id")
    filtered_df = profile.narrow(facts, "id")
    assert get_last_job_id() == job_id_before
    assert (
        hot_keys == {}
        and filtered_df.count() == 300
        and get_last_job_id() > job_id_before
    )


def test_key_profile_applies_filter_size_limits_per_column(
    facts, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 50)
    monkeypatch.setattr(joins, "KEYS_BROADCAST_BYTES", 20_000)
    df = facts.withColumn("wide", F.lpad("id", 500, "0"))
    profile = joins.KeyProfile(df.filter("id < 300 AND key = '1'"), *df.columns)
    assert profile.narrow(df, "key").count() == 400
    assert profile.narrow(df, "id").count() == 100
    assert profile.narrow(df, "wide") is df
    assert joins.filter_to_batch_keys(df, df.filter("key IS NULL"), "key").isEmpty()


def test_row_number_by_group_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).withColumn("group", F.least(F.col("id") % 9, F.lit(2)))
    native_row_number = F.expr(
        "row_number() OVER (PARTITION BY group ORDER BY id DESC)"
    )
    numbered_df = row_number_by_group(df, "group", [F.desc("id")], "number")
    assert_rows(numbered_df, sorted_rows(df.withColumn("number", native_row_number)))


def test_running_totals_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(1).sample(range(-500, 500), 300)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    totals_df = running_totals(
        df, [F.desc("value")], {"n": F.lit(1), "sum": F.col("value")}
    )
    values.sort(reverse=True)
    assert_rows(
        totals_df, list(zip(values, itertools.count(1), itertools.accumulate(values)))
    )


def test_running_maximum_across_range_partitions(spark):
    rng = random.Random(2)
    positions = sorted(rng.sample(range(-5000, 5000), 600))
    values = [position + rng.randrange(2000) for position in positions]
    df = spark.createDataFrame(
        list(zip(positions, values)), "position long, value long"
    )
    expected = list(zip(positions, values, itertools.accumulate(values, max)))
    assert_rows(running_maximum(df, "position", "value", "peak"), expected)


def test_consecutive_runs_are_numbered_across_range_partitions(spark):
    rng = random.Random(3)
    keys = [
        key
        for _ in range(90)
        for key in [rng.choice(["a", "b", None])] * rng.randint(1, 30)
    ]
    positions = sorted(rng.sample(range(-9000, 9000), len(keys)))
    run_ids = [
        n for n, (_, run) in enumerate(itertools.groupby(keys), start=1) for _ in run
    ]
    df = spark.createDataFrame(list(zip(positions, keys)), "position long, key string")
    numbered_df = number_runs(df, "position", F.col("key"), "run")
    assert_rows(numbered_df, list(zip(positions, keys, run_ids)))
    assert_rows(number_runs(df.limit(0), "position", F.col("key"), "run"), [])


def test_replicate_rows_is_exact_at_block_boundaries(spark):
    counts = [1, 1023, 1024, 1025, 2049]
    df = spark.createDataFrame([(count,) for count in counts], "count long")
    expected = [(count, index + 1) for count in counts for index in range(count)]
    assert_rows(replicate_rows(df, F.col("count"), "number"), expected)


@pytest.mark.parametrize(
    "places, kept",
    [
        (LocationFilter(), [1, 2, 3, 4, 5]),
        (LocationFilter(cities=[]), []),
        (LocationFilter(cities=["a"]), [1, 2]),
        (LocationFilter(cities=[None]), [4, 5]),
        (LocationFilter(cities=["a", None], states=["X"]), [1, 4]),
        (LocationFilter(points=[("a", "Y"), (None, None)]), [2, 5]),
        (
            LocationFilter(
                points=[("a", "X"), (None, "X"), *((str(n), "X") for n in range(20))]
            ),
            [1, 4],
        ),
        (LocationFilter(points=[]), []),
    ],
)
def test_location_filters(spark, places, kept):
    df = spark.createDataFrame(
        [(1, "a", "X"), (2, "a", "Y"), (3, "A", "X"), (4, None, "X"), (5, None, None)],
        "id int, customer_city string, customer_state string",
    )
    assert sorted(row.id for row in places.keep(df).collect()) == kept


def test_connected_components_on_long_chain_and_star_graphs(spark, nothing_is_small):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(300)]
    star = [("s", f"s{n}") for n in range(200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("x", "x2"), ("x2", "x")], ["node", "neighbour"]
    )
    sizes_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert_rows(sizes_df.drop("component"), [("c000", 301), ("s", 201), ("x", 2)])

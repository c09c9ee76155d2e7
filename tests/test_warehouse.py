"""Tests for warehouse reads across successive job runs."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderloom import sql
from orderloom.config import TopicConfig
from orderloom.jobs import JOBS
from orderloom.operators.joins import filter_to_batch_keys
from orderloom.sinks.tables import LOOKUP_PAGE_ROWS, TableSet, Writes
from orderloom.streaming.job import LookupCache
from orderloom.workspace import Workspace
from tests.compare import assert_matches_sql, assert_rows, sorted_rows
from tests.shops import add_rows, parse_utc, make_skewed_tables, make_message


def rows_scanned(collected_df) -> int:
    scan = collected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("job", "table_set", "table", "arriving"),
    [
        ("stream_upsert_order_lines", "order_lines", "order_lines", "order_events"),
        ("stream_order_totals", "order_totals", "order_totals", "order_events"),
        ("stream_overdue_orders", "overdue_orders", "overdue", "order_events"),
        ("merge_review_files", "reviews", "reviews", "review_files"),
    ],
)
def test_each_merge_is_visible_to_all_readers(
    spark, deploy, job, table_set, table, arriving
):
    tables = make_skewed_tables()
    rows = tables.pop(arriving)
    config = replace(deploy(**tables), topic=TopicConfig())
    for batch_rows in (
        rows[: len(rows) // 2],
        rows[len(rows) // 2 : -2],
        rows[-2:],
        [],
    ):
        add_rows(config.inputs.folder, arriving, batch_rows)
        result = JOBS[job](spark, config)
        assert_matches_sql(result, sql.build_statement(job), config.inputs.folder)
        assert_rows(
            Workspace(spark, config).tables(table_set).read(table), sorted_rows(result)
        )
        assert_rows(spark.table(f"orderloom.{table_set}_{table}"), sorted_rows(result))


def test_dashboard_controls_list_exported_and_streamed_cities(spark, deploy):
    config = deploy(
        shop_orders=[("a", "old")],
        order_events=[make_message(1, order_id="b", customer_id="new")],
        shop_customers=[("old", "exported town", "XA"), ("new", "streamed town", "XA")],
    )
    JOBS["backfill_order_data"](spark, config)
    JOBS["serve_dashboard_controls"](spark, config)
    cities = spark.table("orderloom.controls_filter_members").filter(
        "field = 'customer_city'"
    )
    assert_rows(cities.select("member"), [("exported town",), ("streamed town",)])


def test_lookups_are_loaded_once_per_version(spark, deploy):
    config = deploy(shop_customers=[("a", "town", "XA")])
    batch = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    cache = LookupCache(Workspace(spark, config))
    initial_lookups = cache.current(lambda: batch)
    assert initial_lookups.with_customer(batch).dropna().count() == 1
    assert (
        cache.current(lambda: batch).shop is initial_lookups.shop
        and initial_lookups.shop.customers.is_cached
    )

    add_rows(config.inputs.folder, "shop_customers", [("b", "village", "XB")])
    assert cache.current(lambda: batch).with_customer(batch).dropna().count() == 2
    assert not initial_lookups.shop.customers.is_cached
    cache.release()


def test_small_batch_scan_stays_bounded_as_history_grows(
    spark, tmp_path, nothing_is_small
):
    tables = TableSet(spark, str(tmp_path))
    key = F.md5(F.col("id").cast("string")).alias("key")
    scanned_row_counts = []
    for start in range(0, 50_000, 5000):
        rows = spark.range(start, start + 5000, numPartitions=1).select(key)
        tables.commit(Writes(append={"history": rows}, looked_up_by={"history": "key"}))
        matched_df = filter_to_batch_keys(
            tables.read("history"), spark.range(12).select(key), "key"
        )
        assert len(matched_df.collect()) == 12
        scanned_row_counts.append(rows_scanned(matched_df))
    assert scanned_row_counts[-1] <= 2 * scanned_row_counts[0]


@pytest.mark.parametrize("keys", [0, 20, 1200])
def test_large_file_lookup_scans_at_most_one_page_per_key(
    spark, tmp_path, nothing_is_small, keys
):
    key = F.xxhash64("id").alias("key")
    rows = spark.range(600_000, numPartitions=1).select(key)
    writes = Writes(append={"history": rows}, looked_up_by={"history": "key"})
    history = TableSet(spark, str(tmp_path)).commit(writes).read("history")
    matched_df = filter_to_batch_keys(history, spark.range(keys).select(key), "key")
    assert len(matched_df.collect()) == keys
    assert rows_scanned(matched_df) <= keys * LOOKUP_PAGE_ROWS

"""Test streaming jobs across crashes, restarts and changing inputs."""

import logging
import time
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderloom import sql
from orderloom.config import TopicConfig
from orderloom.jobs import JOBS
from orderloom.plans.etl.serving import backfill_order_data
from orderloom.sinks.tables import TableSet
from orderloom.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from orderloom.streaming import monitoring, windows
from orderloom.streaming.live_dashboard import live_dashboard_refresh
from orderloom.streaming.reviews import (
    stream_review_matches,
    stream_reviews_as_of_arrival,
)
from orderloom.workspace import Workspace
from tests.compare import assert_matches_sql, assert_rows, sorted_rows, sql_rows
from tests.shops import add_rows, parse_utc, make_message, make_review_file, write_shop

SQL_STREAM_JOBS = sorted(
    job for job in sql.find_sql_jobs() if job.startswith(("stream_", "live_"))
)


def crash_in_next_batch(spark, monkeypatch, job, config, stored: bool) -> None:
    """Run a job and fail its first new micro-batch, after the commit if `stored`, else before."""
    original_commit = TableSet.commit

    def failing_commit(self, writes, on=None, batch_id=None):
        if batch_id is None:
            return original_commit(self, writes, on)
        if stored:
            original_commit(self, writes, on, batch_id)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(TableSet, "commit", failing_commit)
        job(spark, config)


def test_review_join_includes_window_bounds_in_either_arrival_order(spark, deploy):
    def make_purchase(offset: int, order_id: str) -> tuple:
        return make_message(
            offset, order_id=order_id, order_purchase_timestamp="2024-03-01 00:00:00"
        )

    config = deploy(
        order_events=[make_purchase(1, "a")],
        order_reviews=[("early bird", "b", "3", parse_utc("2024-03-02"))],
    )
    assert stream_review_matches(spark, config).count() == 0
    times = {
        "early": "02-29 23:59:59",
        "first": "03-01",
        "last": "03-31",
        "late": "03-31 00:00:01",
    }
    reviews = [
        (review_id, "a", "5", parse_utc(f"2024-{ts}"))
        for review_id, ts in times.items()
    ]
    add_rows(config.inputs.folder, "order_reviews", reviews)
    add_rows(config.inputs.folder, "order_events", [make_purchase(2, "b")])
    matches_df = stream_review_matches(spark, config).select(
        "event_offset", "review_id"
    )
    assert_rows(matches_df, [(1, "first"), (1, "last"), (2, "early bird")])


def test_review_file_counts_once_and_only_for_later_messages(spark, deploy):
    config = deploy(
        order_events=[make_message(1, "2025-06-01", order_id="a")],
        order_reviews=[("r", "a", "1")],
        review_files=[make_review_file(1, "2025-06-02", "r,a,2,,")],
    )
    stream_reviews_as_of_arrival(spark, config)
    new_file = make_review_file(2, "2025-06-03", "r,a,6,,", "r,a,,,")
    add_rows(config.inputs.folder, "review_files", [new_file])
    events = [
        make_message(2, "2025-06-02", order_id="a"),
        make_message(3, "2025-06-04", order_id="a"),
    ]
    add_rows(config.inputs.folder, "order_events", events)
    add_rows(
        config.inputs.folder,
        "order_events",
        [make_message(4, "2025-06-05", order_id="a")],
    )
    expected = [(1, "a", 1, 1.0), (2, "a", 2, 1.5), (3, "a", 4, 3.0), (4, "a", 4, 3.0)]
    assert_rows(stream_reviews_as_of_arrival(spark, config), expected)


def test_late_cutoff_counts_all_on_time_events(spark, sample_shop, deploy):
    log = sorted(
        sql_rows(
            "SELECT event_offset, event_time, value FROM order_events", sample_shop
        )
    )
    config = deploy()
    for start in range(0, len(log), 1200):
        add_rows(config.inputs.folder, "order_events", log[start : start + 1200])
        daily_counts = dict(
            sorted_rows(windows.stream_daily_sales_late_cutoff(spark, config))
        )
    query = """
        SELECT bought::DATE, count(*) FILTER (bought >= newest - INTERVAL 72 HOURS), count(*)
        FROM (
            SELECT order_purchase_timestamp AS bought,
                max(bought) OVER (ORDER BY event_offset) AS newest
            FROM decoded_events WHERE bought IS NOT NULL
        )
        GROUP BY 1
    """
    bounds = sql_rows(sql.with_shared_relations(query), sample_shop)
    assert all(
        on_time <= daily_counts.get(day, 0) <= arrived
        for day, on_time, arrived in bounds
    )
    reports = (
        Workspace(spark, config).tables("daily_sales").read("late_events").collect()
    )
    dropped = sum(report.dropped for report in reports)
    assert dropped == sum(row[2] for row in bounds) - sum(daily_counts.values()) > 0


def test_closed_daily_window_is_written_once_and_never_reopened(spark, deploy):
    def make_purchase(offset: int, day: int) -> tuple:
        return make_message(
            offset, order_purchase_timestamp=f"2024-01-{day:02d} 12:00:00"
        )

    config = deploy(
        order_events=[make_purchase(1, 1), make_purchase(2, 1), make_purchase(3, 10)]
    )
    windows.stream_daily_sales_late_cutoff(spark, config)
    add_rows(
        config.inputs.folder,
        "order_events",
        [make_purchase(4, 1), make_purchase(5, 1), make_purchase(6, 7)],
    )
    sales_df = windows.stream_daily_sales_late_cutoff(spark, config)
    assert_rows(
        sales_df, [(date(2024, 1, 1), 2), (date(2024, 1, 7), 1), (date(2024, 1, 10), 1)]
    )
    tables = Workspace(spark, config).tables("daily_sales")
    assert_rows(tables.read("closed_days"), [(date(2024, 1, 1), 2)])
    assert_rows(
        tables.read("late_events").select("arrived", "dropped"), [(3, 0), (3, 2)]
    )


def test_counts_pre_epoch_purchases_and_reports_late_events_despite_crash(
    spark, deploy, monkeypatch
):
    times = ["1969-06-01 00:00:00", "2024-01-01 00:00:00", "1969-06-01 00:00:01"]
    events = [
        make_message(n, order_purchase_timestamp=ts) for n, ts in enumerate(times)
    ]
    config = deploy(order_events=events[:2])
    sales_df = windows.stream_daily_sales_late_cutoff(spark, config)
    assert_rows(sales_df, [(date(1969, 6, 1), 1), (date(2024, 1, 1), 1)])
    add_rows(config.inputs.folder, "order_events", events[2:])
    crash_in_next_batch(
        spark, monkeypatch, windows.stream_daily_sales_late_cutoff, config, True
    )
    assert_rows(
        spark.table("orderloom.daily_sales_late_events"), [(0, 2, 0), (1, 1, 1)]
    )


def test_ordered_backlog_is_processed_in_bounded_chunks_and_resumes_after_crash(
    spark, awkward_shop, deploy, monkeypatch
):
    config = replace(
        deploy(awkward_shop), topic=TopicConfig(batch_bytes=1, batch_messages=200)
    )
    job = JOBS["stream_status_changes"]
    crash_in_next_batch(spark, monkeypatch, job, config, stored=False)
    assert (
        len(
            Workspace(spark, config)
            .tables("status_changes")
            .snapshot()
            .folders("changes")
        )
        == 2
    )
    assert_matches_sql(
        job(spark, config), sql.build_statement("stream_status_changes"), awkward_shop
    )


def test_review_join_distributes_new_hot_key_across_tasks(spark, deploy):
    config = replace(deploy(), topic=TopicConfig())
    stream_review_matches(spark, config)
    payload = {"order_id": "a", "order_purchase_timestamp": "2024-03-01 00:00:00"}
    add_rows(
        config.inputs.folder,
        "order_events",
        [make_message(n, **payload) for n in range(100)],
    )
    reviews = [(f"r{n}", "a", "5", parse_utc("2024-03-02")) for n in range(100)]
    add_rows(config.inputs.folder, "order_reviews", reviews)
    task_counts_df = (
        stream_review_matches(spark, config).groupBy("_metadata.file_name").count()
    )
    sizes = [size for _, size in task_counts_df.collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 4000


def test_top_products_stay_within_error_bounds_when_sketch_overflows(
    spark, deploy, tmp_path
):
    counts = {"hit": 20_000, "just in": 400, "just out": 199} | {
        f"p{n}": 1 for n in range(79_401)
    }
    products = [name for name, count in counts.items() for _ in range(count)]
    events = [
        make_message(offset, product_id=name)
        for offset, name in enumerate([*products, None])
    ]
    config = deploy(write_shop(tmp_path / "inputs", files=3, order_events=events))
    estimates = dict(sorted_rows(monitoring.stream_approx_top_products(spark, config)))
    assert estimates.keys() == {"hit", "just in"}
    assert all(
        abs(estimate - counts[name]) <= 100 for name, estimate in estimates.items()
    )


def test_kafka_settings_and_records_are_mapped(spark):
    topic = TopicConfig(
        kafka_servers="broker.example.com:9092", start_from="latest", batch_messages=5
    )
    assert KafkaTopic(spark, topic).stream_options().items() >= {
        ("kafka.bootstrap.servers", "broker.example.com:9092"),
        ("subscribe", "order-events"),
        ("startingOffsets", "latest"),
        ("maxOffsetsPerTrigger", "5"),
    }
    records_df = spark.createDataFrame(
        [
            (partition, offset, parse_utc("2025-06-01"), b"{}")
            for offset in (0, 1)
            for partition in (0, 1)
        ],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    offsets = [row.event_offset for row in from_kafka_records(records_df).collect()]
    assert offsets == sorted(set(offsets))


def test_each_kafka_partition_is_written_in_order_by_one_task(spark):
    df = spark.range(999, -1, -1, numPartitions=5).withColumn(
        "order", F.col("id") % 100
    )
    records_df = to_kafka_records(df, F.col("id"), ["id"], "order", partitions=3)
    assert records_df.columns == ["value", "partition"]
    messages = [(row.partition, row.value) for row in records_df.collect()]
    assert messages == sorted(messages)
    assert sorted(value for _, value in messages) == list(range(1000))
    assert {partition for partition, value in messages if value < 30} == {0, 1, 2}
    assert len({(partition, value % 100) for partition, value in messages}) == 100

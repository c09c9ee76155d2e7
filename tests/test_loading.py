"""Test batch load side outputs, idempotency and CSV inputs. Malformed files are generated here."""

import json
import math
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from orderloom import sql
from orderloom.config import Inputs, TopicConfig
from orderloom.jobs import JOBS
from orderloom.operators import joins
from orderloom.plans.etl import feed, quality, reviews, serving
from orderloom.schemas import CUSTOMERS
from orderloom.sources.csv_files import DIALECT, read_csv
from orderloom.sources.topics import KafkaTopic, LogTopic
from orderloom.workspace import Workspace
from tests.compare import assert_matches_sql, assert_rows, sorted_rows, sql_rows
from tests.shops import TABLES, add_rows, parse_utc, make_review_file


@pytest.fixture(scope="module")
def csv_inputs(spark, awkward_shop, tmp_path_factory) -> Inputs:
    """Export `awkward_shop` as CSV with reversed column order, plus a folder of review files."""
    folder = tmp_path_factory.mktemp("csv")
    inputs = Inputs(str(folder), "csv", {"review_files": str(folder / "landing")})
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    for table in TABLES.keys() - {"order_events", "review_files"}:
        df = spark.read.parquet(f"{awkward_shop}/{table}.parquet")
        writer = df.select(df.columns[::-1]).write.options(**DIALECT, **no_trim_options)
        writer.csv(inputs.path(table), timestampFormat="yyyy-MM-dd HH:mm:ss")
    (folder / "landing").mkdir()
    for name, content in sql_rows(
        "SELECT file_name, content FROM review_files", awkward_shop
    ):
        (folder / "landing" / name).write_bytes(content.encode())
    return inputs


@pytest.mark.parametrize(
    "job",
    [
        "publish_order_feed",
        "best_selling_categories",
        "merge_review_files",
        "validate_exports",
        "stream_review_matches",
    ],
)
def test_csv_and_parquet_results_match(spark, awkward_shop, csv_inputs, deploy, job):
    topic = TopicConfig(
        folder=f"{awkward_shop}/order_events.parquet" if "stream" in job else None
    )
    config = replace(deploy(awkward_shop), inputs=csv_inputs, topic=topic)
    assert_matches_sql(JOBS[job](spark, config), sql.build_statement(job), awkward_shop)


def test_read_csv_preserves_text(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_bytes(
        '\ufeffcustomer_id,zip,customer_state,customer_city\n007,1,," São ""A"",\nb\\"\n'.encode()
    )
    assert_rows(
        read_csv(spark, str(path), CUSTOMERS), [("007", ' São "A",\nb\\', None)]
    )


def test_read_csv_fails_on_missing_required_column(spark, tmp_path):
    (tmp_path / "b.csv").write_text("customer_id,customer_city,zip\n1,a,2\n")
    with pytest.raises(ValueError, match="customer_state"):
        read_csv(spark, str(tmp_path), CUSTOMERS)
    (tmp_path / "a.csv").write_text("customer_id,customer_city,customer_state\n1,a,X\n")
    with pytest.raises(
        (ValueError, PySparkException, Py4JJavaError), match="customer_state"
    ):
        read_csv(spark, str(tmp_path), CUSTOMERS).collect()


def test_feed_is_strict_json_in_purchase_order(spark, deploy, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    times = {
        "d": None,
        "c": parse_utc("2024-01-02 00:00:00"),
        "b": parse_utc("2024-01-02 00:00:00"),
    }
    config = deploy(
        shop_orders=[(order_id, None, "ok", time) for order_id, time in times.items()]
        + [("z", "ç", None, parse_utc("2024-01-01 08:00:00.999"))],
        order_items=[("z", 2, "p", None, 1.5, math.nan), ("z", 1), ("orphan", 1)],
    )
    feed.publish_order_feed(spark, config)
    log_df = spark.read.parquet(f"{config.warehouse}/topics/order-events").orderBy(
        "event_offset"
    )
    messages = [json.loads(row.value) for row in log_df.collect()]
    assert [message["order_id"] for message in messages] == ["z", "z", "b", "c", "d"]
    assert messages[1] == {
        "order_id": "z",
        "customer_id": "ç",
        "order_item_id": 2,
        "product_id": "p",
        "price": 1.5,
        "order_purchase_timestamp": "2024-01-01 08:00:00",
    }


@pytest.mark.parametrize(
    "kind, topic, expected",
    [
        (LogTopic, TopicConfig(), [(1, "a"), (1, "a"), (2, "b")]),
        (
            KafkaTopic,
            TopicConfig(kafka_servers="unused"),
            [(2, "a"), (2, "a"), (1, "b")],
        ),
    ],
)
def test_feed_sequence_uses_offsets_only_when_globally_ordered(
    spark, deploy, monkeypatch, kind, topic, expected
):
    orders = [
        ("a", None, "ok", parse_utc("2024-02-01 00:00:00")),
        ("b", None, "ok", parse_utc("2024-01-01")),
    ]
    out_of_order = [
        (n, json.dumps({"order_id": key}).encode()) for n, key in enumerate("aab")
    ]
    published_df = spark.createDataFrame(
        out_of_order, "event_offset long, value binary"
    )
    monkeypatch.setattr(kind, "publish", lambda *args, order_by: published_df)
    feed_df = feed.publish_order_feed(
        spark, replace(deploy(shop_orders=orders), topic=topic)
    )
    assert_rows(feed_df.select("order_seq", "order_id"), expected)


def test_backfill_is_idempotent_and_registered_in_catalog(spark, awkward_shop, deploy):
    config = deploy(awkward_shop)
    first_run_rows = sorted_rows(serving.backfill_order_data(spark, config))
    assert_rows(serving.backfill_order_data(spark, config), first_run_rows)
    assert_rows(
        spark.table("orderloom.order_data"), [(None, *row) for row in first_run_rows]
    )


def test_malformed_review_records_are_quarantined(spark, deploy):
    records = [
        'r,o,4.5,"a,\n""b""",2025-13-01 00:00:00',
        "r,o,4,",
        "r,o,4,,,",
        'r,"",4,,',
        " ",
    ]
    files = [
        make_review_file(7, "2025-05-01", *records),
        make_review_file(8, "2025-05-02"),
    ]
    config = deploy(review_files=files)
    assert_rows(
        reviews.load_review_files(spark, config), [(7, "r", "o", 4, 'a,\n"b"', None)]
    )
    reasons = [
        "wrong_field_count",
        "wrong_field_count",
        "no_order_id",
        "wrong_field_count",
    ]
    assert_rows(
        Workspace(spark, config).tables("review_loads").read("rejected"),
        [
            (7, number, *pair)
            for number, pair in enumerate(zip(reasons, records[1:]), start=2)
        ],
    )


def test_merge_upserts_revisions_and_is_idempotent(spark, deploy):
    config = deploy(
        order_reviews=[("r", "a", "2", parse_utc("2025-01-01")), ("r", "b", "2", None)]
    )
    reviews.merge_review_files(spark, config)
    revisions = make_review_file(
        1, "2025-05-01", "r,a,5,,2024-01-01 00:00:00", "r,b,3,,", ",c,1,,"
    )
    add_rows(config.inputs.folder, "review_files", [revisions])
    for _ in range(2):
        merged_df = reviews.merge_review_files(spark, config)
        assert_rows(
            merged_df, [("r", "a", 2, parse_utc("2025-01-01")), ("r", "b", 3, None)]
        )


def test_restatement_rewrites_only_affected_partitions_and_is_idempotent(spark, deploy):
    config = deploy(
        shop_orders=[
            ("old", "c", "ok", parse_utc("2024-01-05")),
            ("new", "c", "ok", parse_utc("2024-06-05")),
        ],
        order_items=[("new", 1), ("new", 1), ("new", 2)],
        order_reviews=[
            ("r", "old", "1"),
            ("r", "old", "1"),
            ("r", "new", "1"),
            ("r", "new", "1"),
        ],
        review_files=[
            make_review_file(
                1, "2025-05-01", "r,new,5,,2025-05-01 00:00:00", "r,gone,5,,"
            )
        ],
    )
    serving.backfill_order_data(spark, config)
    tables = Workspace(spark, config).tables("serving")
    folders_before = tables.snapshot().folders("order_data").keys()
    add_rows(config.inputs.folder, "shop_customers", [("c", "moved here later", "XA")])

    expected = [("old", None, 1, None)] * 2 + [("new", item, 5, None) for item in "112"]
    for _ in range(2):
        restated_df = reviews.restate_reviewed_orders(spark, config)
        lines_df = restated_df.select(
            "order_id", "order_item_id", "review_score", "customer_city"
        )
        assert_rows(lines_df, expected)
    unchanged_folders = folders_before & tables.snapshot().folders("order_data").keys()
    assert [Path(folder).name for folder in unchanged_folders] == ["part=2024-01"]


def test_restatement_when_keys_exceed_broadcast_limit(
    spark, awkward_shop, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(joins, "KEYS_BROADCAST_BYTES", 0)
    restated_df = reviews.restate_reviewed_orders(spark, awkward_shop)
    assert_matches_sql(
        restated_df, sql.build_statement("restate_reviewed_orders"), awkward_shop
    )


def test_validation_lists_failing_rows(spark, deploy):
    config = deploy(
        shop_orders=[("o", "c", "ok", parse_utc("2024-01-01"))],
        order_items=[("o", 1, "p", "s", -1.0, 0.0)] * 3,
        shop_customers=[("c",)],
        shop_products=[("p",)],
        shop_sellers=[("s",)],
    )
    quality.validate_exports(spark, config)
    failures = sorted_rows(
        Workspace(spark, config).tables("validation").read("failures")
    )
    assert [row[:2] for row in failures] == [
        ("item_bad_amount", 3),
        ("item_repeated", 2),
    ]
    assert json.loads(failures[0][2])["price"] == -1.0


def test_reconciliation_stores_mismatched_lines(spark, awkward_shop, deploy):
    config = deploy(awkward_shop)
    summary_df = quality.reconcile_events_with_export(spark, config)
    differences_df = (
        Workspace(spark, config).tables("reconciliation").read("differences")
    )
    assert differences_df.select("outcome").distinct().count() == 4
    counts_df = differences_df.groupBy("purchase_month", "outcome").count()
    assert_rows(counts_df, sorted_rows(summary_df.filter("outcome != 'same'")))

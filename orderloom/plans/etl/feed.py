"""Publish exported orders as messages and parse those messages into typed rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Config, Source
from orderloom.functions.messages import (
    decode_with_producer_schema,
    decode_messages,
    encode_message,
)
from orderloom.operators.ranking import number_runs, running_totals
from orderloom.schemas import EVENT, LINE_KEYS, PURCHASED_AT
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

# Sort orders with a null purchase timestamp last.
_UNDATED_SORT_KEY = 2**63 - 1


def publish_order_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Publish one message per order item, oldest purchase first, and return the published records.

    An order without items produces one message without item fields. `order_seq` is the order's
    position in the feed, derived from the published offsets rather than stored in the payload.
    Kafka does not guarantee ordering across partitions, so there it is derived from purchase time.
    """
    workspace = Workspace(spark, with_feed_topic(Workspace(spark, source)))
    messages = publish_feed(workspace).select("event_offset", "value")
    order_id = F.get_json_object(F.col("value").cast("string"), "$.order_id")
    if workspace.config.topic.kafka_servers:
        sequenced = _with_purchase_position(
            workspace.shop, messages.withColumn("order_id", order_id)
        )
    else:
        sequenced = number_runs(messages, "event_offset", order_id, "order_seq")
    return sequenced.select(
        "order_seq", F.inline(F.array(decode_with_producer_schema(F.col("value"))))
    )


def publish_feed(workspace: Workspace) -> DataFrame:
    """Publish all order lines to the topic, sorted by purchase time, and return the new messages."""
    # The last sort key spreads large runs of duplicate lines across partitions to avoid skew.
    lines = workspace.shop.order_lines().withColumn("_origin", F.spark_partition_id())
    sort_keys = [
        F.coalesce(F.unix_micros(PURCHASED_AT), F.lit(_UNDATED_SORT_KEY)),
        *LINE_KEYS,
        "_origin",
    ]
    return workspace.topic.publish(lines, encode_message(), order_by=sort_keys)


def with_feed_topic(workspace: Workspace) -> Config:
    """Return the config with an output topic, defaulting to a folder in the warehouse."""
    topic = workspace.config.topic
    if not (topic.kafka_servers or topic.folder):
        topic = replace(topic, folder=f"{workspace.warehouse}/topics/{topic.name}")
    return replace(workspace.config, warehouse=workspace.warehouse, topic=topic)


def parse_order_events(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every message in the topic into a typed row for inspection and ad hoc queries."""
    events = decode_messages(Workspace(spark, source).topic.read())
    return events.select("event_offset", "readable", *EVENT.names)


def _with_purchase_position(shop: Shop, messages: DataFrame) -> DataFrame:
    positions = running_totals(
        shop.orders.select("order_id", PURCHASED_AT),
        [F.asc_nulls_last(PURCHASED_AT), "order_id"],
        {"order_seq": F.lit(1)},
    )
    return shop.join_items(positions.drop(PURCHASED_AT), messages)

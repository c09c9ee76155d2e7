"""Streaming jobs that quarantine invalid messages and deduplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.schemas import EVENT, PURCHASED_AT
from orderloom.sinks.tables import Writes
from orderloom.streaming.job import MicroBatch, StreamJob
from orderloom.streaming.totals import deduplicate_stream
from orderloom.workspace import Workspace


def stream_quarantine_events(spark: SparkSession, source: Source) -> DataFrame:
    """Route each message to `accepted` or `quarantine`, and return the quarantine table.

    A message is invalid if it cannot be decoded, or lacks an order ID or a valid purchase
    timestamp. Its raw payload is preserved so that it can be repaired and replayed.
    """
    job = StreamJob(Workspace(spark, source), "validated_events")
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col(PURCHASED_AT).isNull(), "no_purchase_time")
    )
    is_rejected = F.col("reason").isNotNull()
    validated_df = job.events().withColumn("reason", reason)

    def process_batch(batch: MicroBatch) -> Writes:
        events_df = batch.cache(batch.rows)
        accepted_df = events_df.filter(~is_rejected).select(
            "event_offset", "event_time", *EVENT.names
        )
        quarantine_df = events_df.filter(is_rejected).select(
            "event_offset", "reason", "value"
        )
        return Writes(append={"accepted": accepted_df, "quarantine": quarantine_df})

    pruned_df = validated_df.withColumn("value", F.when(is_rejected, F.col("value")))
    return job.run(pruned_df, process_batch).read("quarantine")


def stream_dedupe_events(spark: SparkSession, source: Source) -> DataFrame:
    """Store events deduplicated on all eleven decoded fields, regardless of payload formatting.

    Duplicates can arrive arbitrarily late, so no watermark is used to evict state. The state
    grows with the number of distinct events and is stored in RocksDB.
    """
    job = StreamJob(Workspace(spark, source), "distinct_events")
    events_df = deduplicate_stream(
        job.events().select(*EVENT.names).dropna(subset="order_id")
    )
    snapshot = job.run(
        events_df, lambda batch: Writes(append={"events": batch.rows}), "update"
    )
    return snapshot.read("events")

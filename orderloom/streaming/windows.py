"""Windowed sales aggregations by purchase time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.functions.scalars import amount, purchase_date
from orderloom.schemas import PURCHASED_AT
from orderloom.sinks.tables import Writes
from orderloom.streaming.job import MicroBatch, StreamJob
from orderloom.streaming.totals import maintain_totals
from orderloom.workspace import Workspace

# Allowed lateness: a day closes once the latest purchase time is this many full days past its end.
GRACE_DAYS = 3


def stream_sliding_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute message count and revenue per seller state in 24-hour windows with a 6-hour slide."""
    job = StreamJob(Workspace(spark, source), "sliding_revenue")

    def aggregate_batch(batch: MicroBatch) -> DataFrame:
        sales = batch.lookups().with_seller(batch.rows)
        windows = sales.groupBy(
            F.window(PURCHASED_AT, "24 hours", "6 hours"), "seller_state"
        ).agg(F.count("*").alias("events"), F.sum("amount").alias("revenue"))
        bounds = [
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        return windows.select(*bounds, "seller_state", "events", "revenue")

    events = job.events().select(PURCHASED_AT, "seller_id", amount().alias("amount"))
    return maintain_totals(
        job, events, ["window_start", "window_end", "seller_state"], aggregate_batch
    )


def stream_daily_sales_late_cutoff(spark: SparkSession, source: Source) -> DataFrame:
    """Count messages per purchase date, closing each date after three days to keep state bounded.

    Every batch overwrites `open_days`, moves newly closed days to `closed_days`, and records in
    `late_events` how many messages were dropped for arriving after their day had closed. Spark's
    built-in watermark is unsuitable: it counts dropped partial aggregates rather than messages,
    and drops all events before 1970. The result includes the open days.
    """
    job = StreamJob(Workspace(spark, source), "daily_sales")

    def process_batch(batch: MicroBatch) -> Writes:
        batch_counts = batch.cache(
            batch.rows.groupBy("order_date").agg(F.count("*").alias("events"))
        )
        previous_open_days = batch.stored.read_or_empty(
            "open_days", batch_counts.schema
        )
        is_late = _is_closed(previous_open_days)
        on_time = batch_counts.filter(~is_late).union(previous_open_days)
        daily_counts = batch.cache(
            on_time.groupBy("order_date").agg(*measures.sum_columns("events"))
        )
        should_close = _is_closed(daily_counts)
        late_metrics = batch_counts.agg(
            F.lit(batch.id).cast("bigint").alias("batch_id"),
            F.sum("events").alias("arrived"),
            F.sum(F.when(is_late, F.col("events")).otherwise(0)).alias("dropped"),
        )
        return Writes(
            replace={"open_days": daily_counts.filter(~should_close)},
            append={
                "closed_days": daily_counts.filter(should_close),
                "late_events": late_metrics.dropna(),
            },
        )

    events = job.events(in_order=True).select(
        "event_offset", purchase_date().alias("order_date")
    )
    snapshot = job.run_in_order(events.dropna(), process_batch)
    return snapshot.read("closed_days").union(snapshot.read("open_days"))


def _is_closed(open_days: DataFrame) -> Column:
    """Return a predicate for days past the grace period. The latest day is always in `open_days`."""
    latest_day = open_days.agg(F.max(F.unix_date("order_date"))).first()[0]
    return (
        F.lit(False)
        if latest_day is None
        else F.unix_date("order_date") < latest_day - GRACE_DAYS
    )

"""Streaming jobs that maintain the current state of orders and order lines from item messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.functions.scalars import CLOSED_STATUSES, amount, has_status, total_price
from orderloom.operators.joins import filter_to_batch_keys, salted_join
from orderloom.operators.ranking import range_bucket
from orderloom.schemas import DELIVERED, ESTIMATED_DELIVERY, LINE_KEYS
from orderloom.sinks.tables import Writes
from orderloom.sinks.upsert import KeyedTable
from orderloom.streaming.job import MicroBatch, StreamJob
from orderloom.workspace import Workspace

ORDER_LINES = KeyedTable("order_lines", keys=LINE_KEYS, version=("last_offset",))
ORDER_TOTALS = KeyedTable("order_totals", keys=("order_id",), version=("messages",))
PROMISES = KeyedTable("promises", keys=("order_id",), version=("event_offset",))


def stream_upsert_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert messages into a table with one row per order line, seeded once from the exports.

    The message with the highest offset is kept, so replays and arrival order do not matter.
    `last_offset` is null for lines that appear only in the exports.
    """
    job = StreamJob(Workspace(spark, source), "order_lines")
    if ORDER_LINES.name not in job.tables.snapshot():
        exported = job.workspace.shop.order_lines().withColumn(
            "event_offset", F.lit(None)
        )
        job.tables.store(ORDER_LINES.name, _line_state(exported).distinct())
    lines = _line_state(job.events().dropna(subset="order_id"))
    snapshot = job.run(
        lines, lambda batch: ORDER_LINES.upsert(batch.stored, batch.cache(batch.rows))
    )
    return snapshot.read(ORDER_LINES.name)


def _line_state(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_id",
        F.col("order_item_id").cast("string"),
        "order_status",
        "product_id",
        "seller_id",
        DELIVERED,
        total_price().alias("total_price"),
        F.col("event_offset").cast("bigint").alias("last_offset"),
    )


def stream_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain one row per order with its current item count and total value.

    Each batch appends a summary of the order lines it contains. Totals are then recomputed only
    for the orders in the batch, using the latest message for each of their lines.
    """
    job = StreamJob(Workspace(spark, source), "order_totals")
    line_state = F.struct(
        "event_offset", "customer_id", "order_status", amount().alias("amount")
    )
    events = job.events().dropna(subset="order_id")

    def process_batch(batch: MicroBatch) -> Writes:
        lines = updates = batch.cache(_aggregate_by_line(batch.rows))
        if "line_summaries" in batch.stored:
            history = filter_to_batch_keys(
                batch.stored.read("line_summaries"), updates, "order_id"
            )
            order_ids = updates.select("order_id").distinct()
            lines = _aggregate_by_line(
                updates.unionByName(salted_join(order_ids, history, "order_id"))
            )
        writes = ORDER_TOTALS.upsert(
            batch.stored, batch.cache(_aggregate_by_order(lines))
        )
        return writes | _append_with_order_lookup("line_summaries", updates)

    messages = events.select(
        *LINE_KEYS, line_state.alias("newest"), F.lit(1).alias("messages")
    )
    return job.run(messages, process_batch).read(ORDER_TOTALS.name)


def _append_with_order_lookup(table: str, rows: DataFrame) -> Writes:
    return Writes(append={table: rows}, looked_up_by={table: "order_id"})


def _aggregate_by_line(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*LINE_KEYS).agg(
        F.max("newest").alias("newest"), *measures.sum_columns("messages")
    )


def _aggregate_by_order(lines: DataFrame) -> DataFrame:
    latest = F.max("newest")
    item_value = F.when(F.col("order_item_id").isNotNull(), F.col("newest.amount"))
    return lines.groupBy("order_id").agg(
        latest["customer_id"].alias("customer_id"),
        latest["order_status"].alias("order_status"),
        F.count("order_item_id").alias("items"),
        F.sum(item_value).alias("order_value"),
        *measures.sum_columns("messages"),
    )


def stream_overdue_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Track open orders that are past their estimated delivery date, for support to follow up.

    An order's latest message determines its state. The current date is the arrival date of the
    latest message, so replaying the topic reproduces the live result. Every batch overwrites the
    `overdue` table, but only the first batch of each day needs to scan all orders.
    """
    job = StreamJob(Workspace(spark, source), "overdue_orders")
    is_open = F.col(DELIVERED).isNull() & ~has_status("delivered", *CLOSED_STATUSES)
    promised_date = F.when(is_open, F.to_date(ESTIMATED_DELIVERY)).alias(
        "promised_date"
    )
    order_columns = ["order_id", "customer_id", "order_status"]

    def process_batch(batch: MicroBatch) -> Writes:
        events = batch.cache(batch.rows)
        snapshot = batch.stored
        event_dates = events.select(F.to_date("event_time").alias("today"))
        previous_clock = snapshot.read_or_empty("clock", event_dates.schema)
        clock = batch.cache(
            event_dates.union(previous_clock).agg(F.max("today").alias("today"))
        )
        (today,) = clock_row = clock.first()

        def filter_overdue(orders: DataFrame) -> DataFrame:
            days_overdue = F.datediff(F.lit(today).cast("date"), "promised_date").alias(
                "days_overdue"
            )
            return orders.select(*order_columns, "promised_date", days_overdue).filter(
                "days_overdue > 0"
            )

        writes = PROMISES.upsert(snapshot, events.dropna(subset="order_id"))
        rewritten = batch.cache(writes.append[PROMISES.name])
        if previous_clock.first() == clock_row:
            unchanged = snapshot.read("overdue").join(
                rewritten, "order_id", "left_anti"
            )
        else:
            unchanged_dirs = snapshot.folders(PROMISES.name).keys() - writes.retire
            unchanged = (
                snapshot.read(PROMISES.name, unchanged_dirs)
                if unchanged_dirs
                else rewritten.limit(0)
            )
        overdue_orders = filter_overdue(rewritten).union(filter_overdue(unchanged))
        return writes | Writes(replace={"overdue": overdue_orders, "clock": clock})

    events = job.events().select(
        "event_offset", "event_time", *order_columns, promised_date
    )
    return job.run(events, process_batch).read("overdue")


def stream_status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Record each order's initial status and every status change, in arrival order.

    The `changes` table is also the job's state: an order's latest record holds its current status.
    """
    job = StreamJob(Workspace(spark, source), "status_changes")
    columns = ["event_offset", "order_id", "order_status", "event_time"]

    def process_batch(batch: MicroBatch) -> Writes:
        events = batch.cache(batch.rows)
        runs = batch.cache(_status_runs(events))
        ranges = runs.groupBy("order_id", "range").agg(
            F.min_by("order_status", "run_no").alias("first_status"),
            F.max_by("order_status", "run_no").alias("last_status"),
            F.max("run_no").alias("runs"),
        )
        if "changes" in batch.stored:
            history = filter_to_batch_keys(
                batch.stored.read("changes"), events, "order_id"
            )
            previous_state = history.groupBy("order_id", F.lit(0).alias("range")).agg(
                F.max_by("order_status", "change_no").alias("last_status"),
                F.max("change_no").alias("runs"),
            )
            ranges = ranges.unionByName(previous_state, allowMissingColumns=True)
        return _append_with_order_lookup(
            "changes", _merge_runs_across_ranges(runs, ranges)
        )

    events = job.events(in_order=True).select(columns).dropna()
    return job.run_in_order(events, process_batch).read("changes")


def _status_runs(events: DataFrame) -> DataFrame:
    """Return the first event of each run of identical statuses, per order and offset range.

    Partitioning by offset range spreads a hot order's messages across many tasks.
    """
    range_window = Window.partitionBy("order_id", "range").orderBy("event_offset")
    return (
        events.withColumn("range", range_bucket(events, F.col("event_offset")))
        .withColumn("previous_status", F.lag("order_status").over(range_window))
        .filter(~F.col("previous_status").eqNullSafe(F.col("order_status")))
        .withColumn("run_no", F.row_number().over(range_window))
    )


def _merge_runs_across_ranges(runs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Number each order's status changes, merging runs that span offset range boundaries."""
    order_window = Window.partitionBy("order_id").orderBy("range")
    is_continuation = F.col("status_before").eqNullSafe(F.col("first_status")) & (
        F.col("range") > 0
    )
    cumulative_changes = F.sum(F.col("runs") - is_continuation.cast("int")).over(
        order_window
    )
    range_state = ranges.withColumn(
        "status_before", F.lag("last_status").over(order_window)
    ).withColumn("changes_before", cumulative_changes - F.col("runs"))
    changes = runs.join(range_state, ["order_id", "range"]).select(
        "event_offset",
        "order_id",
        (F.col("changes_before") + F.col("run_no")).cast("int").alias("change_no"),
        F.coalesce("previous_status", "status_before").alias("previous_status"),
        "order_status",
        "event_time",
    )
    return changes.filter(~F.col("previous_status").eqNullSafe(F.col("order_status")))

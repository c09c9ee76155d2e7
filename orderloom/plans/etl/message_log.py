"""Measure the impact of late and duplicate messages in the message log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions.messages import decode_messages
from orderloom.functions.scalars import total_price
from orderloom.operators.enrich import Lookups
from orderloom.operators.lineage import materialize
from orderloom.operators.ranking import running_maximum
from orderloom.schemas import CATEGORY, EVENT, PURCHASED_AT
from orderloom.workspace import Workspace

SECONDS_PER_DAY = 86_400


def feed_lateness_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of message lateness, for choosing a stream's watermark delay.

    Lateness is the gap between a message's purchase time and the maximum purchase time seen so far,
    rounded up to days. `share_at_risk` is the fraction of messages more than `days_late` days late,
    an upper bound on what a watermark delay of that length can drop.
    """
    events = decode_messages(Workspace(spark, source).topic.read())
    purchases = materialize(events.select("event_offset", PURCHASED_AT).dropna())
    with_max_time = running_maximum(purchases, "event_offset", PURCHASED_AT, "newest")
    seconds_late = F.unix_seconds("newest") - F.unix_seconds(PURCHASED_AT)
    histogram = with_max_time.groupBy(
        F.ceil(seconds_late / SECONDS_PER_DAY).cast("int").alias("days_late")
    ).agg(F.count("*").alias("messages"))
    total_count = F.sum("messages").over(Window.partitionBy())
    cumulative_count = F.sum("messages").over(Window.orderBy("days_late"))
    return histogram.withColumn(
        "share_at_risk", (total_count - cumulative_count) / total_count
    )


def resend_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicate messages inflate ingested row counts and revenue per category.

    Messages are duplicates if they have a non-null `order_id` and match on all eleven fields. As in
    the serving table, each counts once per review of its order. The `event_` metrics are the
    deduplicated totals, which show whether deduplication would justify the cost of its state.
    """
    workspace = Workspace(spark, source)
    events = materialize(
        decode_messages(workspace.topic.read()).groupBy(*EVENT.names).count()
    )
    lookups = Lookups(workspace.current_shop(), batch=lambda: events)
    sales = lookups.with_review_totals(lookups.with_category(events))
    stored_count = F.col("count") * F.col("copies")
    deduplicated_count = F.when(F.isnull("order_id"), stored_count).otherwise(
        F.col("copies")
    )
    amount = total_price().cast("double")
    totals = sales.groupBy(CATEGORY).agg(
        F.sum(deduplicated_count).alias("event_rows"),
        F.sum(stored_count).alias("stored_rows"),
        F.sum(deduplicated_count * amount).alias("event_revenue"),
        F.sum(stored_count * amount).alias("stored_revenue"),
    )
    return totals.withColumn(
        "inflation", F.try_divide("stored_revenue", "event_revenue")
    )

"""Traffic and data quality monitoring for the order topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.operators.enrich import Lookups
from orderloom.operators.joins import flag_unknown_keys
from orderloom.schemas import PURCHASED_AT
from orderloom.sinks.tables import Writes
from orderloom.streaming.job import MicroBatch, StreamJob
from orderloom.workspace import Workspace

# Minimum share of messages for a product to be listed. Sketch error is under 0.04% of messages.
DOMINANT_SHARE = 0.003
TRACKED_PRODUCTS = 10_000


def stream_feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Track volume, malformed messages, unmatched lookup keys and freshness per arrival hour."""
    job = StreamJob(Workspace(spark, source), "feed_health")
    events = job.events().select(
        F.date_trunc("hour", "event_time").alias("arrival_hour"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("payload_bytes"),
        *("readable", "customer_id", "product_id", "seller_id", PURCHASED_AT),
    )

    def process_batch(batch: MicroBatch) -> Writes:
        hourly_metrics = _hourly_health(batch.cache(batch.rows), batch.lookups())
        count_cols = hourly_metrics.drop("arrival_hour", "newest_purchase").columns
        merged = (
            hourly_metrics.union(
                batch.stored.read_or_empty("hours", hourly_metrics.schema)
            )
            .groupBy("arrival_hour")
            .agg(
                *measures.sum_columns(*count_cols),
                F.max("newest_purchase").alias("newest_purchase"),
            )
        )
        return Writes(replace={"hours": merged})

    return job.run(events, process_batch).read("hours")


def _hourly_health(events: DataFrame, lookups: Lookups) -> DataFrame:
    shop = lookups.shop
    lookup_tables = {
        "customer": shop.customers,
        "product": shop.products,
        "seller": shop.sellers,
    }
    flagged, unknown_counts = events, []
    for entity, table in lookup_tables.items():
        key = f"{entity}_id"
        flagged = flag_unknown_keys(
            flagged, lookups.needed(table, key), key, lookups.batch_keys
        )
        is_unknown = F.col(f"unknown_{key}") & F.col(key).isNotNull()
        unknown_counts.append(F.count_if(is_unknown).alias(f"unknown_{entity}s"))
    return flagged.groupBy("arrival_hour").agg(
        F.count("*").alias("messages"),
        *measures.sum_columns("payload_bytes"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        *unknown_counts,
        F.max(PURCHASED_AT).alias("newest_purchase"),
    )


def stream_approx_top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Track the topic's most frequent products and their approximate message counts.

    The only streaming state is a fixed-size frequent-items sketch, built in parallel across tasks.
    The result includes every product with at least 0.4% of the messages, and none below 0.2%.
    """
    job = StreamJob(Workspace(spark, source), "top_products")
    # Request twice as many candidates as could possibly reach the threshold.
    num_candidates = round(2 / DOMINANT_SHARE)
    sketch = F.expr(f"approx_top_k(product_id, {num_candidates}, {TRACKED_PRODUCTS})")
    products = job.events().select("product_id").dropna()
    summary = products.agg(sketch.alias("candidates"), F.count("*").alias("total"))

    def process_batch(batch: MicroBatch) -> Writes:
        candidates = batch.rows.select(
            F.inline("candidates").alias("product_id", "events"), "total"
        )
        top_products = candidates.filter(
            F.col("events") >= DOMINANT_SHARE * F.col("total")
        )
        return Writes(replace={"products": top_products.drop("total")})

    return job.run(summary, process_batch, output_mode="complete").read("products")

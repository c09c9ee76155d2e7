"""Individual dashboard sheets updated directly from the topic, bypassing the serving table.

All results are exact, regardless of late-arriving messages or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.functions.scalars import amount, delivery_days, purchase_date
from orderloom.plans.dashboard.sheets import (
    TOP_N,
    top_rated_ordering,
    best_selling_ordering,
    score_shares,
    bottom_rated_ordering,
)
from orderloom.schemas import CATEGORY, LOCATION_COLUMNS
from orderloom.sinks.tables import Writes
from orderloom.streaming.job import MicroBatch, StreamJob
from orderloom.streaming.totals import (
    TOTALS,
    add_to_totals,
    count_new_ids,
    deduplicate_stream,
    maintain_totals,
)
from orderloom.workspace import Workspace


def stream_orders_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orders per purchase date, ignoring additional items, updates and duplicates."""
    job = StreamJob(Workspace(spark, source), "orders_per_day")
    orders = job.events().select("order_id", purchase_date().alias("order_date"))

    def aggregate_batch(batch: MicroBatch) -> DataFrame:
        return batch.rows.groupBy("order_date").agg(F.count("*").alias("orders"))

    distinct_orders = deduplicate_stream(orders.dropna(subset="order_id"))
    return maintain_totals(job, distinct_orders, ["order_date"], aggregate_batch)


def stream_best_selling_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten categories by serving row count. The stored table ranks all categories."""
    job = StreamJob(Workspace(spark, source), "best_selling_categories")

    def aggregate_batch(batch: MicroBatch) -> DataFrame:
        sales = _category_sales(batch)
        return sales.groupBy(CATEGORY).agg(measures.order_rows(), measures.revenue())

    def add_rank(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "rank", F.row_number().over(Window.orderBy(*best_selling_ordering()))
        )

    events = job.events().select("order_id", "product_id", amount().alias("amount"))
    return maintain_totals(job, events, [CATEGORY], aggregate_batch, add_rank).filter(
        F.col("rank") <= TOP_N
    )


def stream_category_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each rated category's mean review score and its top and bottom ranks."""
    job = StreamJob(Workspace(spark, source), "category_ratings")

    def aggregate_batch(batch: MicroBatch) -> DataFrame:
        scored = _category_sales(batch).dropna(subset="score_sum")
        return scored.groupBy(CATEGORY).agg(*measures.score_partial_aggs())

    def add_ranks(totals: DataFrame) -> DataFrame:
        ratings = totals.withColumn(
            "avg_review_score", F.col("score_sum") / F.col("scored_rows")
        )
        orderings = {
            "top_rank": top_rated_ordering(),
            "bottom_rank": bottom_rated_ordering(),
        }
        return ratings.withColumns(
            {
                name: F.row_number().over(Window.orderBy(*cols))
                for name, cols in orderings.items()
            }
        )

    events = job.events().select("order_id", "product_id")
    return maintain_totals(job, events, [CATEGORY], aggregate_batch, add_ranks).drop(
        "score_sum"
    )


def stream_city_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct customers per city and the distinct sellers who sold to them."""
    job = StreamJob(Workspace(spark, source), "city_distribution")
    id_columns = {"customers": F.col("customer_id"), "sellers": F.col("seller_id")}

    def process_batch(batch: MicroBatch) -> Writes:
        enriched = batch.cache(batch.lookups().with_customer(batch.rows))
        locations = enriched.select(
            *LOCATION_COLUMNS, *(F.lit(0).alias(name) for name in id_columns)
        )
        counts, id_writes = count_new_ids(batch, enriched, LOCATION_COLUMNS, id_columns)
        return id_writes | Writes(
            replace={TOTALS: add_to_totals(batch, LOCATION_COLUMNS, locations, counts)}
        )

    return job.run(job.events().select("customer_id", "seller_id"), process_batch).read(
        TOTALS
    )


def stream_review_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of streamed orders per review score, counting each when first seen."""
    job = StreamJob(Workspace(spark, source), "review_distribution")

    def aggregate_batch(batch: MicroBatch) -> DataFrame:
        new_orders = batch.cache(batch.rows)
        reviewed = batch.lookups().with_review_totals(new_orders, "review_score")
        return (
            reviewed.dropna(subset="review_score")
            .rollup("review_score")
            .agg(measures.orders())
        )

    orders = deduplicate_stream(job.events().select("order_id").dropna())
    totals = maintain_totals(
        job, orders, ["review_score"], aggregate_batch, score_shares
    )
    return totals.dropna(subset="review_score")


def stream_delivery_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean days from purchase to delivery per customer state, weighted by serving rows."""
    job = StreamJob(Workspace(spark, source), "delivery_time")

    def aggregate_batch(batch: MicroBatch) -> DataFrame:
        lookups = batch.lookups()
        sales = lookups.with_review_totals(lookups.with_customer(batch.rows))
        return sales.groupBy("customer_state").agg(*measures.delivery_partial_aggs())

    def add_mean(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "avg_delivery_days", F.col("days_sum") / F.col("delivered_rows")
        )

    events = job.events().select(
        "order_id", "customer_id", delivery_days().alias("delivery_days")
    )
    delivered = events.dropna(subset="delivery_days")
    return maintain_totals(
        job, delivered, ["customer_state"], aggregate_batch, add_mean
    ).drop("days_sum")


def _category_sales(batch: MicroBatch) -> DataFrame:
    lookups = batch.lookups()
    return lookups.with_review_totals(
        lookups.with_category(batch.rows).dropna(subset=CATEGORY)
    )

"""Delivery reports: delivery times, review scores by delay and the open order backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.functions.scalars import (
    CLOSED_STATUSES,
    LOW_SCORE,
    delay_days,
    delivery_days,
    has_status,
    purchase_date,
)
from orderloom.schemas import DELIVERED, ESTIMATED_DELIVERY, PURCHASED_AT
from orderloom.workspace import Workspace


def delivery_by_route(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean and exact median delivery days and late share per seller and customer state.

    A shipment is one seller's part of a delivered order. The median is computed from a histogram
    of whole days, so even the busiest route aggregates only a few rows.
    """
    shop = Workspace(spark, source).shop
    delivered = shop.lookups.with_customer(
        shop.orders.dropna(subset=[PURCHASED_AT, DELIVERED])
    )
    orders = delivered.select(
        "order_id",
        "customer_state",
        delivery_days().alias("days"),
        (delay_days() > 0).alias("late"),
    )
    shipments = shop.by_order(
        shop.items.select("order_id", "seller_id").dropna()
    ).distinct()
    route_keys = ["seller_state", "customer_state"]
    histogram = (
        shop.lookups.with_seller(shop.join_items(orders, shipments))
        .groupBy(*route_keys, "days")
        .agg(
            F.count("*").alias("copies"),
            F.count_if("late").alias("late"),
            F.count("late").alias("promised"),
        )
    )
    return histogram.groupBy(*route_keys).agg(
        F.sum("copies").alias("shipments"),
        measures.weighted_mean("days").alias("avg_days"),
        F.percentile("days", 0.5, F.col("copies")).alias("median_days"),
        measures.ratio_of_sums("late", "promised").alias("late_share"),
    )


def score_by_delivery_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date; negative means early."""
    shop = Workspace(spark, source).shop
    score = F.col("review_score")
    review_totals = (
        shop.scores.dropna()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews"),
            F.sum(score).alias("score_sum"),
            F.count_if(score <= LOW_SCORE).alias("low"),
        )
    )
    return (
        shop.orders.join(review_totals, "order_id")
        .groupBy(delay_days().alias("delay_days"))
        .agg(
            *measures.sum_columns("reviews"),
            F.count("*").alias("orders"),
            measures.ratio_of_sums("score_sum", "reviews").alias("avg_review_score"),
            measures.ratio_of_sums("low", "reviews").alias("low_share"),
        )
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count undelivered orders, and how many are overdue, per state at the end of each day.

    To avoid exploding orders into one row per open day, each order emits +1 when it opens or
    becomes overdue and -1 on delivery. The backlog is the running sum of these deltas.
    """
    shop = Workspace(spark, source).shop
    is_closed = has_status(*CLOSED_STATUSES)
    orders = shop.lookups.with_customer(
        shop.orders.dropna(subset=PURCHASED_AT).filter(~is_closed)
    )
    last_day = shop.orders.agg(F.max(purchase_date())).scalar()
    window = Window.partitionBy("customer_state").orderBy("day")
    backlog_intervals = (
        _backlog_changes(orders)
        .withColumn("last_day", last_day)
        .filter(F.col("day") <= F.col("last_day"))
        .select(
            "customer_state",
            "day",
            F.coalesce(F.date_sub(F.lead("day").over(window), 1), "last_day").alias(
                "until"
            ),
            F.sum("open").over(window).alias("open_orders"),
            F.sum("overdue").over(window).alias("overdue_orders"),
        )
    )
    return backlog_intervals.filter(F.col("open_orders") > 0).select(
        "customer_state",
        F.explode(F.sequence("day", "until")).alias("backlog_date"),
        "open_orders",
        "overdue_orders",
    )


def _backlog_changes(orders: DataFrame) -> DataFrame:
    """Compute the net change in `open` and `overdue` order counts per state and day."""
    delivery_date = F.to_date(DELIVERED)
    overdue_date = F.date_add(ESTIMATED_DELIVERY, 1)
    start_dates = {
        "open": purchase_date(),
        "overdue": F.when(overdue_date < purchase_date(), purchase_date()).otherwise(
            overdue_date
        ),
    }
    stack_args = []
    for kind, start in start_dates.items():
        enters_backlog = start.isNotNull() & (
            delivery_date.isNull() | (start < delivery_date)
        )
        for day, delta in ((start, 1), (delivery_date, -1)):
            stack_args += [F.lit(kind), F.when(enters_backlog, day), F.lit(delta)]
    return (
        orders.select(
            "customer_state",
            F.stack(F.lit(4), *stack_args).alias("kind", "day", "step"),
        )
        .dropna(subset="day")
        .groupBy("customer_state", "day")
        .agg(
            *(
                F.sum(F.when(F.col("kind") == kind, F.col("step"))).alias(kind)
                for kind in start_dates
            )
        )
        .fillna(0)
    )

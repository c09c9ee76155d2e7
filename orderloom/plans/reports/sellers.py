"""Seller reports: sales, delivery performance and ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.functions.scalars import amount, cents, delay_days, delivery_days
from orderloom.operators.lineage import materialize
from orderloom.operators.ranking import running_totals
from orderloom.schemas import CATEGORY, LINE_KEYS
from orderloom.workspace import Workspace

RATING_ITERATIONS = 10

# Shrinkage strength: the number of zero-residual pseudo-observations added to each effect.
RATING_PRIOR = 10


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales, delivery and review metrics per seller.

    Each item, order and review is counted once per seller.
    """
    shop = Workspace(spark, source).shop
    deliveries = shop.orders.select(
        "order_id", delivery_days().alias("days"), (delay_days() > 0).alias("late")
    )
    orders = shop.lookups.with_review_totals(deliveries)
    shipments = (
        shop.distinct_items("seller_id", "price", "freight_value")
        .dropna(subset="seller_id")
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("items"), F.sum(amount()).alias("revenue"))
    )
    metrics = (
        shop.join_items(orders, shipments)
        .groupBy("seller_id")
        .agg(
            *measures.sum_columns("items"),
            F.count("*").alias("orders"),
            *measures.sum_columns("revenue"),
            F.avg("days").alias("avg_delivery_days"),
            F.count_if("late").alias("late_orders"),
            measures.avg_review_score(),
        )
    )
    enriched_df = metrics.join(shop.sellers, "seller_id", "left")
    return enriched_df.select(
        "seller_id", "seller_state", *metrics.drop("seller_id").columns
    )


def seller_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sellers by revenue and compute their cumulative share of total revenue.

    Revenue is summed in integer cents so that ranks do not depend on summation order.
    """
    shop = Workspace(spark, source).shop
    line_cents = F.coalesce(
        cents(F.col("price")) + cents(F.col("freight_value")), F.lit(0)
    )
    lines = (
        shop.items.select(*LINE_KEYS, "seller_id", line_cents.alias("cents"))
        .dropna()
        .distinct()
    )
    sellers = materialize(
        lines.groupBy("seller_id").agg(F.sum("cents").alias("revenue_cents"))
    )
    ranked_df = running_totals(
        sellers,
        [F.desc("revenue_cents"), "seller_id"],
        {"rank": F.lit(1), "cents_so_far": F.col("revenue_cents")},
    )
    share = F.try_divide(
        F.col("cents_so_far"), sellers.agg(F.sum("revenue_cents")).scalar()
    )
    return ranked_df.select(
        "seller_id", "revenue_cents", "rank", share.alias("cumulative_share")
    )


def adjusted_seller_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute seller ratings adjusted for each seller's category mix.

    A score is modelled as the global mean plus a category effect plus a seller effect. The effects
    are fitted alternately and shrink towards 0 when there are few observations.
    """
    shop = Workspace(spark, source).shop
    items = shop.lookups.with_category(shop.items.dropna(subset="seller_id"))
    shipment_categories = shop.by_order(
        items.select("order_id", "seller_id", CATEGORY)
    ).distinct()
    # The fit needs only these totals. Each seller has at most one entry per translated category.
    seller_stats = materialize(
        shop.join_items(shop.lookups.review_totals().dropna(), shipment_categories)
        .groupBy("seller_id", F.array(CATEGORY).alias("category"))
        .agg(F.sum("scored_rows").alias("scores"), *measures.sum_columns("score_sum"))
        .groupBy("seller_id")
        .agg(
            F.collect_list(F.struct("category", "scores", "score_sum")).alias("cells"),
            F.sum("scores").alias("observations"),
            F.sum("score_sum").alias("total"),
        )
    )
    global_mean = F.lit(
        seller_stats.agg(measures.ratio_of_sums("total", "observations")).first()[0]
        or 0.0
    )

    sellers = seller_stats.withColumn("effect", F.lit(0.0))
    for _ in range(RATING_ITERATIONS):
        sellers = seller_stats.withColumn(
            "category_effects", _category_effects(sellers, global_mean)
        )
        sellers = sellers.withColumn("effect", _seller_effect(global_mean))
    return sellers.select(
        "seller_id",
        "observations",
        (F.col("total") / F.col("observations")).alias("raw_score"),
        (global_mean + F.col("effect")).alias("adjusted_score"),
    )


def _category_effects(sellers: DataFrame, global_mean: Column) -> Column:
    """Return a map from category to effect, holding the seller effects fixed.

    The map's size is bounded by the translation table. Categories are wrapped in arrays because
    a category can be null and a map key cannot.
    """
    residual = F.col("score_sum") - F.col("scores") * (global_mean + F.col("effect"))
    effects = (
        sellers.select("effect", F.inline("cells"))
        .groupBy("category")
        .agg((F.sum(residual) / (F.sum("scores") + RATING_PRIOR)).alias("effect"))
    )
    return effects.agg(
        F.map_from_entries(F.collect_list(F.struct("category", "effect")))
    ).scalar()


def _seller_effect(global_mean: Column) -> Column:
    expected_total = F.aggregate(
        "cells",
        F.col("observations") * global_mean,
        lambda acc, cell: acc + cell.scores * F.col("category_effects")[cell.category],
    )
    return (F.col("total") - expected_total) / (F.col("observations") + RATING_PRIOR)

"""Category reports: monthly sales, missing translations and double counting on the dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions.scalars import amount, purchase_month
from orderloom.operators.enrich import ENGLISH_CATEGORY_COLUMN, deduplicate_translations
from orderloom.operators.joins import lookup_join
from orderloom.schemas import CATEGORY, LINE_KEYS
from orderloom.workspace import Workspace


def untranslated_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize sales with no English category by cause, to find gaps in the translation table."""
    shop = Workspace(spark, source).shop
    products = shop.products.withColumn("is_known", F.lit(True))
    translations = deduplicate_translations(shop.translation).withColumn(
        "is_listed", F.lit(True)
    )
    reason = (
        F.when(F.col("is_known").isNull(), "unknown_product")
        .when(F.col(CATEGORY).isNull(), "no_category")
        .when(F.col("is_listed").isNull(), "not_listed")
        .otherwise("null_translation")
    )
    return (
        lookup_join(shop.items, products, "product_id", shop.item_keys)
        .join(translations, CATEGORY, "left")
        .filter(F.col(ENGLISH_CATEGORY_COLUMN).isNull())
        .groupBy(reason.alias("reason"), F.col(CATEGORY).alias("source_category"))
        .agg(
            F.count("*").alias("item_rows"),
            F.count_distinct("product_id").alias("products"),
            F.sum(amount()).alias("revenue"),
        )
    )


def review_fanout_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual item totals per category with dashboard totals inflated by review fan-out."""
    shop = Workspace(spark, source).shop
    orders = shop.lookups.with_review_totals(shop.orders.select("order_id"))
    items = shop.lookups.with_category(shop.items).select(
        "order_id", CATEGORY, amount().alias("amount")
    )
    return (
        shop.join_items(orders, items)
        .groupBy(CATEGORY)
        .agg(
            F.count("*").alias("item_rows"),
            F.sum("amount").alias("item_revenue"),
            F.sum("copies").alias("served_rows"),
            F.sum(F.col("amount") * F.col("copies")).alias("served_revenue"),
        )
        .withColumn("inflation", F.try_divide("served_revenue", "item_revenue"))
    )


def category_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly items, revenue and month-over-month growth per category, ranked by items.

    `revenue_ratio` is null if the previous calendar month had no sales.
    """
    shop = Workspace(spark, source).shop
    orders = shop.orders.select(
        "order_id", purchase_month().alias("purchase_month")
    ).dropna()
    items = shop.lookups.with_category(shop.items).dropna(subset=CATEGORY)
    lines = shop.by_order(
        items.select(*LINE_KEYS, CATEGORY, amount().alias("amount"))
    ).distinct()
    monthly_sales = (
        shop.join_items(orders, lines)
        .groupBy(CATEGORY, "purchase_month")
        .agg(F.count("*").alias("items"), F.sum("amount").alias("revenue"))
    )
    window = Window.partitionBy(CATEGORY).orderBy("purchase_month")
    is_consecutive = F.lag("purchase_month").over(window) == F.add_months(
        "purchase_month", -1
    )
    previous_revenue = F.when(is_consecutive, F.lag("revenue").over(window))
    return monthly_sales.withColumns(
        {
            "rank": F.rank().over(
                Window.partitionBy("purchase_month").orderBy(F.desc("items"))
            ),
            "revenue_ratio": F.try_divide(F.col("revenue"), previous_revenue),
        }
    )

"""Market basket analysis of product categories.

An order's basket is its set of English category names. Basket size is bounded by the size of the
category translation table, regardless of the number of items in the order.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.operators.lineage import materialize
from orderloom.schemas import CATEGORY
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

# A frequent itemset needs at least MIN_BASKETS baskets and support >= 1 / MIN_SUPPORT_DENOMINATOR.
MIN_BASKETS = 5
MIN_SUPPORT_DENOMINATOR = 500


def category_baskets(shop: Shop) -> DataFrame:
    items = shop.lookups.with_category(shop.items).dropna(subset=CATEGORY)
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_set(CATEGORY)).alias("basket")
    )
    return baskets.select("basket")


def category_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the co-occurrence count and lift of each category pair.

    Identical baskets are aggregated first, so pairs are generated once per distinct basket rather
    than once per order.
    """
    basket_counts = (
        category_baskets(Workspace(spark, source).shop).groupBy("basket").count()
    )
    # Self-pairs give the basket count per category; those at position 0 sum to the overall count.
    basket_suffix = F.slice("basket", F.col("position") + 1, F.size("basket"))
    is_self_pair = F.col("category_a") == F.col("category_b")
    pair_counts = (
        basket_counts.select(
            "basket", "count", F.posexplode("basket").alias("position", "category_a")
        )
        .withColumn("category_b", F.explode(basket_suffix))
        .groupBy("category_a", "category_b")
        .agg(
            F.sum("count").alias("orders"),
            F.sum(
                F.when(is_self_pair & (F.col("position") == 0), F.col("count"))
            ).alias("led"),
        )
    )
    self_pair_count = F.max(F.when(is_self_pair, F.col("orders").cast("double")))
    count_a = self_pair_count.over(Window.partitionBy("category_a"))
    count_b = self_pair_count.over(Window.partitionBy("category_b"))
    total_baskets = F.sum("led").over(Window.partitionBy())
    lift = F.col("orders").cast("double") * total_baskets / (count_a * count_b)
    return pair_counts.withColumn("lift", lift).filter(~is_self_pair).drop("led")


def frequent_category_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Mine frequent category itemsets of any size using parallel FP-growth."""
    baskets = materialize(category_baskets(Workspace(spark, source).shop))
    total_baskets = max(baskets.count(), 1)
    min_count = max(MIN_BASKETS, math.ceil(total_baskets / MIN_SUPPORT_DENOMINATOR))
    # FPGrowth rounds minSupport up to a count; subtract 0.5 to avoid a floating-point off-by-one.
    min_support = min((min_count - 0.5) / total_baskets, 1.0)
    itemsets = (
        FPGrowth(itemsCol="basket", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("orders"),
    )

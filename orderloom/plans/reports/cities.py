"""Customer and seller activity by city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.functions.scalars import fold_text
from orderloom.operators.joins import join_null_safe
from orderloom.operators.sales import sales_from_exports
from orderloom.schemas import LOCATION_COLUMNS
from orderloom.workspace import Workspace


def city_distribution_collated(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the city sheet with case- and accent-insensitive grouping.

    `spellings` is the number of city and state spelling variants merged into each row.
    """
    shop = Workspace(spark, source).shop
    columns = [*LOCATION_COLUMNS, "customer_id", "seller_id"]
    sales = sales_from_exports(shop, columns)
    # Build one row per spelling with its customer count, and one per spelling and seller. Each
    # customer has one spelling, so those counts are additive; sellers are recounted after
    # normalization.
    unpivoted_df = sales.select(
        *LOCATION_COLUMNS,
        F.stack(F.lit(2), "customer_id", F.lit(None), F.lit(None), "seller_id"),
    ).toDF(*columns)
    counts_by_spelling = unpivoted_df.groupBy(*LOCATION_COLUMNS, "seller_id").agg(
        measures.customers()
    )
    keys = {
        key: fold_text(F.col(name))
        for key, name in zip(("city_key", "state_key"), LOCATION_COLUMNS)
    }
    normalized_locations = (
        shop.customers.select(*LOCATION_COLUMNS).distinct().withColumns(keys)
    )
    joined_df = join_null_safe(
        counts_by_spelling, normalized_locations, LOCATION_COLUMNS, "left"
    )
    return joined_df.groupBy(*keys).agg(
        *measures.sum_columns("customers"),
        measures.sellers(),
        F.count_if(F.col("seller_id").isNull()).alias("spellings"),
    )


def city_supply_and_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count items bought, items sold, items sold locally and active sellers per city."""
    shop = Workspace(spark, source).shop
    order_locations = shop.lookups.with_customer(shop.orders).select(
        "order_id", *LOCATION_COLUMNS
    )
    shipments = (
        shop.distinct_items("seller_id").groupBy("order_id", "seller_id").count()
    )
    enriched_shipments = shop.lookups.with_seller(
        shop.join_items(order_locations, shipments)
    )

    item_count = F.col("count")
    zero = F.lit(0).cast("bigint")
    is_local = F.struct(*LOCATION_COLUMNS) == F.struct("seller_city", "seller_state")
    demand = [
        *LOCATION_COLUMNS,
        item_count,
        zero,
        F.when(is_local, item_count).otherwise(zero),
        F.lit(None),
    ]
    supply = ["seller_city", "seller_state", zero, item_count, zero, "seller_id"]
    count_columns = ["items_bought", "items_sold", "items_local"]
    unpivoted_df = enriched_shipments.select(F.stack(F.lit(2), *demand, *supply)).toDF(
        "city", "state", *count_columns, "seller_id"
    )
    return (
        unpivoted_df.dropna(subset=["city", "state"])
        .groupBy("city", "state")
        .agg(
            *measures.sum_columns(*count_columns),
            F.count_distinct("seller_id").alias("local_sellers"),
        )
    )

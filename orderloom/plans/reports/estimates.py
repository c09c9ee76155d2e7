"""Sketch-based estimates for tables where exact distinct counts and quantiles are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.operators.sales import sales_from_exports
from orderloom.schemas import DELIVERED, LOCATION_COLUMNS, PURCHASED_AT
from orderloom.workspace import Workspace

# 2**14 registers give a 0.8% standard error, keeping errors under 5% across millions of groups.
SKETCH_BITS = 14

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _id_sketch(column: str) -> Column:
    """Build an HLL sketch of IDs, hashing them first because the sketch ignores empty strings."""
    hashed_id = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed_id, SKETCH_BITS)


def approx_city_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the city sheet with HyperLogLog sketches to avoid shuffling raw IDs."""
    sales = sales_from_exports(
        Workspace(spark, source).shop, [*LOCATION_COLUMNS, "customer_id", "seller_id"]
    )
    return sales.groupBy(*LOCATION_COLUMNS).agg(
        F.hll_sketch_estimate(_id_sketch("customer_id")).alias("customers"),
        F.hll_sketch_estimate(_id_sketch("seller_id")).alias("sellers"),
    )


def approx_monthly_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Store daily customer sketches per state and roll them up to monthly and yearly estimates."""
    workspace = Workspace(spark, source)
    orders = sales_from_exports(
        workspace.shop, ["order_date", "customer_state", "customer_id"]
    )
    daily_sketches = (
        orders.dropna(subset=["order_date", "customer_id"])
        .groupBy("order_date", "customer_state")
        .agg(
            F.count("*").alias("orders"),
            _id_sketch("customer_id").alias("customer_sketch"),
        )
    )
    stored_sketches = workspace.tables("customer_sketches").store(
        "daily", daily_sketches
    )
    periods = [F.date_format("order_date", pattern) for pattern in ("yyyy-MM", "yyyy")]
    return customers_per_period(stored_sketches, *periods)


def customers_per_period(daily_sketches: DataFrame, *periods: Column) -> DataFrame:
    """Return order counts and estimated distinct customers per state and period.

    Each period is a string expression derived from `order_date`.
    """
    return (
        daily_sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("customer_state", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias(
                "customers"
            ),
        )
    )


def approx_delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 delivery hours per state, since averages hide the long tail."""
    shop = Workspace(spark, source).shop
    delivered = shop.lookups.with_customer(
        shop.orders.dropna(subset=[PURCHASED_AT, DELIVERED])
    )
    hours = (F.unix_micros(DELIVERED) - F.unix_micros(PURCHASED_AT)) / 3_600_000_000
    state_stats = delivered.groupBy("customer_state").agg(
        F.count("*").alias("orders"),
        F.percentile_approx(hours, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "hours"
        ),
    )
    quantiles = [F.col("hours")[i].alias(name) for i, name in enumerate(QUANTILES)]
    return state_stats.select("customer_state", "orders", *quantiles)

"""Order trend and customer retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions.scalars import purchase_date, purchase_month
from orderloom.operators.calendar import fill_days
from orderloom.operators.sales import sales_from_exports
from orderloom.schemas import PURCHASED_AT
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

# Exactly 52 weeks, so that year-over-year comparisons use the same weekday.
YEAR_AGO_DAYS = 364


def order_status_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the status distribution per purchase month to surface cancelled and stuck orders."""
    orders = Workspace(spark, source).shop.orders
    status_counts = orders.groupBy(
        purchase_month().alias("purchase_month"),
        F.lower(F.trim("order_status")).alias("status"),
    ).agg(F.count("*").alias("orders"))
    monthly_total = F.sum("orders").over(Window.partitionBy("purchase_month"))
    return status_counts.withColumn("share", F.col("orders") / monthly_total)


def daily_orders_per_state(shop: Shop) -> DataFrame:
    orders = sales_from_exports(shop, ["customer_state", "order_date"]).dropna(
        subset="order_date"
    )
    return orders.groupBy("customer_state", "order_date").agg(
        F.count("*").alias("orders")
    )


def daily_order_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily order counts per state over the full order history.

    Includes a 7-day moving average, a running total and the count from a year earlier.
    """
    shop = Workspace(spark, source).shop
    date_range = shop.orders.agg(
        F.array(F.min(purchase_date()), F.max(purchase_date()))
    ).scalar()
    daily_df = daily_orders_per_state(shop)
    filled_df = fill_days(
        daily_df,
        ["customer_state"],
        "order_date",
        first_day=date_range[0],
        last_day=date_range[1],
    )
    window = Window.partitionBy("customer_state").orderBy("order_date")
    return filled_df.withColumns(
        {
            "avg_7_days": F.avg("orders").over(window.rowsBetween(-6, 0)),
            "running_orders": F.sum("orders").over(window),
            "orders_year_ago": F.lag("orders", YEAR_AGO_DAYS).over(window),
        }
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    orders = Workspace(spark, source).shop.orders.dropna(
        subset=["customer_id", PURCHASED_AT]
    )
    # The set stays small regardless of order volume: at most one entry per calendar month.
    customers = orders.groupBy("customer_id").agg(
        F.collect_set(purchase_month()).alias("months")
    )
    customer_months = customers.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    cohorts = customer_months.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count("*").alias("active_customers"))
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_customers") / cohort_size,
        }
    )

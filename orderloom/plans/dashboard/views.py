"""Dashboard views computed directly from the exports, with the user's location filters applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.functions.scalars import daypart
from orderloom.operators.places import ALL_LOCATIONS, PRESETS, LocationFilter
from orderloom.operators.sales import sales_from_exports
from orderloom.plans.dashboard.sheets import SHEETS
from orderloom.workspace import Workspace


def _compute_sheet(
    name: str, spark: SparkSession, source: Source, places: LocationFilter
) -> DataFrame:
    sheet = SHEETS[name]
    return sheet.compute(
        sales_from_exports(Workspace(spark, source).shop, sheet.columns, places)
    )


def average_delivery_time(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Return the average number of calendar days from purchase to delivery.

    The average is taken over serving rows, so larger orders have more weight.
    """
    return _compute_sheet("average_delivery_time", spark, source, places)


def top_rated_categories(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Return the top ten categories by average review score, breaking ties by name."""
    return _compute_sheet("top_rated_categories", spark, source, places)


def bottom_rated_categories(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Return the bottom ten rated categories by average review score, breaking ties by name."""
    return _compute_sheet("bottom_rated_categories", spark, source, places)


def orders_per_day(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Count orders per purchase date. Exported orders are unique, so no deduplication is needed."""
    orders = sales_from_exports(Workspace(spark, source).shop, ["order_date"], places)
    return orders.groupBy("order_date").agg(F.count("*").alias("orders"))


def city_distribution(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Count distinct purchasing customers and their sellers by customer city, not seller city."""
    return _compute_sheet("city_distribution", spark, source, places)


def category_orders_revenue(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Return orders and revenue per category, grouping sales with no English category as null."""
    return _compute_sheet("category_orders_revenue", spark, source, places)


def best_selling_categories(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Return the top ten categories by serving row count, with revenue, breaking ties by name."""
    return _compute_sheet("best_selling_categories", spark, source, places)


def filtered_best_sellers(
    spark: SparkSession, source: Source, places: LocationFilter = PRESETS["cities"]
) -> DataFrame:
    """Return the ten best-selling categories, filtering by state and city before ranking."""
    return best_selling_categories(spark, source, places)


def review_score_distribution(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Return each review score's share of scored orders, along with the overall average score."""
    return _compute_sheet("review_score_distribution", spark, source, places)


def orders_by_daypart(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Count orders per purchase hour, adding each hour's daypart and the daypart total."""
    orders = sales_from_exports(Workspace(spark, source).shop, ["order_hour"], places)
    hourly_counts = orders.groupBy("order_hour").agg(F.count("*").alias("orders"))
    hour = F.col("order_hour")
    labelled = hourly_counts.select(
        hour.cast("string"), daypart(hour).alias("daypart"), "orders"
    )
    daypart_total = F.sum("orders").over(Window.partitionBy("daypart"))
    return labelled.withColumn("daypart_orders", daypart_total)


def orders_by_year_month(
    spark: SparkSession, source: Source, places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Return monthly orders and revenue, with yearly subtotals (null month) for drill-down."""
    columns = ["order_date", "order_id", "amount", "copies"]
    sales = sales_from_exports(Workspace(spark, source).shop, columns, places)
    period_keys = ["order_year", "order_month"]
    monthly_totals = (
        sales.dropna(subset="order_date")
        .withColumns(
            {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
        )
        .groupBy(*period_keys)
        .agg(measures.orders(), measures.revenue())
    )
    # Each order belongs to one month, so monthly totals can be summed into yearly totals.
    period_totals = monthly_totals.groupingSets(
        [period_keys, ["order_year"]], *period_keys
    ).agg(*measures.sum_columns("orders", "revenue"))
    start_date = F.make_date(
        "order_year", F.coalesce("order_month", F.lit(1)), F.lit(1)
    )
    return period_totals.select(
        *period_keys, start_date.alias("period_start"), "orders", "revenue"
    )

"""Dashboard filter values and precomputed aggregates for each filter selection."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.operators.joins import join_null_safe, lookup_join
from orderloom.operators.ranking import top_n
from orderloom.operators.sales import (
    SCORE_COLUMNS,
    sales_from_exports,
    sales_from_serving,
)
from orderloom.plans.dashboard.sheets import (
    TOP_N,
    top_rated_ordering,
    best_selling_ordering,
    bottom_rated_ordering,
)
from orderloom.schemas import CATEGORY, LOCATION_COLUMNS
from orderloom.sinks.tables import Writes
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

FILTER_FIELDS = (*LOCATION_COLUMNS, "review_score")

_CONTROL_KEYS = (
    "control",
    "field",
    "member",
    "customer_state",
    "side",
    CATEGORY,
    "selection_id",
)
_CONTROL_METRICS = (
    "rank",
    "avg_review_score",
    "state_avg_score",
    "orders",
    "customers",
    "revenue",
)


def filter_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct values for the city, state and score filters, including null."""
    return _distinct_filter_values(
        sales_from_exports(Workspace(spark, source).shop, FILTER_FIELDS)
    )


def _distinct_filter_values(sales: DataFrame) -> DataFrame:
    string_values = sales.select(
        [F.col(field).cast("string") for field in FILTER_FIELDS]
    )
    return string_values.unpivot([], list(FILTER_FIELDS), "field", "member").distinct()


def relevant_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the categories with sales in each state, for the cascading category filter."""
    columns = ["customer_state", CATEGORY]
    return _categories_per_state(
        sales_from_exports(Workspace(spark, source).shop, columns)
    )


def _categories_per_state(sales: DataFrame) -> DataFrame:
    return sales.select("customer_state", CATEGORY).dropna(subset=CATEGORY).distinct()


def best_sellers_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Precompute the best-selling categories per location, so map clicks need no extra query."""
    columns = [*LOCATION_COLUMNS, CATEGORY, "order_id", "amount", "copies"]
    sales = sales_from_exports(Workspace(spark, source).shop, columns).dropna(
        subset=CATEGORY
    )
    totals = sales.groupBy(*LOCATION_COLUMNS, CATEGORY).agg(
        measures.order_rows(), measures.revenue()
    )
    return top_n(totals, TOP_N, best_selling_ordering(), per=LOCATION_COLUMNS)


def rating_tooltips_per_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each state's tooltip data: its average score and top and bottom ten categories."""
    columns = ["customer_state", CATEGORY, *SCORE_COLUMNS]
    return _tooltips(sales_from_exports(Workspace(spark, source).shop, columns))


def _tooltips(sales: DataFrame) -> DataFrame:
    state_window = Window.partitionBy("customer_state")
    averages = {
        "avg_review_score": F.col("score_sum") / F.col("scored_rows"),
        "state_avg_score": F.sum("score_sum").over(state_window)
        / F.sum("scored_rows").over(state_window),
    }
    ranks = {
        "top": F.row_number().over(state_window.orderBy(*top_rated_ordering())),
        "bottom": F.row_number().over(state_window.orderBy(*bottom_rated_ordering())),
    }
    return (
        sales.dropna(subset="score_sum")
        .groupBy("customer_state", CATEGORY)
        .agg(*measures.score_partial_aggs())
        .withColumns(averages)
        .dropna(subset=CATEGORY)
        .withColumns(ranks)
        .unpivot(["customer_state", CATEGORY, *averages], list(ranks), "side", "rank")
        .filter(F.col("rank") <= TOP_N)
        .select("customer_state", "side", "rank", CATEGORY, *averages)
    )


def map_selection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return summary metrics for each saved map selection, including those with no matches.

    Sales are aggregated by location before the join to avoid fanning out sales rows when a
    location belongs to many selections.
    """
    shop = Workspace(spark, source).shop
    sales = sales_from_exports(
        shop, [*LOCATION_COLUMNS, "amount", "copies", *SCORE_COLUMNS]
    )
    sales_totals = sales.groupBy(*LOCATION_COLUMNS).agg(
        measures.revenue(), *measures.score_partial_aggs()
    )
    per_location = _customers_per_location(shop).unionByName(
        sales_totals, allowMissingColumns=True
    )
    return (
        join_null_safe(
            shop.map_selections.distinct(), per_location, LOCATION_COLUMNS, "left"
        )
        .groupBy("selection_id")
        .agg(
            *measures.sum_columns("orders", "customers", "revenue"),
            measures.avg_review_score(),
        )
        .fillna(0, ["orders", "customers"])
    )


def dashboard_filter_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Write summary metrics by city and state, by city, by state and overall.

    A seller can serve many locations, so distinct seller counts are recomputed at each grouping
    level. The cube runs on sales pre-aggregated to one row per location and seller.
    """
    workspace = Workspace(spark, source)
    columns = [
        *LOCATION_COLUMNS,
        "seller_id",
        "amount",
        "delivery_days",
        "copies",
        *SCORE_COLUMNS,
    ]
    seller_totals = (
        sales_from_exports(workspace.shop, columns)
        .groupBy(*LOCATION_COLUMNS, "seller_id")
        .agg(
            measures.revenue(),
            *measures.delivery_partial_aggs(),
            *measures.score_partial_aggs(),
        )
    )
    level = F.get(
        F.lit(["city_state", "city", "state", "all"]), F.grouping_id().cast("int")
    )
    metrics = (
        _customers_per_location(workspace.shop)
        .unionByName(seller_totals, allowMissingColumns=True)
        .cube(*LOCATION_COLUMNS)
        .agg(
            level.alias("level"),
            *measures.sum_columns("orders", "customers"),
            measures.sellers(),
            *measures.sum_columns("revenue"),
            measures.ratio_of_sums("days_sum", "delivered_rows").alias(
                "avg_delivery_days"
            ),
            measures.avg_review_score(),
        )
    )
    result = metrics.select("level", *metrics.drop("level").columns)
    return workspace.tables("filter_rollup").store("figures", result)


def publish_controls(workspace: Workspace, serving_df: DataFrame) -> DataFrame:
    """Write the dashboard control tables for a serving table snapshot and return their union."""
    sales = sales_from_serving(serving_df)
    controls = {
        "filter_members": _distinct_filter_values(sales),
        "relevant_categories": _categories_per_state(sales),
        "rating_tooltips_per_state": _tooltips(sales),
        "map_selection_summary": _selection_metrics(
            sales, workspace.shop.map_selections
        ),
    }
    snapshot = workspace.tables("controls").commit(Writes(replace=controls))
    control_dfs = [
        snapshot.read(name).withColumn("control", F.lit(name)) for name in controls
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), control_dfs
    )
    return combined.select(*_CONTROL_KEYS, *_CONTROL_METRICS)


def _selection_metrics(sales: DataFrame, selections: DataFrame) -> DataFrame:
    """Aggregate sales by map selection.

    In the serving table an order or customer can span several locations, so distinct counts are
    computed per selection rather than summed across locations.
    """
    location_key = F.to_json(F.array(*LOCATION_COLUMNS)).alias("place")
    selection_lookup = selections.groupBy(location_key).agg(
        F.collect_set("selection_id").alias("selections")
    )
    enriched_sales = lookup_join(
        sales.select("*", location_key), selection_lookup, "place"
    )
    metrics = (
        enriched_sales.withColumn("selection_id", F.explode("selections"))
        .groupBy("selection_id")
        .agg(
            measures.orders(),
            measures.customers(),
            measures.revenue(),
            measures.avg_review_score(),
        )
    )
    selection_ids = selections.select("selection_id").distinct()
    return selection_ids.join(metrics, "selection_id", "left").fillna(
        0, ["orders", "customers"]
    )


def _customers_per_location(shop: Shop) -> DataFrame:
    """Count orders and customers per location.

    Each exported order has one customer with one location, so the counts are additive.
    """
    orders = sales_from_exports(shop, [*LOCATION_COLUMNS, "customer_id"])
    return orders.groupBy(*LOCATION_COLUMNS).agg(
        F.count("*").alias("orders"), measures.customers()
    )

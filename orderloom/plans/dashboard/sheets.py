"""Transformations from sales rows to the eight dashboard sheets.

The same functions apply to the exports, the stored serving table and its relational copy. Ranking
is separate from aggregation because streaming jobs maintain the aggregates incrementally.
When the input covers several views, `per` lists the columns that identify each view.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.operators.places import Views
from orderloom.operators.ranking import Ordering, top_n
from orderloom.operators.sales import SCORE_COLUMNS
from orderloom.schemas import CATEGORY, LOCATION_COLUMNS
from orderloom.sinks.tables import Snapshot

TOP_N = 10


def best_selling_ordering() -> Ordering:
    return [F.desc("order_rows"), CATEGORY]


def top_rated_ordering() -> Ordering:
    return [F.desc_nulls_last("avg_review_score"), CATEGORY]


def bottom_rated_ordering() -> Ordering:
    return [F.asc_nulls_last("avg_review_score"), CATEGORY]


def rank_best_selling(totals: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    categories = totals.dropna(subset=CATEGORY).select(
        *per, CATEGORY, "order_rows", "revenue"
    )
    return top_n(categories, TOP_N, best_selling_ordering(), per)


def rank_top_rated(ratings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    categories = ratings.dropna(subset=CATEGORY).select(
        *per, CATEGORY, "avg_review_score"
    )
    return top_n(categories, TOP_N, top_rated_ordering(), per)


def rank_bottom_rated(ratings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Rank the lowest-rated categories, excluding unrated ones since null is not a low score."""
    rated = ratings.dropna(subset=[CATEGORY, "avg_review_score"])
    return top_n(
        rated.select(*per, CATEGORY, "avg_review_score"),
        TOP_N,
        bottom_rated_ordering(),
        per,
    )


def score_shares(per_score: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add each score's `share` of orders, relative to the total row (null `review_score`).

    An order with two scores counts under both but once in the total, so shares may sum to over 1.
    """
    return per_score.withColumn(
        "share", F.col("orders") / _total_row_value("orders", per)
    )


def score_sheet(per_score: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    overall_avg = _total_row_value("avg_review_score", per).alias("avg_review_score")
    shares = score_shares(per_score, per).select(
        *per, "review_score", "orders", "share", overall_avg
    )
    return shares.dropna(subset="review_score")


def _total_row_value(column: str, per: Sequence[str]) -> Column:
    return F.max(F.when(F.isnull("review_score"), F.col(column))).over(
        Window.partitionBy(*per)
    )


def average_delivery_time(sales: DataFrame) -> DataFrame:
    return sales.agg(measures.avg_delivery_days())


def top_rated_categories(sales: DataFrame) -> DataFrame:
    return rank_top_rated(sales.groupBy(CATEGORY).agg(measures.avg_review_score()))


def bottom_rated_categories(sales: DataFrame) -> DataFrame:
    return rank_bottom_rated(sales.groupBy(CATEGORY).agg(measures.avg_review_score()))


def orders_per_day(sales: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return sales.groupBy(*per, "order_date").agg(measures.orders())


def city_distribution(sales: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return sales.groupBy(*per, *LOCATION_COLUMNS).agg(
        measures.customers(), measures.sellers()
    )


def category_orders_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy(CATEGORY).agg(measures.orders(), measures.revenue())


def best_selling_categories(sales: DataFrame) -> DataFrame:
    return rank_best_selling(
        sales.groupBy(CATEGORY).agg(measures.order_rows(), measures.revenue())
    )


def review_score_distribution(sales: DataFrame) -> DataFrame:
    return score_sheet(totals_per_score(sales))


def totals_per_score(sales: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    keys = [*per, "review_score"]
    grouped = sales.dropna(subset="review_score").groupingSets([keys, list(per)], *keys)
    return grouped.agg(measures.orders(), measures.avg_review_score())


def table_name(name: str, views: Views) -> str:
    return f"view_{name}" if views.labels else name


def table_names(views: Views) -> list[str]:
    return [table_name(sheet, views) for sheet in SHEETS]


def build_from_totals(
    views: Views,
    per_day: DataFrame,
    per_location: DataFrame,
    per_category: DataFrame,
    per_score: DataFrame,
) -> dict[str, DataFrame]:
    """Build all eight sheet tables from the four underlying aggregates.

    An empty view still gets a delivery time row, with a null average.
    """
    per = list(views.labels)
    delivery_totals = per_category
    if per:
        delivery_totals = delivery_totals.unionByName(
            views.listed(delivery_totals.sparkSession), allowMissingColumns=True
        )
    avg_delivery_days = measures.ratio_of_sums("days_sum", "delivered_rows").alias(
        "avg_delivery_days"
    )
    results = {
        "average_delivery_time": delivery_totals.groupBy(*per).agg(avg_delivery_days),
        "top_rated_categories": rank_top_rated(per_category, per),
        "bottom_rated_categories": rank_bottom_rated(per_category, per),
        "orders_per_day": per_day.select(*per, "order_date", "orders"),
        "city_distribution": per_location.select(
            *per, *LOCATION_COLUMNS, "customers", "sellers"
        ),
        "category_orders_revenue": per_category.select(
            *per, CATEGORY, "orders", "revenue"
        ),
        "best_selling_categories": rank_best_selling(per_category, per),
        "review_score_distribution": score_sheet(per_score, per),
    }
    return {table_name(sheet, views): df for sheet, df in results.items()}


class Sheet(NamedTuple):
    compute: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    measured: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The sales columns required to compute this sheet."""
        return self.keys + self.measured


SHEETS = {
    "average_delivery_time": Sheet(
        average_delivery_time, (), ("delivery_days", "copies")
    ),
    "top_rated_categories": Sheet(top_rated_categories, (CATEGORY,), SCORE_COLUMNS),
    "bottom_rated_categories": Sheet(
        bottom_rated_categories, (CATEGORY,), SCORE_COLUMNS
    ),
    "orders_per_day": Sheet(orders_per_day, ("order_date",), ("order_id",)),
    "city_distribution": Sheet(
        city_distribution, LOCATION_COLUMNS, ("customer_id", "seller_id")
    ),
    "category_orders_revenue": Sheet(
        category_orders_revenue, (CATEGORY,), ("order_id", "amount", "copies")
    ),
    "best_selling_categories": Sheet(
        best_selling_categories, (CATEGORY,), ("order_id", "amount", "copies")
    ),
    "review_score_distribution": Sheet(
        review_score_distribution, ("review_score",), ("order_id", *SCORE_COLUMNS)
    ),
}


def read_sheet_metrics(snapshot: Snapshot, views: Views) -> DataFrame:
    """Read the stored sheets as one long-format table for BI tools, with a row per metric value."""
    results = zip(SHEETS, map(snapshot.read, table_names(views)))
    return reduce(
        DataFrame.union,
        [_unpivot_sheet(*result, list(views.labels)) for result in results],
    )


def _unpivot_sheet(name: str, sheet_df: DataFrame, per: Sequence[str]) -> DataFrame:
    keys = SHEETS[name].keys
    member, member_state, *_ = [*map(F.col, keys), F.lit(None), F.lit(None)]
    metric_columns = [
        column for column in sheet_df.columns if column not in (*per, *keys)
    ]
    wide_df = sheet_df.select(
        *per,
        F.lit(name).alias("sheet"),
        member.cast("string").alias("member"),
        member_state.cast("string").alias("member_state"),
        *(F.col(metric).cast("double") for metric in metric_columns),
    )
    return wide_df.unpivot(
        [*per, "sheet", "member", "member_state"], metric_columns, "measure", "value"
    )

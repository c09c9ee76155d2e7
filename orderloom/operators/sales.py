"""Build sales rows, the dashboard's representation of the serving table.

A sales row contains serving table columns plus `amount`, `delivery_days` and `copies`, the number
of serving rows it represents. `scored_rows` counts those with a review score, and `score_sum` is
the sum of their scores. Aggregating reviews per order avoids an item-by-review join fan-out, so
the cost stays linear in order size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.scalars import amount, delivery_days, purchase_date
from orderloom.operators.places import ALL_LOCATIONS, LocationFilter
from orderloom.schemas import CATEGORY, LOCATION_COLUMNS, PURCHASED_AT
from orderloom.sources.shop import Shop

# Columns required to compute the average review score.
SCORE_COLUMNS = ("score_sum", "scored_rows")

_WEIGHT_COLUMNS = {"copies", *SCORE_COLUMNS}
_ITEM_COLUMNS = {"seller_id", "amount", CATEGORY}


def sales_from_serving(serving_df: DataFrame) -> DataFrame:
    """Build sales rows from a stored serving table or one of its micro-batches."""
    return serving_df.withColumns(
        {
            "amount": F.col("total_price").cast("double"),
            "delivery_days": delivery_days("order_date"),
            "copies": F.lit(1).cast("bigint"),
            "score_sum": F.col("review_score").cast("bigint"),
            "scored_rows": F.col("review_score").isNotNull().cast("bigint"),
        }
    )


def sales_from_exports(
    shop: Shop, columns: Sequence[str], places: LocationFilter = ALL_LOCATIONS
) -> DataFrame:
    """Build sales rows from the exports, joining only the tables required for `columns`.

    Without `copies` or `SCORE_COLUMNS`, the result is only valid for distinct counts.
    """
    requested_columns = set(columns)
    sales = shop.orders.withColumns(
        {
            "order_date": purchase_date(),
            "order_hour": F.hour(PURCHASED_AT),
            "delivery_days": delivery_days(),
        }
    )
    if places.is_set or requested_columns.intersection(LOCATION_COLUMNS):
        sales = places.keep(shop.lookups.with_customer(sales))
    if "review_score" in requested_columns:
        sales = shop.lookups.with_review_totals(sales, "review_score")
    elif requested_columns & _WEIGHT_COLUMNS:
        sales = shop.lookups.with_review_totals(sales)
    if requested_columns & (_ITEM_COLUMNS | _WEIGHT_COLUMNS):
        items = shop.items.withColumn("amount", amount())
        if CATEGORY in requested_columns:
            items = shop.lookups.with_category(items)
        items = items.select("order_id", *sorted(requested_columns & _ITEM_COLUMNS))
        sales = shop.join_items(sales, items, "left")
    return sales.select(*columns)

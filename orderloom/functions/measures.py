"""Dashboard measures, defined as aggregates over sales rows (see `operators.sales`).

Each sales row represents `copies` serving table rows, so sums and means are weighted. As in that
table, an item whose order has two reviews is counted twice; only distinct counts are unaffected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_sum(column: str) -> Column:
    return F.sum(F.col(column) * F.col("copies"))


def weighted_count(column: str) -> Column:
    return F.sum(F.when(F.col(column).isNotNull(), F.col("copies")).otherwise(0))


def weighted_mean(column: str) -> Column:
    return F.try_divide(weighted_sum(column), weighted_count(column))


def orders() -> Column:
    return F.count_distinct("order_id").alias("orders")


def customers() -> Column:
    return F.count_distinct("customer_id").alias("customers")


def sellers() -> Column:
    return F.count_distinct("seller_id").alias("sellers")


def order_rows() -> Column:
    return weighted_count("order_id").alias("order_rows")


def revenue() -> Column:
    return weighted_sum("amount").alias("revenue")


def avg_review_score() -> Column:
    return ratio_of_sums("score_sum", "scored_rows").alias("avg_review_score")


def avg_delivery_days() -> Column:
    return weighted_mean("delivery_days").alias("avg_delivery_days")


def score_partial_aggs() -> list[Column]:
    """Return the sum and count for the mean score. Unlike the mean, they can be re-aggregated."""
    return sum_columns("score_sum", "scored_rows")


def delivery_partial_aggs() -> list[Column]:
    """Return the sum and count for the mean delivery time."""
    return [
        weighted_sum("delivery_days").alias("days_sum"),
        weighted_count("delivery_days").alias("delivered_rows"),
    ]


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Compute a mean from partial sums and counts; null if there were no values."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]

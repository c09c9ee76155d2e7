"""Shared helpers for building order features and saving fitted models and evaluation metrics."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.files import ManagedFolder
from orderloom.functions.scalars import finite_or_null
from orderloom.operators.joins import lookup_join
from orderloom.schemas import ESTIMATED_DELIVERY, PURCHASED_AT
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

log = logging.getLogger(__name__)

# Models are trained on orders before this date and evaluated on the rest.
HOLDOUT_FROM = date(2024, 7, 1)

HASHED_FEATURES = 512

# Order features available at purchase time.
PURCHASE_FEATURES = (
    "log_promised_days",
    "has_promise",
    "log_items",
    "log_price",
    "log_freight",
    "log_weight",
    "is_local",
    "route",
)


def order_features(shop: Shop) -> DataFrame:
    """Return orders that have a purchase date, with `PURCHASE_FEATURES` (never null or infinite)."""
    items_with_weight = lookup_join(
        shop.items, shop.product_weights, "product_id", shop.item_keys
    )
    items = shop.lookups.with_seller(items_with_weight)
    item_stats = (
        shop.by_order(items.drop("product_id", "seller_id", "seller_city"))
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("items"),
            F.avg(finite_or_null(F.col("price"))).alias("price"),
            F.max(finite_or_null(F.col("freight_value"))).alias("freight"),
            F.max("product_weight_g").alias("weight"),
            F.min("seller_state").alias("origin"),
            F.max("seller_state").alias("other_origin"),
        )
    )
    orders = shop.lookups.with_customer(shop.orders.dropna(subset=PURCHASED_AT))
    promised_days = F.datediff(ESTIMATED_DELIVERY, PURCHASED_AT)
    destination = F.col("customer_state")
    features = {
        "log_promised_days": safe_log1p(promised_days),
        "has_promise": indicator(promised_days.isNotNull()),
        "log_items": safe_log1p(F.col("items")),
        "log_price": safe_log1p(F.col("price")),
        "log_freight": safe_log1p(F.col("freight")),
        "log_weight": safe_log1p(F.col("weight")),
        "is_local": indicator(
            (F.col("origin") == destination) & (F.col("other_origin") == destination)
        ),
        "route": F.concat_ws(">", "origin", destination),
    }
    orders_with_features = orders.join(item_stats, "order_id", "left").withColumns(
        features
    )
    return orders_with_features.select(*shop.orders.columns, *PURCHASE_FEATURES)


def safe_log1p(value: Column) -> Column:
    """Return ln(1 + value), treating null or negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def fit_and_save(
    workspace: Workspace,
    name: str,
    training_data: DataFrame,
    feature_columns: Sequence[str],
    estimator: Estimator,
) -> tuple[PipelineModel, str]:
    """Fit the estimator on hashed features and save the pipeline under the warehouse's `models`.

    Feature hashing needs no pass over the data and handles routes not seen during training.
    """
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = Pipeline(stages=[hasher, estimator]).fit(training_data)
    path = ManagedFolder(workspace.spark, f"{workspace.warehouse}/models/{name}").path
    model.save(path)
    return model, path


def save_evaluation(workspace: Workspace, name: str, metrics: DataFrame) -> None:
    """Save a single row of metrics to the table `<name>/evaluation` and log it."""
    stored = workspace.tables(name).store("evaluation", metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, stored.first().asDict())

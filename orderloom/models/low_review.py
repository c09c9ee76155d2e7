"""Predict which orders are likely to get a low review, so that support can reach out first."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions.scalars import LOW_SCORE, delay_days
from orderloom.models.common import (
    HOLDOUT_FROM,
    fit_and_save,
    indicator,
    safe_log1p,
    save_evaluation,
)
from orderloom.operators.joins import salted_join
from orderloom.operators.lineage import materialize
from orderloom.schemas import DELIVERED, PURCHASED_AT
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

# Smooths each seller's low-review rate as if they had this many extra orders at the base rate.
SELLER_PRIOR = 30


def predict_low_review(
    spark: SparkSession, source: Source, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict the low-review probability of each order placed on or after `holdout_from`.

    Fits a logistic regression on the reviewed orders placed before that date. Features cover the
    delivery outcome and seller history, never the order's own reviews. `is_low` is true if the
    order's lowest score is 2 or less, and null without a review. Saves the ROC AUC.
    """
    workspace = Workspace(spark, source)
    shop = workspace.shop
    is_low = F.min("review_score") <= LOW_SCORE
    labels = shop.scores.groupBy("order_id").agg(is_low.alias("is_low"))
    features = _delivery_features()
    orders = materialize(
        shop.orders.dropna(subset=PURCHASED_AT)
        .join(labels, "order_id", "left")
        .withColumns({**features, "is_past": F.col(PURCHASED_AT) < holdout_from})
        .withColumn("label", F.when(F.col("is_past"), F.col("is_low").cast("double")))
        .select("order_id", "is_low", "is_past", "label", *features)
    )
    base_rate = orders.agg(F.avg("label")).first()[0]

    if base_rate in (None, 0.0, 1.0):
        # The training set is empty or has a single class, so predict a constant.
        scored_df = orders.withColumn("low_probability", F.lit(base_rate or 0.0))
        path = None
    else:
        risk_df = _seller_risk(shop, orders, base_rate)
        orders = materialize(
            orders.join(risk_df, "order_id", "left").fillna(0.0, "seller_risk")
        )
        estimator = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-4)
        train_df = orders.dropna(subset="label")
        feature_cols = [*features, "seller_risk"]
        model, path = fit_and_save(
            workspace, "low_review", train_df, feature_cols, estimator
        )
        probability = F.round(vector_to_array("probability")[1], 4)
        scored_df = model.transform(orders).withColumn("low_probability", probability)

    holdout_df = scored_df.filter(~F.col("is_past")).select(
        "order_id", "is_low", "low_probability"
    )
    predictions = workspace.tables("low_review").store("predictions", holdout_df)
    metrics = area_under_roc(predictions).withColumn(
        "model_path", F.lit(path).cast("string")
    )
    save_evaluation(workspace, "low_review", metrics)
    return predictions


def _delivery_features() -> dict[str, Column]:
    return {
        "status": F.coalesce(F.lower(F.trim("order_status")), F.lit("")),
        "undelivered": indicator(F.col(DELIVERED).isNull()),
        "late": indicator(delay_days() > 0),
        "log_days_late": safe_log1p(delay_days()),
    }


def _seller_risk(shop: Shop, orders: DataFrame, base_rate: float) -> DataFrame:
    """Return the highest smoothed low-review rate among each order's sellers, minus `base_rate`.

    Uses leave-one-out target encoding so that an order's own label does not leak into its feature.
    """
    order_sellers = shop.by_order(
        shop.items.select("order_id", "seller_id").dropna()
    ).distinct()
    residual = F.col("label") - base_rate
    order_sellers = materialize(
        shop.join_items(orders.select("order_id", residual.alias("own")), order_sellers)
    )
    seller_stats = order_sellers.groupBy("seller_id").agg(
        F.sum("own").alias("all"), F.count("own").alias("seen")
    )
    loo_sum = F.col("all") - F.coalesce("own", F.lit(0.0))
    smoothed_count = F.col("seen") - indicator(F.col("own").isNotNull()) + SELLER_PRIOR
    joined_df = salted_join(seller_stats, order_sellers, "seller_id")
    return joined_df.groupBy("order_id").agg(
        F.max(loo_sum / smoothed_count).alias("seller_risk")
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute exact ROC AUC from a histogram of the probabilities, which have four decimals."""
    histogram = predictions.groupBy("low_probability").agg(
        F.count_if("is_low").cast("double").alias("low"),
        F.count_if(~F.col("is_low")).cast("double").alias("fine"),
    )
    negatives_below = (
        F.sum("fine").over(Window.orderBy("low_probability")) - F.col("fine") / 2
    )
    return histogram.withColumn("won", F.col("low") * negatives_below).agg(
        F.sum(F.col("low") + F.col("fine")).cast("bigint").alias("orders"),
        F.try_divide(F.sum("won"), F.sum("low") * F.sum("fine")).alias(
            "area_under_roc"
        ),
    )

"""Predict an order's delivery time at the moment of purchase."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions.scalars import delivery_days
from orderloom.models.common import (
    HOLDOUT_FROM,
    PURCHASE_FEATURES,
    fit_and_save,
    safe_log1p,
    order_features,
    save_evaluation,
)
from orderloom.operators.lineage import materialize
from orderloom.schemas import DELIVERED, PURCHASED_AT
from orderloom.workspace import Workspace

# Regularizes each route's effect as if it had this many extra orders with an average delivery time.
ROUTE_PRIOR = 5.0


def predict_delivery_days(
    spark: SparkSession, source: Source, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return predicted and actual delivery days for orders placed on or after `holdout_from`.

    Fits a ridge regression in a single pass on the orders delivered before that date. The target
    is log-transformed so that the model fits typical deliveries rather than the long tail.
    Saves the mean absolute error of the model and of a baseline that always predicts the median.
    """
    workspace = Workspace(spark, source)
    orders = materialize(
        order_features(workspace.shop).withColumn("actual_days", delivery_days())
    )
    train_df = orders.filter(
        (F.col(PURCHASED_AT) < holdout_from) & (F.col(DELIVERED) < holdout_from)
    )
    holdout_df = orders.filter(F.col(PURCHASED_AT) >= holdout_from)

    train_count, median_days = train_df.agg(
        F.count("*"), F.median("actual_days")
    ).first()
    if train_count > 1:
        estimator = LinearRegression(
            solver="normal", standardization=False, regParam=ROUTE_PRIOR / train_count
        )
        labelled_df = train_df.withColumn("label", safe_log1p(F.col("actual_days")))
        model, path = fit_and_save(
            workspace, "delivery_days", labelled_df, PURCHASE_FEATURES, estimator
        )
        holdout_df = model.transform(holdout_df)
    else:
        # Not enough training data, so fall back to the promised delivery time.
        holdout_df = holdout_df.withColumn("prediction", F.col("log_promised_days"))
        path = None

    days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    scored_df = holdout_df.select(
        "order_id", "actual_days", F.round(days, 3).alias("predicted_days")
    )
    predictions = workspace.tables("delivery_days").store("predictions", scored_df)
    actual = F.col("actual_days")
    metrics = predictions.agg(
        F.count(actual).alias("orders"),
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.lit(median_days).cast("double"))).alias(
            "baseline_error"
        ),
        F.lit(path).cast("string").alias("model_path"),
    )
    save_evaluation(workspace, "delivery_days", metrics)
    return predictions

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions.scalars import amount, finite_or_null
from orderloom.models.common import safe_log1p
from orderloom.operators.lineage import materialize
from orderloom.schemas import PURCHASED_AT
from orderloom.sinks.tables import Writes
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

AS_OF = date(2025, 1, 1)
SEGMENTS = 5


def segment_customers(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five k-means segments, writing centroids and sizes to `centres`.

    Order counts and spend are long-tailed, so they are log-transformed. All three features are
    standardized so that none of them dominates the distance.
    """
    workspace = Workspace(spark, source)
    customers = materialize(_customer_history(workspace.shop, as_of))
    features = {
        "recency": F.col("recency_days"),
        "frequency": safe_log1p(F.col("orders")),
        "monetary": safe_log1p(finite_or_null(F.col("spend"))),
    }
    scaled_df = _standardize(customers, features).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    if customers.isEmpty():
        segmented_df = scaled_df.withColumn("segment", F.lit(0))
    else:
        estimator = KMeans(
            k=SEGMENTS, predictionCol="segment", seed=1, maxIter=30, tol=0.02
        )
        segmented_df = estimator.fit(scaled_df).transform(scaled_df)

    centroids = segmented_df.groupBy("segment").agg(
        F.count("*").alias("customers"),
        *(
            F.avg(name).alias(name)
            for name in (*features, "recency_days", "orders", "spend")
        ),
    )
    outputs = {
        "centres": centroids,
        "customers": segmented_df.select(*customers.columns, "segment"),
    }
    return (
        workspace.tables("customer_segments")
        .commit(Writes(replace=outputs))
        .read("customers")
    )


def _customer_history(shop: Shop, as_of: date) -> DataFrame:
    items = shop.distinct_items("price", "freight_value")
    order_totals = items.groupBy("order_id").agg(F.sum(amount()).alias("value"))
    return (
        shop.orders.dropna(subset=["customer_id", PURCHASED_AT])
        .join(order_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(PURCHASED_AT)).alias("recency_days"),
            F.count("*").alias("orders"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("spend"),
        )
    )


def _standardize(rows: DataFrame, features: dict[str, Column]) -> DataFrame:
    stats = rows.agg(
        *(F.array(F.avg(c), F.stddev_pop(c)) for c in features.values())
    ).first()
    scaled_features = {
        name: (feature - mean) / stddev if stddev else F.lit(0.0)
        for (name, feature), (mean, stddev) in zip(features.items(), stats)
    }
    return rows.withColumns(scaled_features)

"""Test that the models beat their baselines on holdout orders without label leakage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from orderloom import sql
from orderloom.models.delivery_days import predict_delivery_days
from orderloom.models.forecast import forecast_daily_orders
from orderloom.models.low_review import predict_low_review
from orderloom.models.segments import segment_customers
from orderloom.workspace import Workspace
from tests.compare import assert_rows, sorted_rows, sql_rows
from tests.shops import parse_utc, make_skewed_tables, write_shop

HOLDOUT_START = parse_utc("2024-07-01")


def run_query(query: str, shop: str) -> list[tuple]:
    return sql_rows(sql.with_shared_relations(query), shop)


def read_evaluation(spark, config, model_name: str):
    return Workspace(spark, config).tables(model_name).read("evaluation").first()


def is_later(order: tuple, start=HOLDOUT_START) -> bool:
    return order[3] is not None and order[3] >= start


def test_delivery_model_beats_median_baseline(spark, sample_shop, deploy):
    config = deploy(sample_shop)
    predictions_df = predict_delivery_days(spark, config)
    labels_sql = "SELECT order_id, delivery_days FROM dated_orders WHERE order_date >= '2024-07-01'"
    assert_rows(
        predictions_df.drop("predicted_days"), run_query(labels_sql, sample_shop)
    )
    train_clause = (
        "FROM dated_orders WHERE greatest(order_date, delivered_date) < '2024-07-01'"
    )
    ((median,),) = run_query(
        f"SELECT median(delivery_days) {train_clause}", sample_shop
    )

    labelled_pdf = predictions_df.toPandas().dropna(subset="actual_days")
    mae = (labelled_pdf.actual_days - labelled_pdf.predicted_days).abs().mean()
    baseline_mae = (labelled_pdf.actual_days - median).abs().mean()
    assert mae <= 0.85 * baseline_mae
    report = read_evaluation(spark, config, "delivery_days")
    assert (report.mean_absolute_error, report.baseline_error) == pytest.approx(
        (mae, baseline_mae)
    )
    assert PipelineModel.load(report.model_path).stages


def test_delivery_model_ignores_holdout_outcomes(spark, awkward_shop, tmp_path):
    tables = make_skewed_tables()
    tables["shop_orders"] = [
        (
            (*order[:2], "lost", order[3], parse_utc("2020-01-01"), order[5])
            if is_later(order)
            else order
        )
        for order in tables["shop_orders"]
    ]
    expected = sorted_rows(
        predict_delivery_days(spark, awkward_shop).drop("actual_days")
    )
    assert all(math.isfinite(days) for _, days in expected)
    predictions_df = predict_delivery_days(
        spark, write_shop(tmp_path, files=2, **tables)
    )
    assert_rows(predictions_df.drop("actual_days"), expected)


def test_review_model_meets_auc_threshold(spark, sample_shop, deploy):
    config = deploy(sample_shop)
    predictions_df = predict_low_review(spark, config)
    labels_sql = """
        SELECT order_id, min(review_score) <= 2
        FROM dated_orders LEFT JOIN scored_reviews USING (order_id)
        WHERE order_date >= '2024-07-01' GROUP BY order_id
    """
    assert_rows(
        predictions_df.drop("low_probability"), run_query(labels_sql, sample_shop)
    )
    rows = sorted_rows(predictions_df)
    pos, neg = (
        np.array([p for _, label, p in rows if label is target])
        for target in (True, False)
    )
    auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
    assert auc >= 0.68
    report = read_evaluation(spark, config, "low_review")
    assert report.area_under_roc == pytest.approx(auc)
    assert PipelineModel.load(report.model_path).stages


def test_review_model_ignores_holdout_reviews(
    spark, awkward_shop, tmp_path, nothing_is_small
):
    tables = make_skewed_tables()
    holdout_orders = filter(is_later, tables["shop_orders"])
    tables["order_reviews"] += [("x", order[0], "1") for order in holdout_orders]
    expected = sorted_rows(predict_low_review(spark, awkward_shop).drop("is_low"))
    assert all(0 <= probability <= 1 for _, probability in expected)
    predictions_df = predict_low_review(spark, write_shop(tmp_path, files=2, **tables))
    assert_rows(predictions_df.drop("is_low"), expected)


def test_forecast_beats_daily_mean_baseline(spark, large_shop, deploy):
    config = deploy(large_shop)
    rows = sorted_rows(forecast_daily_orders(spark, config))
    daily_means_sql = """
        SELECT customer_state,
            count(*) / (SELECT DATE '2024-12-04' - min(order_date) FROM dated_orders)
        FROM dated_orders WHERE order_date < '2024-12-04' GROUP BY customer_state
    """
    means = dict(run_query(daily_means_sql, large_shop))
    counts = Counter(
        run_query("SELECT customer_state, order_date FROM dated_orders", large_shop)
    )
    assert len({row[:2] for row in rows}) == len(rows) == 28 * len(means)
    assert all(actual == counts[state, day] for state, day, actual, _ in rows)

    sse = sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
    baseline_sse = sum((actual - means[state]) ** 2 for state, _, actual, _ in rows)
    assert sse <= 0.7 * baseline_sse
    assert tuple(read_evaluation(spark, config, "order_forecast")) == pytest.approx(
        (sse, baseline_sse)
    )


def test_forecast_ignores_orders_in_forecast_horizon(spark, awkward_shop, tmp_path):
    tables = make_skewed_tables()
    tables["shop_orders"] += [
        (f"rush{n}", "c1", "ok", parse_utc("2024-12-04")) for n in range(50)
    ]
    expected = sorted_rows(
        forecast_daily_orders(spark, awkward_shop).drop("actual_orders")
    )
    assert all(0 <= forecast < math.inf for *_, forecast in expected)
    forecast_df = forecast_daily_orders(spark, write_shop(tmp_path, **tables))
    assert_rows(forecast_df.drop("actual_orders"), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, deploy, scale):
    config = deploy(str(data_root / scale))
    rfm_pdf = segment_customers(spark, config).toPandas()
    points = np.c_[
        rfm_pdf.recency_days, np.log1p(rfm_pdf.orders), np.log1p(rfm_pdf.spend.clip(0))
    ]
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[rfm_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == rfm_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[rfm_pdf.index, rfm_pdf.segment].sum()
        <= 0.4 * (points**2).sum()
    )

    stored = (
        Workspace(spark, config)
        .tables("customer_segments")
        .read("centres")
        .orderBy("segment")
    )
    stored = stored.toPandas()
    assert stored.customers.tolist() == np.bincount(rfm_pdf.segment).tolist()
    assert stored[["recency", "frequency", "monetary"]].to_numpy() == pytest.approx(
        centroids
    )


def test_segment_rfm_metrics(spark, awkward_shop):
    rfm_sql = """
        SELECT customer_id, DATE '2025-01-01' - max(order_date), count(DISTINCT order_id),
            coalesce(sum(amount), 0)
        FROM dated_orders LEFT JOIN (SELECT DISTINCT * FROM priced_items) USING (order_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
    """
    customers_df = segment_customers(spark, awkward_shop).drop("segment")
    assert_rows(customers_df, run_query(rfm_sql, awkward_shop))


def split_purchases(shop: str) -> tuple[dict, dict]:
    """Return the products each customer bought before and during the holdout period."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = """
        SELECT customer_id, product_id, order_date < '2024-07-01' AS is_past
        FROM dated_orders JOIN order_items USING (order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND is_past IS NOT NULL
    """
    for customer, product, is_past in run_query(purchases_sql, shop):
        (history if is_past else holdout)[customer].add(product)
    return history, holdout


def validated_recommendations(recommendations_df, history: dict) -> dict:
    catalogue = set().union(*history.values())
    ranks = defaultdict(dict)
    for customer, rank, product in sorted_rows(recommendations_df):
        ranks[customer][product] = rank
    assert ranks.keys() <= history.keys()
    for customer, purchased in history.items():
        expected_count = min(10, len(catalogue) - len(purchased))
        assert sorted(ranks[customer].values()) == list(range(1, expected_count + 1))
        assert all(
            product in catalogue and product not in purchased
            for product in ranks[customer]
        )
    return ranks

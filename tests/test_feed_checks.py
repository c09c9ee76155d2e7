"""Tests for late, resent, mispriced and overdue orders, using hand-computed expected results."""

from datetime import date

from orderloom.plans.etl.message_log import feed_lateness_profile, resend_impact
from orderloom.plans.etl.quality import price_outliers
from orderloom.streaming.orders import stream_overdue_orders
from tests.compare import assert_rows
from tests.shops import add_rows, make_message


def test_lateness_is_measured_from_max_prior_purchase_timestamp(spark, deploy):
    times = ["10 00:00:00", "09 00:00:00", "08 23:59:59", "11 00:00:00"]
    events = [
        make_message(n, order_purchase_timestamp=f"2024-01-{t}")
        for n, t in enumerate(times)
    ]
    profile_df = feed_lateness_profile(
        spark, deploy(order_events=[*events, make_message(9)])
    )
    assert_rows(profile_df, [(0, 2, 0.5), (1, 1, 0.25), (2, 1, 0.0)])


def test_only_exact_duplicates_count_as_resends(spark, deploy):
    line = {"order_id": "a", "product_id": "lamp", "price": 9, "freight_value": 1}
    config = deploy(
        order_events=[
            make_message(1, **line),
            make_message(2, **line),
            make_message(3, **line | {"price": 19}),
        ],
        shop_products=[("lamp", "luz")],
        category_translation=[(1, "luz", "lamps")],
    )
    assert_rows(resend_impact(spark, config), [("lamps", 2, 3, 30.0, 40.0, 4 / 3)])


def test_price_outlier_detection_requires_at_least_two_other_lines(spark, deploy):
    prices = {"lamp": [4.0, 16.0, 800.0, 0.0, None], "rug": [1.0, 900.0]}
    items = [(p, n, p, "s", price) for p in prices for n, price in enumerate(prices[p])]
    outliers_df = price_outliers(spark, deploy(order_items=items * 2))
    assert_rows(outliers_df, [("lamp", 2, "lamp", "s", 800.0, 8.0)])


def test_order_is_overdue_from_day_after_estimated_delivery_until_delivered(
    spark, deploy
):
    def make_update(offset: int, day: int, order_id: str, status: str) -> tuple:
        delivery_estimate = {"order_estimated_delivery_date": "2025-06-02 00:00:00"}
        return make_message(
            offset,
            f"2025-06-0{day}",
            order_id=order_id,
            order_status=status,
            **delivery_estimate,
        )

    config = deploy(
        order_events=[
            make_update(1, 2, "a", "shipped"),
            make_update(2, 2, "b", "shipped"),
        ]
    )
    assert_rows(stream_overdue_orders(spark, config), [])
    add_rows(
        config.inputs.folder, "order_events", [make_update(3, 5, "b", "DELIVERED")]
    )
    assert_rows(
        stream_overdue_orders(spark, config),
        [("a", None, "shipped", date(2025, 6, 2), 3)],
    )

"""Tests that sketch-based estimates are within their error bounds of the exact results."""

import math

import pytest

from orderloom import sql
from orderloom.plans.reports import estimates
from tests.compare import sorted_rows, sql_rows


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 3) and (estimate == 0) == (
        exact == 0
    )


def index_by_key(rows: list[tuple], num_key_columns: int) -> dict:
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_city_distribution(spark, shop):
    exact = index_by_key(sql_rows(sql.build_statement("city_distribution"), shop), 2)
    estimated = index_by_key(
        sorted_rows(estimates.approx_city_distribution(spark, shop)), 2
    )
    assert estimated.keys() == exact.keys()
    assert all(
        all(map(is_near, estimated[location], exact[location])) for location in exact
    )


def test_customers_per_period(spark, shop):
    query = """
        SELECT customer_state, period, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y')]) AS period
            FROM dated_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        )
        GROUP BY ALL
    """
    exact = index_by_key(sql_rows(sql.with_shared_relations(query), shop), 2)
    estimated = index_by_key(
        sorted_rows(estimates.approx_monthly_customers(spark, shop)), 2
    )
    assert estimated.keys() == exact.keys()
    for period, (order_count, customer_count) in exact.items():
        assert estimated[period][0] == order_count
        assert is_near(estimated[period][1], customer_count)


def test_delivery_percentiles(spark, shop):
    query = """
        SELECT customer_state, list(hours ORDER BY hours)
        FROM (
            SELECT customer_state,
                epoch(order_delivered_customer_date - order_purchase_timestamp) / 3600 AS hours
            FROM dated_orders
        )
        WHERE hours IS NOT NULL GROUP BY ALL
    """
    durations = dict(sql_rows(sql.with_shared_relations(query), shop))
    estimated = sorted_rows(estimates.approx_delivery_percentiles(spark, shop))
    assert {state for state, *_ in estimated} == durations.keys()
    for state, order_count, *quantiles in estimated:
        hours = durations[state]
        assert order_count == len(hours)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * order_count), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * order_count) + 1, order_count
            )
            assert hours[min_rank - 1] - 1e-9 <= estimate <= hours[max_rank - 1] + 1e-9

"""Tests for dashboard filtering and query plans."""

import pytest

from orderloom import sql
from orderloom.jobs import JOBS
from orderloom.operators.places import LocationFilter
from orderloom.plans.dashboard import views
from orderloom.plans.dashboard.sheets import SHEETS
from tests.compare import assert_rows
from tests.shops import make_skewed_tables, write_shop

LOCATION_FILTER = LocationFilter(
    cities=["ombrelis", "quelvaça", None], states=["XB", "XC", None]
)


@pytest.fixture(scope="module")
def chosen_orders_only(tmp_path_factory) -> str:
    """Write the skewed dataset with only the orders that match `LOCATION_FILTER`."""
    tables = make_skewed_tables()
    customer_locations = {
        customer_id: location for customer_id, *location in tables["shop_customers"]
    }

    def matches_filter(order: tuple) -> bool:
        city, state = customer_locations.get(order[1], (None, None))
        return city in LOCATION_FILTER.cities and state in LOCATION_FILTER.states

    tables["shop_orders"] = list(filter(matches_filter, tables["shop_orders"]))
    return write_shop(tmp_path_factory.mktemp("chosen"), **tables)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_for_order_with_two_reviews(spark, deploy):
    config = deploy(
        shop_orders=[("a",), ("b",), ("c",)],
        order_items=[
            ("a", 1, "lamp", "s", 9.0, 1.0),
            ("a", 2, "lamp", "s", 4.0, 1.0),
            ("c", 1, "rug"),
        ],
        order_reviews=[("r1", "a", "5"), ("r2", "a", "2"), ("r3", "b", "2")],
        shop_products=[("lamp", "luz"), ("rug", "tapete")],
        category_translation=[(1, "luz", "lamps"), (2, "tapete", "rugs")],
    )
    best_selling_df = views.best_selling_categories(spark, config)
    assert_rows(best_selling_df, [("lamps", 4, 30.0, 1), ("rugs", 1, None, 2)])
    assert_rows(
        views.top_rated_categories(spark, config),
        [("lamps", 3.5, 1), ("rugs", None, 2)],
    )
    assert_rows(views.bottom_rated_categories(spark, config), [("lamps", 3.5, 1)])
    scores_df = views.review_score_distribution(spark, config)
    assert_rows(scores_df, [(2, 2, 1.0, 3.2), (5, 1, 0.5, 3.2)])


@pytest.mark.parametrize("job", SHEETS)
def test_sheet_plans_avoid_python_udfs_forced_broadcasts_and_cross_joins(
    spark, sample_shop, nothing_is_small, job
):
    plan = get_executed_plan(JOBS[job](spark, sample_shop))
    assert not [
        keyword for keyword in ("Python", "Broadcast", "Cartesian") if keyword in plan
    ]


def test_sheet_plans_prune_unused_inputs_and_push_down_filters(
    spark, sample_shop, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "Join" not in get_executed_plan(views.orders_per_day(spark, sample_shop))
    plan = get_executed_plan(views.top_rated_categories(spark, sample_shop))
    assert "TakeOrderedAndProject" in plan
    assert not [
        keyword
        for keyword in ("customer", "seller", "price", "comment")
        if keyword in plan
    ]
    filtered_plan = get_executed_plan(
        views.orders_per_day(spark, sample_shop, LocationFilter(states=["XB"]))
    )
    assert "EqualTo(customer_state,XB)" in filtered_plan


@pytest.mark.parametrize("job", ["best_selling_categories", "seller_scorecard"])
def test_orders_items_and_reviews_are_each_shuffled_by_order_id_once(
    spark, sample_shop, nothing_is_small, job
):
    assert (
        get_executed_plan(JOBS[job](spark, sample_shop)).count(
            "Exchange hashpartitioning(order_id"
        )
        == 3
    )


def test_messages_are_parsed_once_when_filtering_on_parsed_fields(spark, sample_shop):
    events_df = JOBS["parse_order_events"](spark, sample_shop)
    assert (
        get_executed_plan(events_df.filter("order_id IS NOT NULL AND price > 0")).count(
            "from_json"
        )
        == 1
    )

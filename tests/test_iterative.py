"""Test the graph jobs and seller ratings against brute-force Python implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from orderloom import sql
from orderloom.plans.baskets import products
from orderloom.plans.reports.sellers import adjusted_seller_ratings
from tests.compare import assert_rows, sql_rows
from tests.shops import write_shop


@pytest.fixture(params=["sample_shop", "awkward_shop", "overlapping_bulk_orders"])
def shop(request) -> str:
    if request.param != "sample_shop":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(request.param)


@pytest.fixture
def overlapping_bulk_orders(tmp_path) -> str:
    """Write a dataset of four large orders with varying product overlap and many small orders."""
    rng = random.Random(5)
    baskets = [range(200), range(150, 330), range(329, 470), range(0, 420, 3)]
    baskets += [rng.sample(range(400, 600), rng.randrange(1, 5)) for _ in range(500)]
    baskets += [[700, product] for product in range(701, 760)] * 2
    items = [
        (f"o{order}", position, f"p{product}")
        for order, basket in enumerate(baskets)
        for position, product in enumerate(basket)
    ]
    return write_shop(tmp_path, order_items=items)


def link_weights(shop: str) -> Counter:
    baskets = defaultdict(set)
    query = "SELECT order_id, product_id FROM order_items WHERE product_id IS NOT NULL"
    for order_id, product_id in sql_rows(query, shop):
        baskets[order_id].add(product_id)
    return Counter(
        pair for items in baskets.values() for pair in itertools.permutations(items, 2)
    )


def test_product_groups(spark, shop):
    groups = {}
    for (src, dst), order_count in link_weights(shop).items():
        if order_count > 1 and dst not in groups.get(src, ()):
            merged = groups.get(src, {src}) | groups.get(dst, {dst})
            groups.update(dict.fromkeys(merged, merged))
    assert groups
    expected = [(product, min(group), len(group)) for product, group in groups.items()]
    assert_rows(products.copurchase_product_groups(spark, shop), expected)


def test_product_rank(spark, shop):
    weights = link_weights(shop)
    degree = Counter(product for product, _ in weights)
    weighted_degree = Counter()
    for (product, _), weight in weights.items():
        weighted_degree[product] += weight
    scores = dict.fromkeys(degree, 1.0)
    for _ in range(20):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / weighted_degree[src]
        scores = {product: 0.15 + 0.85 * contributions[product] for product in scores}
    expected = [(product, degree[product], score) for product, score in scores.items()]
    assert_rows(products.copurchase_product_rank(spark, shop), expected)


@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop"], indirect=True)
def test_adjusted_seller_ratings(spark, shop):
    query = """
        SELECT seller_id, product_category_name, review_score
        FROM (SELECT DISTINCT order_id, seller_id, product_category_name FROM priced_items)
        JOIN scored_reviews USING (order_id)
        WHERE seller_id IS NOT NULL AND review_score IS NOT NULL
    """
    observations = sql_rows(sql.with_shared_relations(query), shop)
    mean = sum(score for *_, score in observations) / len(observations)
    by_seller = defaultdict(list)
    by_category = defaultdict(list)
    for seller, category, score in observations:
        by_seller[seller].append((category, score))
        by_category[category].append((seller, score))

    def fit_bias(groups: dict, other_bias: dict) -> dict:
        return {
            key: sum(score - mean - other_bias.get(k, 0) for k, score in rows)
            / (len(rows) + 10)
            for key, rows in groups.items()
        }

    seller_bias = {}
    for _ in range(10):
        seller_bias = fit_bias(by_seller, fit_bias(by_category, seller_bias))
    expected = [
        (
            seller,
            len(rows),
            sum(score for _, score in rows) / len(rows),
            mean + seller_bias[seller],
        )
        for seller, rows in by_seller.items()
    ]
    assert_rows(adjusted_seller_ratings(spark, shop), expected)

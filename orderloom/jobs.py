"""Registry of the jobs available from the command line, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.models import (
    delivery_days,
    forecast,
    low_review,
    recommendations,
    segments,
)
from orderloom.plans.baskets import categories as category_baskets
from orderloom.plans.baskets import products as product_baskets
from orderloom.plans.dashboard import filters, refresh, views
from orderloom.plans.etl import (
    feed,
    housekeeping,
    lookups,
    message_log,
    quality,
    reviews,
    serving,
)
from orderloom.plans.reports import (
    categories,
    cities,
    delivery,
    estimates,
    sellers,
    trends,
)
from orderloom.streaming import (
    cleaning,
    ingest,
    live_dashboard,
    monitoring,
    orders,
    windows,
)
from orderloom.streaming import reviews as review_streams
from orderloom.streaming import sheets as sheet_streams

_LOADS = (feed, lookups, serving, reviews)
_DASHBOARD = (views, filters, refresh)
_CHECKS = (quality, message_log, housekeeping)
_INGEST = (ingest, live_dashboard)
_STREAMS = (sheet_streams, cleaning, orders, review_streams, windows, monitoring)
_REPORTS = (categories, cities, delivery, sellers, trends, estimates)
_BASKETS = (category_baskets, product_baskets)
_MODELS = (delivery_days, low_review, forecast, segments, recommendations)
_MODULES = (
    _LOADS + _DASHBOARD + _CHECKS + _INGEST + _STREAMS + _REPORTS + _BASKETS + _MODELS
)


def _is_job(member: object) -> bool:
    """Return whether `member` is a function whose first two parameters are `spark` and `source`."""
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(member)
}

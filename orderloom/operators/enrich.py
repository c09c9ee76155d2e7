"""Enrichment of order lines with customer, product, seller and review data."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.scalars import purchase_date, total_price
from orderloom.operators.joins import (
    HotKeys,
    KeyProfile,
    is_small,
    lookup_join,
    salted_join,
)
from orderloom.schemas import CATEGORY, PURCHASED_AT, STORED_SERVING

if TYPE_CHECKING:
    from orderloom.sources.shop import Shop

ENGLISH_CATEGORY_COLUMN = "product_category_name_english"

_LOOKUP_KEYS = ("order_id", "customer_id", "product_id", "seller_id")


def deduplicate_translations(translations: DataFrame) -> DataFrame:
    """Return the English name on the last line for each source category, even if it is null."""
    return (
        translations.filter(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.max_by(ENGLISH_CATEGORY_COLUMN, "line_no").alias(ENGLISH_CATEGORY_COLUMN)
        )
    )


def translate_categories(df: DataFrame, translations: DataFrame) -> DataFrame:
    """Translate categories to English (null if unmatched); keep originals as `source_category`."""
    return df.join(
        deduplicate_translations(translations), CATEGORY, "left"
    ).withColumnsRenamed(
        {CATEGORY: "source_category", ENGLISH_CATEGORY_COLUMN: CATEGORY}
    )


@dataclass(frozen=True)
class Lookups:
    """Left joins from order lines to the shop's lookup tables; unmatched or null keys give nulls.

    All tables except the translations grow with the shop, so none has a broadcast hint. Order lines
    come from the shop's exports or from the cached micro-batch returned by `batch`. `batch` is only
    called when a table is large, in order to filter it to the batch's join keys. A streaming job
    can supply `hold` to reuse its lookup tables across micro-batches.
    """

    shop: "Shop"
    batch: Callable[[], DataFrame] | None = None
    hold: Callable[[DataFrame], DataFrame] = lambda table: table

    def with_customer(self, df: DataFrame) -> DataFrame:
        return self._joined(
            df, self.needed(self.shop.customers, "customer_id"), "customer_id"
        )

    def with_seller(self, df: DataFrame) -> DataFrame:
        return self._joined(
            df, self.needed(self.shop.sellers, "seller_id"), "seller_id"
        )

    def with_category(self, df: DataFrame) -> DataFrame:
        df = self._joined(
            df, self.needed(self.shop.products, "product_id"), "product_id"
        )
        return translate_categories(df, self.hold(self.shop.translation))

    def with_reviews(self, df: DataFrame) -> DataFrame:
        """Left-join review scores, repeating each row once per review of its order."""
        scores = self.needed(self.shop.scores, "order_id")
        return self._joined(df, scores, "order_id", hot=self.shop.much_reviewed_orders)

    def review_totals(self, *group_cols: str) -> DataFrame:
        """Return each order's review count (`copies`) and the count and sum of its scores."""
        grouped_reviews = self.needed(self.shop.scores, "order_id").groupBy(
            "order_id", *group_cols
        )
        return grouped_reviews.agg(
            F.count("*").alias("copies"),
            F.count("review_score").alias("scored_rows"),
            F.sum("review_score").alias("score_sum"),
        )

    def with_review_totals(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Left-join each order's `review_totals`, avoiding the per-review fan-out of `with_reviews`."""
        joined_df = self._joined(df, self.review_totals(*group_cols), "order_id")
        return joined_df.fillna({"copies": 1, "scored_rows": 0})

    def needed(self, table: DataFrame, key: str) -> DataFrame:
        """Return a lookup table, pre-filtered to the batch's join keys where worthwhile."""
        table = self.hold(table)
        return (
            self.batch_keys.narrow(table, key)
            if self.batch and not is_small(table)
            else table
        )

    @cached_property
    def batch_keys(self) -> KeyProfile:
        """Profile of all the batch's join keys, computed once and shared by every lookup."""
        batch_df = self.batch()
        return KeyProfile(
            batch_df, *(key for key in _LOOKUP_KEYS if key in batch_df.columns)
        )

    def _joined(
        self, df: DataFrame, table: DataFrame, key: str, hot: HotKeys | None = None
    ) -> DataFrame:
        key_profile = None if is_small(table) else self._origin(key)
        if key_profile is None:
            return salted_join(df, table, key, "left", hot or {})
        return lookup_join(df, table, key, key_profile, unique=hot is None, hot=hot)

    def _origin(self, key: str) -> KeyProfile | None:
        """Return a profile for cheap hot key detection. Exported orders have no hot `order_id`."""
        if self.batch:
            return self.batch_keys
        if key == "order_id":
            return None
        return self.shop.order_keys if key == "customer_id" else self.shop.item_keys


def select_serving_columns(enriched_df: DataFrame) -> DataFrame:
    """Derive the hour, date and total price, and select the columns of the serving schema."""
    derived_cols = {
        "order_item_id": F.col("order_item_id").cast("string"),
        "order_hour": F.hour(PURCHASED_AT),
        "order_date": purchase_date(),
        "total_price": total_price(),
    }
    return enriched_df.withColumns(derived_cols).select(*STORED_SERVING.names)


def enrich_events(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich a batch of decoded messages and return rows for the serving table."""
    order_lines = lookups.with_seller(
        lookups.with_category(lookups.with_customer(events))
    )
    return select_serving_columns(lookups.with_reviews(order_lines))

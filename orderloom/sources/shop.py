"""The shop's input tables, from Parquet or CSV."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.config import Inputs, TopicConfig
from orderloom.functions.scalars import parse_score
from orderloom.operators.enrich import Lookups
from orderloom.operators.joins import HotKeys, KeyProfile, find_hot_keys, salted_join
from orderloom.sources.csv_files import csv_stream_reader, read_csv, read_numbered_csv
from orderloom.sources.review_files import read_landing_folder
from orderloom.sources.topics import ALL_FILES_OPTIONS, stream_path


class Shop:
    """Lazy readers with explicit schemas.

    A table's files are listed once, on first access, so that all steps of a job see the same
    rows. Only `review_files` is listed on every access, because new files keep arriving.
    DataFrames passed as `preloaded` override the inputs with the same names.
    """

    def __init__(
        self, spark: SparkSession, inputs: Inputs, **preloaded: DataFrame
    ) -> None:
        self.spark = spark
        self._inputs = inputs
        self._loaded = preloaded
        self._is_csv = inputs.format == "csv"

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("shop_orders", schemas.ORDERS, free_text=False)

    @cached_property
    def items(self) -> DataFrame:
        """Order lines, including duplicates from overlapping export runs."""
        return self._read("order_items", schemas.ITEMS, free_text=False)

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return self._read("order_reviews", schemas.REVIEWS)

    @cached_property
    def reviews(self) -> DataFrame:
        """Reviews with the score parsed as an integer."""
        return _with_integer_score(self.raw_reviews)

    @cached_property
    def scores(self) -> DataFrame:
        return self.reviews.select("order_id", "review_score")

    @property
    def review_files(self) -> DataFrame:
        if self._is_csv:
            return read_landing_folder(self.spark, self._inputs.path("review_files"))
        return self._read("review_files", schemas.REVIEW_FILES)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("shop_customers", schemas.CUSTOMERS)

    @cached_property
    def sellers(self) -> DataFrame:
        return self._read("shop_sellers", schemas.SELLERS)

    @cached_property
    def products(self) -> DataFrame:
        return self._read("shop_products", schemas.PRODUCTS)

    @cached_property
    def product_weights(self) -> DataFrame:
        return self._read("shop_products", schemas.PRODUCT_WEIGHTS)

    @cached_property
    def translation(self) -> DataFrame:
        return self._read("category_translation", schemas.TRANSLATION)

    @cached_property
    def map_selections(self) -> DataFrame:
        return self._read("map_selections", schemas.MAP_SELECTIONS)

    @property
    def lookups(self) -> Lookups:
        return Lookups(self)

    @cached_property
    def order_keys(self) -> KeyProfile:
        return KeyProfile(self.orders, "customer_id")

    @cached_property
    def item_keys(self) -> KeyProfile:
        return KeyProfile(self.items, "order_id", "product_id", "seller_id")

    @property
    def bulk_orders(self) -> HotKeys:
        """Hot `order_id` keys: orders with so many items that joins need salting to avoid skew."""
        return self.item_keys.hot("order_id")

    @cached_property
    def much_reviewed_orders(self) -> HotKeys:
        return find_hot_keys(self.scores, "order_id")

    def later_deliveries(self, lookup_table: str, schema: StructType) -> DataFrame:
        """Read the later versions of a lookup table, each a full snapshot with its `landed_at`."""
        return self._read(f"{lookup_table}_versions", schemas.with_landing_time(schema))

    def by_order(self, items_df: DataFrame) -> DataFrame:
        """Repartition item-level rows by `order_id`, so later per-order steps share one shuffle.

        Skipped if there are bulk orders, in which case each step shuffles by its own, finer key.
        """
        return items_df if self.bulk_orders else items_df.repartition("order_id")

    def distinct_items(self, *columns: str) -> DataFrame:
        """Return deduplicated order lines with their key and the given columns."""
        return self.by_order(self.items.select(*schemas.LINE_KEYS, *columns)).distinct()

    def join_items(
        self, orders_df: DataFrame, items_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join order-level rows to item-level rows, salting the join key for bulk orders."""
        return salted_join(orders_df, items_df, "order_id", how, hot=self.bulk_orders)

    def order_lines(self) -> DataFrame:
        """Left join orders to items. An order without items yields one row with null item columns."""
        return self.join_items(self.orders, self.items, "left")

    def review_stream(self, topic_config: TopicConfig) -> DataFrame:
        """Read `reviews` as a stream that picks up new export files as they arrive."""
        path = self._inputs.path("order_reviews")
        max_bytes = topic_config.bytes_per_batch(
            self.spark.sparkContext.defaultParallelism
        )
        if self._is_csv:
            reader = csv_stream_reader(self.spark, path, schemas.REVIEWS)
        else:
            reader = self.spark.readStream.format("parquet").schema(schemas.REVIEWS)
        reviews_df = reader.options(
            **ALL_FILES_OPTIONS, maxBytesPerTrigger=max_bytes
        ).load(stream_path(path))
        return _with_integer_score(reviews_df.select(*schemas.REVIEWS.names))

    def _read(
        self, table: str, schema: StructType, free_text: bool = True
    ) -> DataFrame:
        if table in self._loaded:
            return self._loaded[table]
        path = self._inputs.path(table)
        if not self._is_csv:
            return self.spark.read.schema(schema).parquet(path)
        if "line_no" in schema.names:
            return read_numbered_csv(self.spark, path, schema, "line_no")
        return read_csv(self.spark, path, schema, multi_line=free_text)


def _with_integer_score(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.withColumn("review_score", parse_score(F.col("review_score")))

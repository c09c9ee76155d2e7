"""Explicit schemas for the inputs and the serving table. No schema is inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_landing_time(lookup_schema: StructType) -> StructType:
    """Add `landed_at` to a lookup schema, for the table that holds the lookup's later versions."""
    return StructType([*lookup_schema, StructField("landed_at", TimestampType())])


ORDERS = _build_schema(
    order_id=StringType(),
    customer_id=StringType(),
    order_status=StringType(),
    order_purchase_timestamp=TimestampType(),
    order_delivered_customer_date=TimestampType(),
    order_estimated_delivery_date=TimestampType(),
)

ITEMS = _build_schema(
    order_id=StringType(),
    order_item_id=LongType(),
    product_id=StringType(),
    seller_id=StringType(),
    price=DoubleType(),
    freight_value=DoubleType(),
)

REVIEWS = _build_schema(
    review_id=StringType(),
    order_id=StringType(),
    review_score=StringType(),
    review_answer_timestamp=TimestampType(),
)

REVIEW_FILES = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    landed_at=TimestampType(),
    content=StringType(),
)

CUSTOMERS = _build_schema(
    customer_id=StringType(),
    customer_city=StringType(),
    customer_state=StringType(),
)

SELLERS = _build_schema(
    seller_id=StringType(),
    seller_city=StringType(),
    seller_state=StringType(),
)

PRODUCTS = _build_schema(
    product_id=StringType(),
    product_category_name=StringType(),
)

PRODUCT_WEIGHTS = _build_schema(
    product_id=StringType(),
    product_weight_g=IntegerType(),
)

TRANSLATION = _build_schema(
    line_no=LongType(),
    product_category_name=StringType(),
    product_category_name_english=StringType(),
)

MAP_SELECTIONS = _build_schema(
    selection_id=LongType(),
    customer_city=StringType(),
    customer_state=StringType(),
)

MESSAGES = _build_schema(
    event_offset=LongType(),
    event_time=TimestampType(),
    value=BinaryType(),
)

# The eleven fields of a decoded order message.
EVENT = _build_schema(
    order_id=StringType(),
    customer_id=StringType(),
    order_status=StringType(),
    order_item_id=StringType(),
    product_id=StringType(),
    seller_id=StringType(),
    price=FloatType(),
    freight_value=FloatType(),
    order_purchase_timestamp=TimestampType(),
    order_delivered_customer_date=TimestampType(),
    order_estimated_delivery_date=TimestampType(),
)

# The serving table has one row per combination of order item and order review.
SERVING_TABLE = "order_data"
SERVING = _build_schema(
    order_id=StringType(),
    seller_id=StringType(),
    product_id=StringType(),
    customer_id=StringType(),
    order_status=StringType(),
    order_item_id=StringType(),
    order_delivered_customer_date=TimestampType(),
    order_estimated_delivery_date=TimestampType(),
    customer_city=StringType(),
    customer_state=StringType(),
    product_category_name=StringType(),
    seller_city=StringType(),
    seller_state=StringType(),
    review_score=IntegerType(),
    order_hour=IntegerType(),
    order_date=DateType(),
    total_price=FloatType(),
)

# Stored rows also include the offset of their source message. Backfilled rows have no offset.
STORED_SERVING = StructType([MESSAGES["event_offset"], *SERVING])

BATCH_LOG = _build_schema(
    batch_id=LongType(),
    started_at=TimestampType(),
    first_offset=LongType(),
    last_offset=LongType(),
    rows_read=LongType(),
    rows_written=LongType(),
    duration_ms=LongType(),
)

# The dashboard's result tables, which are always published together.
SHEET_TABLES = (
    "average_delivery_time",
    "top_rated_categories",
    "bottom_rated_categories",
    "orders_per_day",
    "city_distribution",
    "category_orders_revenue",
    "best_selling_categories",
    "review_score_distribution",
)

CATEGORY = "product_category_name"
LINE_KEYS = ("order_id", "order_item_id")
LOCATION_COLUMNS = ("customer_city", "customer_state")
PURCHASED_AT = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"

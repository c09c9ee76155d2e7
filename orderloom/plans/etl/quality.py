"""Data quality checks for the exports, the message log and the serving table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from orderloom.config import Source
from orderloom.functions.messages import decode_messages
from orderloom.functions.scalars import (
    finite_or_null,
    nan_to_null,
    parse_score,
    purchase_month,
)
from orderloom.operators.joins import lookup_join, flag_unknown_keys
from orderloom.operators.lineage import cached, materialize
from orderloom.plans.etl.serving import serving_rows
from orderloom.schemas import DELIVERED, LINE_KEYS, PURCHASED_AT
from orderloom.sinks.jdbc import is_too_long, sql_type
from orderloom.sinks.tables import Writes
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

# The DataFrame to validate, and a map from check name to its per-row failure count.
Checks = tuple[DataFrame, dict[str, Column]]

# Flag prices at or above this multiple of the usual price, if the product has enough other lines.
OUTLIER_FACTOR = 20
MIN_OTHER_LINES = 2


def validate_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Count broken references, duplicates and invalid values in the exports, one row per check.

    Failing rows are written to `validation/failures` as JSON, with the check name. Duplicate item
    rows are written once, with their count in `occurrences`.
    """
    workspace = Workspace(spark, source)
    shop = workspace.shop
    failure_dfs, row_count_dfs = [], []
    for table_df, build_checks in (
        (shop.orders, _order_checks),
        (shop.items, _item_checks),
        (shop.raw_reviews, _review_checks),
    ):
        flagged_df, checks = build_checks(table_df, shop)
        failure_dfs.append(_failed_checks(flagged_df, table_df.columns, checks))
        check_names = F.explode(F.lit(list(checks))).alias("check_name")
        row_count_dfs.append(
            table_df.agg(F.count("*").alias("checked_rows")).select(
                check_names, "checked_rows"
            )
        )

    failures = workspace.tables("validation").store(
        "failures", reduce(DataFrame.union, failure_dfs)
    )
    failure_counts = failures.groupBy("check_name").agg(
        F.sum("occurrences").alias("failing_rows")
    )
    return (
        reduce(DataFrame.union, row_count_dfs)
        .join(failure_counts, "check_name", "left")
        .fillna(0)
    )


def _order_checks(orders: DataFrame, shop: Shop) -> Checks:
    df = orders.join(shop.items.groupBy("order_id").count(), "order_id", "left")
    df = flag_unknown_keys(df, shop.customers, "customer_id", origin=shop.order_keys)
    return df, {
        "order_without_items": F.when(F.col("count").isNull(), 1),
        "order_unknown_customer": F.when(F.col("unknown_customer_id"), 1),
        "order_no_purchase_time": F.when(F.col(PURCHASED_AT).isNull(), 1),
        "order_delivered_before_purchase": F.when(
            F.col(DELIVERED) < F.col(PURCHASED_AT), 1
        ),
    }


def _item_checks(items: DataFrame, shop: Shop) -> Checks:
    df = shop.by_order(items).groupBy(*items.columns).count()
    df = flag_unknown_keys(df, shop.orders, "order_id", origin=shop.item_keys)
    df = flag_unknown_keys(df, shop.products, "product_id", origin=shop.item_keys)
    df = flag_unknown_keys(df, shop.sellers, "seller_id", origin=shop.item_keys)
    has_valid_amounts = (nan_to_null(F.col("price")) >= 0) & (
        nan_to_null(F.col("freight_value")) >= 0
    )
    row_count = F.col("count")
    return df, {
        "item_unknown_order": F.when(F.col("unknown_order_id"), row_count),
        "item_unknown_product": F.when(F.col("unknown_product_id"), row_count),
        "item_unknown_seller": F.when(F.col("unknown_seller_id"), row_count),
        "item_repeated": row_count - 1,
        "item_bad_amount": F.when(has_valid_amounts, 0).otherwise(row_count),
    }


def _review_checks(reviews: DataFrame, shop: Shop) -> Checks:
    has_valid_score = parse_score(F.col("review_score")).between(1, 5)
    return flag_unknown_keys(reviews, shop.orders, "order_id"), {
        "review_unknown_order": F.when(F.col("unknown_order_id"), 1),
        "review_bad_score": F.when(has_valid_score, 0).otherwise(1),
    }


def _failed_checks(
    rows: DataFrame, columns: list[str], checks: dict[str, Column]
) -> DataFrame:
    check_results = F.map_from_arrays(F.lit(list(checks)), F.array(*checks.values()))
    failures = rows.select(F.explode(check_results), *columns).filter(
        F.col("value") > 0
    )
    return failures.select(
        F.col("key").alias("check_name"),
        F.col("value").cast("bigint").alias("occurrences"),
        F.to_json(F.struct(*columns)).alias("record"),
    )


def price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines priced far above the product's other lines, e.g. a missing decimal point.

    A few outliers can change the dashboard's revenue rankings. `usual_price` is the geometric mean
    of the other lines, which is far less sensitive to a second outlier than the arithmetic mean.
    """
    items = Workspace(spark, source).shop.items
    priced_items = items.filter(
        F.col("product_id").isNotNull() & (finite_or_null(F.col("price")) > 0)
    )
    lines = materialize(
        priced_items.select(*LINE_KEYS, "product_id", "seller_id", "price").distinct()
    )
    product_stats = lines.groupBy("product_id").agg(
        (F.count("*") - 1).alias("others"), F.sum(F.log("price")).alias("log_sum")
    )
    usual_price = F.exp(F.try_divide(F.col("log_sum") - F.log("price"), "others"))
    is_outlier = F.round(F.try_divide("price", usual_price), 6) >= OUTLIER_FACTOR
    return (
        lookup_join(lines, product_stats, "product_id")
        .filter((F.col("others") >= MIN_OTHER_LINES) & is_outlier)
        .select(*lines.columns, usual_price.alias("usual_price"))
    )


def reconcile_events_with_export(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the message log with the export, counting lines per purchase month and outcome.

    The latest message for each order line is used. Lines that differ or are missing from one side
    are written to `reconciliation/differences` with the status and price from both sides.
    """
    workspace = Workspace(spark, source)
    events = decode_messages(workspace.topic.read()).filter(
        F.col("order_id").isNotNull()
    )
    with cached(compare_lines(workspace.shop.order_lines(), events)) as lines:
        outputs = {
            "differences": lines.filter(F.col("outcome") != "same"),
            "summary": lines.groupBy("purchase_month", "outcome").agg(
                F.count("*").alias("lines")
            ),
        }
        return (
            workspace.tables("reconciliation")
            .commit(Writes(replace=outputs))
            .read("summary")
        )


def compare_lines(export_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Label each order line with its `outcome`. One aggregation deduplicates and matches rows."""
    keys = ["order_id", F.col("order_item_id").cast("string")]
    line_struct = F.struct(
        purchase_month().alias("month"),
        "order_status",
        nan_to_null(F.col("price")).cast("float").alias("price"),
    )
    combined_df = export_df.select(*keys, line_struct.alias("export")).unionByName(
        log_df.select(*keys, line_struct.alias("log"), "event_offset"),
        allowMissingColumns=True,
    )
    lines = combined_df.groupBy("order_id", "order_item_id").agg(
        F.max("export").alias("export"), F.max_by("log", "event_offset").alias("log")
    )
    export, log = F.col("export"), F.col("log")
    outcome = (
        F.when(log.isNull(), "only_export")
        .when(export.isNull(), "only_log")
        .when(~export.order_status.eqNullSafe(log.order_status), "status_differs")
        .when(~export.price.eqNullSafe(log.price), "price_differs")
        .otherwise("same")
    )
    return lines.withColumns(
        {"purchase_month": F.coalesce(export, log).month, "outcome": outcome}
    )


def order_data_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the serving rows built from the exports, without loading them."""
    return profile_columns(
        serving_rows(Workspace(spark, source).shop).drop("event_offset")
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its SQL type, null count and default dashboard aggregate.

    The aggregate is a distinct count for strings, a sum for numbers and a year range for dates and
    timestamps. `too_long` counts strings over the database limit. The input is scanned once.
    """
    unpivoted_df = rows.select(
        F.inline(F.array(*(_profile_struct(i, f) for i, f in enumerate(rows.schema))))
    )
    # Add a placeholder row per column so that an empty table still has its columns listed.
    placeholders = rows.sparkSession.range(len(rows.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position")
    )
    column_stats = (
        unpivoted_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.count_if("present").alias("non_null"),
            F.count_if(~F.col("present")).alias("null_rows"),
            F.count_distinct("text").alias("distinct_values"),
            F.count_if(is_too_long("text")).alias("too_long"),
            F.sum("number").alias("total"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )

    def get_by_position(values: list) -> Column:
        return F.get(F.lit(values), F.col("position"))

    is_string = get_by_position(
        [field.dataType == StringType() for field in rows.schema]
    )
    return column_stats.select(
        get_by_position(rows.columns).alias("column_name"),
        get_by_position([sql_type(field) for field in rows.schema]).alias("sql_type"),
        "non_null",
        "null_rows",
        *(
            F.when(is_string, F.col(name)).alias(name)
            for name in ("distinct_values", "too_long")
        ),
        "total",
        "first_year",
        "last_year",
    )


def _profile_struct(position: int, field: StructField) -> Column:
    def get_value_if_type(*data_types: type) -> Column:
        return (
            F.col(field.name) if isinstance(field.dataType, data_types) else F.lit(None)
        )

    return F.struct(
        F.lit(position).alias("position"),
        F.col(field.name).isNotNull().alias("present"),
        get_value_if_type(StringType).cast("string").alias("text"),
        get_value_if_type(NumericType).cast("double").alias("number"),
        F.year(get_value_if_type(DateType, TimestampType).cast("date")).alias("year"),
    )

"""Build the denormalized serving table from the exports and copy it to a relational database."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.operators.enrich import select_serving_columns
from orderloom.operators.joins import (
    find_hot_keys,
    join_null_safe,
    filter_to_batch_keys,
)
from orderloom.schemas import LINE_KEYS, SERVING, SERVING_TABLE
from orderloom.session import changed_settings
from orderloom.sinks.jdbc import JdbcTable, embedded_database, split_by_fit
from orderloom.sinks.tables import Snapshot, Writes
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

# Table set shared by the backfill, ingest and restatement jobs.
SERVING_SET = "serving"

# Table of duplicate order lines written by the backfill, with their `count`.
REPEATED_LINES = "repeated_lines"

# Lets a join on order and item reuse the existing partitioning by order, avoiding a shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


def backfill_order_data(spark: SparkSession, source: Source) -> DataFrame:
    """Build the serving table for the full order history, replacing any earlier backfill.

    Streamed rows and the stream position are preserved. Messages are newer than the export, so
    exported lines that have also been streamed are excluded.
    """
    return serving_table(backfill(Workspace(spark, source)))


def export_serving_table(spark: SparkSession, source: Source) -> DataFrame:
    """Copy the serving table to a newly created database table and return that table.

    Rows with an oversized string or an infinite price go to the warehouse table `export/rejected`.
    If no database is configured, a local session uses an embedded one.
    """
    return read_database_table(_export(Workspace(spark, source)))


def serving_rows(shop: Shop) -> DataFrame:
    """Build one row per order, item and review, with nulls for orders without items or reviews.

    Orders and items are enriched before being joined, so the lookup joins run on narrow rows.
    """
    lookups = shop.lookups
    orders = lookups.with_reviews(lookups.with_customer(shop.orders))
    items = lookups.with_seller(lookups.with_category(shop.items)).drop(
        "source_category"
    )
    lines = shop.join_items(orders, items, "left")
    return select_serving_columns(
        lines.withColumn("event_offset", F.lit(None).cast("bigint"))
    )


def serving_table(stored: Snapshot) -> DataFrame:
    """Read the serving table from a snapshot, without message offsets."""
    return stored.read(SERVING_TABLE).select(*SERVING.names)


def append_streamed(stored: Snapshot, rows: DataFrame) -> Writes:
    """Build the writes that append streamed rows, replacing backfilled rows for the same lines.

    Only folders containing a superseded backfilled row are rewritten.
    """
    folders = set()
    if REPEATED_LINES in stored:
        backfilled_df = stored.read_with_folder(SERVING_TABLE).filter(
            F.isnull("event_offset")
        )
        candidates = filter_to_batch_keys(backfilled_df, rows, "order_id")
        stale_df = join_null_safe(
            candidates, rows.select(*LINE_KEYS).distinct(), LINE_KEYS, "left_semi"
        )
        # Safe to collect: bounded by the number of folders in the commit manifest.
        folders = {row.folder for row in stale_df.select("folder").distinct().collect()}
    if not folders:
        return Writes(append={SERVING_TABLE: rows}, split_by={SERVING_TABLE: _month()})
    existing_df = stored.read(SERVING_TABLE, folders)
    upserted_df = _merge_streamed_and_backfilled(
        rows, existing_df.filter(F.isnull("event_offset"))
    )
    merged_df = rebalance_by_month(
        upserted_df.union(existing_df.dropna(subset="event_offset"))
    )
    return with_serving_layout(
        Writes(append={SERVING_TABLE: merged_df}, retire=folders)
    )


def with_serving_layout(writes: Writes) -> Writes:
    """Configure bulk writes for monthly partitions, lookups by order ID and zstd compression.

    Late reviews and messages affect recent months, so few partitions are ever rewritten.
    """
    return writes | Writes(
        split_by={SERVING_TABLE: _month()},
        looked_up_by={SERVING_TABLE: "order_id"},
        compression={SERVING_TABLE: "zstd", REPEATED_LINES: "zstd"},
    )


def rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance for well-sized output files, coalescing small months and splitting large ones."""
    return (
        rows.withColumn("_month", _month()).hint("rebalance", "_month").drop("_month")
    )


def get_or_backfill_serving(workspace: Workspace) -> Snapshot:
    """Return the current serving snapshot, backfilling first if the table does not exist."""
    snapshot = workspace.tables(SERVING_SET).snapshot()
    return snapshot if SERVING_TABLE in snapshot else backfill(workspace)


def with_database(workspace: Workspace) -> Workspace:
    """Return a workspace with a database, defaulting to an embedded one in its warehouse."""
    if workspace.config.database:
        return workspace
    database = embedded_database(workspace.spark, f"{workspace.warehouse}/export")
    config = replace(workspace.config, warehouse=workspace.warehouse, database=database)
    return Workspace(workspace.spark, config)


def database_table(workspace: Workspace) -> JdbcTable:
    database = with_database(workspace).config.database
    return JdbcTable(workspace.spark, database, SERVING_TABLE, SERVING)


def get_or_export_serving(workspace: Workspace) -> DataFrame:
    """Read the serving table from the database, exporting it first if it does not exist."""
    table = database_table(workspace)
    return read_database_table(table if table.exists() else _export(workspace))


def read_database_table(table: JdbcTable) -> DataFrame:
    return table.read(split_on="order_hour", low=0, high=24)


def backfill(workspace: Workspace) -> Snapshot:
    tables = workspace.tables(SERVING_SET)
    shop = workspace.shop
    snapshot = tables.snapshot()
    serving_df = serving_rows(shop)
    settings = {}
    if snapshot.batch_id >= 0:
        streamed_df = snapshot.read(SERVING_TABLE).dropna(subset="event_offset")
        serving_df = streamed_df.union(_exclude_streamed_lines(serving_df, streamed_df))
        if not shop.bulk_orders and not find_hot_keys(streamed_df, "order_id"):
            settings = _COPARTITIONED_JOIN_SETTINGS
    line_counts = shop.items.groupBy(
        "order_id", F.col("order_item_id").cast("string")
    ).count()
    outputs = {
        SERVING_TABLE: rebalance_by_month(serving_df),
        REPEATED_LINES: line_counts.filter("count > 1"),
    }
    with changed_settings(workspace.spark, settings):
        return tables.commit(with_serving_layout(Writes(replace=outputs)), on=snapshot)


def _exclude_streamed_lines(export_df: DataFrame, streamed_df: DataFrame) -> DataFrame:
    """Anti-join exported `serving_rows` against streamed lines, treating null keys as equal.

    A null-safe join on the order ID would reshuffle the wide rows. Exported rows with a null order
    ID also have a null item ID, so they are all kept or dropped together.
    """
    if not streamed_df.filter(
        F.isnull("order_id") & F.isnull("order_item_id")
    ).isEmpty():
        export_df = export_df.dropna(subset="order_id")
    join_condition = [
        F.col("order_id") == F.col("_order"),
        F.col("order_item_id").eqNullSafe(F.col("_item")),
    ]
    return export_df.join(
        streamed_df.select(*LINE_KEYS).toDF("_order", "_item"),
        join_condition,
        "left_anti",
    )


def _merge_streamed_and_backfilled(
    streamed_df: DataFrame, backfilled_df: DataFrame
) -> DataFrame:
    """Union the streamed rows with the backfilled rows of lines that were not streamed."""
    streamed_keys = streamed_df.select(*LINE_KEYS).distinct()
    return streamed_df.union(
        join_null_safe(backfilled_df, streamed_keys, LINE_KEYS, "left_anti")
    )


def _export(workspace: Workspace) -> JdbcTable:
    target = database_table(workspace)
    valid_df, rejected_df = split_by_fit(
        serving_table(get_or_backfill_serving(workspace))
    )
    workspace.tables("export").store("rejected", rejected_df)
    target.replace(valid_df)
    return target


def _month() -> Column:
    return F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("undated"))

"""Access to the inputs, topic and tables that a job's configuration defines."""

from collections.abc import Collection
from dataclasses import replace
from functools import cached_property

from pyspark.sql import SparkSession

from orderloom import files
from orderloom.config import Config, Source
from orderloom.schemas import SERVING_TABLE, SHEET_TABLES
from orderloom.session import configure, tune_shuffle_partitions
from orderloom.sinks.catalog import (
    create_database,
    create_partitioned_view,
    create_table_view,
    create_views_atomically,
)
from orderloom.sinks.tables import Snapshot, TableSet
from orderloom.sources.shop import Shop
from orderloom.sources.topics import KafkaTopic, LogTopic

# The table set that incoming lookup files are loaded into, and the source input for each table.
LOOKUPS_SET = "lookups"
LOOKUP_INPUTS = {
    "customer": "shop_customers",
    "seller": "shop_sellers",
    "product": "shop_products",
    "translation": "category_translation",
}


class Workspace:
    """Job context that configures the session on creation and defers reads and writes until needed."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = configure(spark)
        self.config = (
            source if isinstance(source, Config) else Config.for_folder(str(source))
        )
        self.shop = Shop(spark, self.config.inputs)
        tune_shuffle_partitions(spark, self._largest_input_bytes)

    @cached_property
    def warehouse(self) -> str:
        return (
            self.config.warehouse or files.create_scratch_folder(self.spark).path
        ).rstrip("/")

    @property
    def topic(self) -> KafkaTopic | LogTopic:
        """The streaming source: the configured topic, falling back to the `order_events` input."""
        topic_config = self.config.topic
        if topic_config.kafka_servers:
            return KafkaTopic(self.spark, topic_config)
        if topic_config.folder:
            files.make_folder(self.spark, topic_config.folder)
        # Messages are binary, so the log is stored as Parquet even when the exports are CSV.
        path = topic_config.folder or replace(
            self.config.inputs, format="parquet"
        ).path("order_events")
        return LogTopic(self.spark, topic_config, path)

    def tables(self, name: str) -> TableSet:
        """Return the named table set in the warehouse.

        Tables are registered in the SQL catalog as `<name>_<table>`. The serving table keeps its
        own name and is also exposed as `order_data_by_month`, which includes the partition column.
        Sheets are registered as `dashboard_<sheet>` and point to the latest version published by
        any job. A trial run (no warehouse configured) registers only `order_data`.
        """

        def register_views(snapshot: Snapshot, tables: Collection[str]) -> None:
            if SERVING_TABLE in tables:
                view = f"{self._catalog_database}.{SERVING_TABLE}"
                create_table_view(snapshot, SERVING_TABLE, view)
                if self.config.warehouse:
                    create_partitioned_view(
                        snapshot, SERVING_TABLE, f"{view}_by_month", "order_month"
                    )
            other_tables = (
                set(tables) - {SERVING_TABLE} if self.config.warehouse else set()
            )
            if other_tables.issuperset(SHEET_TABLES):
                create_views_atomically(
                    snapshot, SHEET_TABLES, f"{self._catalog_database}.dashboard"
                )
                other_tables -= set(SHEET_TABLES)
            for table in other_tables:
                create_table_view(
                    snapshot, table, f"{self._catalog_database}.{name}_{table}"
                )

        return TableSet(self.spark, f"{self.warehouse}/{name}", register_views)

    def lookups_version(self) -> tuple:
        """Return a version key that changes whenever the lookups or reviews of `current_shop` do."""
        snapshot = self.tables(LOOKUPS_SET).snapshot()
        direct_inputs = [
            LOOKUP_INPUTS[name] for name in LOOKUP_INPUTS if name not in snapshot
        ]
        paths = map(self.config.inputs.path, [*direct_inputs, "order_reviews"])
        return snapshot.number, *(
            files.list_file_stats(self.spark, path) for path in paths
        )

    def current_shop(self) -> Shop:
        """Return a fresh `Shop` that uses the latest loaded lookup tables, if any."""
        snapshot = self.tables(LOOKUPS_SET).snapshot()
        lookup_dfs = {
            LOOKUP_INPUTS[name]: snapshot.read(name) for name in snapshot.tables
        }
        return Shop(self.spark, self.config.inputs, **lookup_dfs)

    @cached_property
    def _catalog_database(self) -> str:
        create_database(
            self.spark, self.config.catalog_database, f"{self.warehouse}/catalog"
        )
        return self.config.catalog_database

    def _largest_input_bytes(self) -> int:
        paths = map(self.config.inputs.path, ("order_items", "order_events"))
        return max(files.get_size_bytes(self.spark, path) for path in paths)

"""Catalog views that expose stored tables to SQL users and BI tools."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from orderloom.sinks.tables import Snapshot


def create_database(spark: SparkSession, database: str, location: str) -> None:
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{escaped_location}'"
    )


def create_table_view(snapshot: Snapshot, table: str, view: str) -> None:
    """Atomically create or replace `view` (`database.name`) over a snapshot of the table."""
    snapshot.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_qualified_name(view)} AS {_build_select(snapshot, table)}"
    )


def create_partitioned_view(
    snapshot: Snapshot, table: str, view: str, partition_col: str
) -> None:
    """Like `create_table_view`, but expose the partition value as `partition_col` for pruning."""
    query = f"SELECT *, CAST(NULL AS STRING) AS {partition_col} FROM ({_build_select(snapshot, table)})"
    if folders := snapshot.folders(table):
        columns = ", ".join(map(_quote_identifier, snapshot.schema(table).names))
        query = (
            f"SELECT {columns}, part AS {partition_col} FROM parquet.{_quote_identifier(f'{snapshot.root}/{table}')} "
            f"WHERE concat('load=', load, '/part=', part) IN ({', '.join(map(repr, folders))})"
        )
    snapshot.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_qualified_name(view)} AS {query}"
    )


def create_views_atomically(
    snapshot: Snapshot, tables: Collection[str], view: str
) -> None:
    """Atomically point the `<view>_<table>` views of several tables at a snapshot.

    They all select from the base `view`, which has one struct column per table and is the only
    view that gets replaced.
    """
    struct_types = {table: snapshot.schema(table).simpleString() for table in tables}

    def build_union_branch(source_table: str) -> str:
        columns = [
            f"CAST({'struct(*)' if t == source_table else 'NULL'} AS {struct_types[t]}) {t}"
            for t in tables
        ]
        return f"SELECT {', '.join(columns)} FROM ({_build_select(snapshot, source_table)})"

    spark = snapshot.spark
    base_view = _quote_qualified_name(view)
    spark.sql(
        f"CREATE OR REPLACE VIEW {base_view} AS {' UNION ALL '.join(map(build_union_branch, tables))}"
    )
    for table in tables:
        if not spark.catalog.tableExists(
            name := _quote_qualified_name(f"{view}_{table}")
        ):
            query = f"SELECT {table}.* FROM {base_view} WHERE {table} IS NOT NULL"
            spark.sql(f"CREATE VIEW {name} AS {query}")


def _build_select(snapshot: Snapshot, table: str) -> str:
    schema = snapshot.schema(table)
    folders = snapshot.folders(table)
    if not folders:
        null_columns = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in schema
        ]
        return f"SELECT {', '.join(null_columns)} LIMIT 0"
    folder_list = ",".join(folders)
    path_glob = f"{snapshot.root}/{table}/" + (
        folder_list if len(folders) == 1 else f"{{{folder_list}}}"
    )
    return f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM parquet.{_quote_identifier(path_glob)}"


def _quote_qualified_name(view: str) -> str:
    return ".".join(map(_quote_identifier, view.split(".")))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

"""Parquet tables with atomic, exactly-once, multi-table commits.

Overwriting a Parquet folder in place exposes partial data to readers, loses the table if the job
fails, and is not atomic across tables. Instead, every write goes to a new folder, and a small
commit manifest then lists the folders that make up each table. The manifest also records the last
committed micro-batch ID, which is used to detect retried batches.

    <root>/commits/000000000007.json
    <root>/<table>/load=<name>/[part=<value>/]*.parquet
    <root>/streams/<stream>/...            checkpoint and state of the stream writing the tables
"""

import time
from collections import Counter, deque
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files

# Once a partition has this many small folders, the next append compacts them into one.
MAX_SMALL_FOLDERS = 30
SMALL_FOLDER_BYTES = 64 << 20

# Retention period for superseded folders written by this run, so in-flight readers can finish.
GRACE_SECONDS = 1800

# Rows per Parquet page in tables optimized for key lookups. A lookup reads a whole page.
LOOKUP_PAGE_ROWS = 200


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class Writes:
    """The write operations of a single commit, keyed by table name.

    `retire` lists the folders superseded by the appended rows. `split_by` partitions a table by an
    expression, with one folder per value. `looked_up_by` sorts a table by a column and adds Parquet
    Bloom filters, so that key lookups can skip data. The `append_last` DataFrames are built only
    after all other writes have finished. `compression` overrides the session's Parquet codec.
    """

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    drop: set[str] = field(default_factory=set)
    retire: set[str] = field(default_factory=set)
    split_by: dict[str, Column] = field(default_factory=dict)
    looked_up_by: dict[str, str] = field(default_factory=dict)
    append_last: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)
    compression: dict[str, str] = field(default_factory=dict)

    def __or__(self, other: "Writes") -> "Writes":
        return Writes(
            **{name: value | vars(other)[name] for name, value in vars(self).items()}
        )


@dataclass(frozen=True)
class Snapshot:
    """The state of a table set as of one commit."""

    spark: SparkSession
    root: str
    number: int = 0
    stream: str = "first"
    batch_id: int = -1
    tables: dict[str, dict] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    @property
    def position(self) -> str:
        """The checkpoint folder of the stream that writes these tables."""
        return f"{self.root}/streams/{self.stream}"

    def without(self, tables: Collection[str]) -> "Snapshot":
        return replace(
            self, tables={t: e for t, e in self.tables.items() if t not in tables}
        )

    def schema(self, table: str) -> StructType:
        if table not in self:
            raise LookupError(f"there is no table {table} in {self.root}")
        return StructType.fromJson(self.tables[table]["schema"])

    def folders(self, table: str) -> dict[str, int]:
        """Return the table's folders mapped to their sizes in bytes."""
        return dict(self.tables[table]["folders"]) if table in self else {}

    def loads(self, table: str) -> set[str]:
        """Return the names of the `load=` folders that the table references."""
        return {folder.split("/")[0] for folder in self.folders(table)}

    def size(self, table: str) -> int:
        return sum(self.folders(table).values())

    def unused_folders(self) -> Iterator[str]:
        """Yield the paths of each table's load folders that this snapshot does not reference."""
        for table in self.tables:
            existing_loads = set(files.glob_names(self.spark, f"{self.root}/{table}/*"))
            yield from (
                f"{self.root}/{table}/{name}"
                for name in existing_loads - self.loads(table)
            )

    def changed_in(self, table: str) -> int:
        """Return the number of the commit that last modified the table, or 0 if there is none."""
        return self.tables[table]["commit"] if table in self else 0

    def read(self, table: str, folders: Iterable[str] | None = None) -> DataFrame:
        schema = self.schema(table)
        selected_folders = self.folders(table) if folders is None else folders
        paths = [f"{self.root}/{table}/{folder}" for folder in selected_folders]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        return self.read(table) if table in self else empty_frame(self.spark, schema)

    def read_with_folder(self, table: str) -> DataFrame:
        """Read the table with each row's source `folder` as a column, for partial rewrites."""
        if not self.folders(table):
            return self.read(table).withColumn("folder", F.lit(None).cast("string"))
        folder = F.regexp_extract(
            "_metadata.file_path", r"/(load=\w+(?:/part=[^/]+)?)/[^/]+$", 1
        )
        return self.read(table).withColumn("folder", folder)


class TableSet:
    """The tables of one job. Supports concurrent readers and a single writer.

    The `catalog` callback is called after every commit with the snapshot and the changed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: Callable[
            [Snapshot, Collection[str]], None
        ] = lambda state, tables: None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._catalog = catalog
        self._commits = files.Journal(spark, f"{root}/commits")
        self._written: dict[str, files.ManagedFolder] = {}
        self._superseded: deque[tuple[float, files.ManagedFolder]] = deque()

    def snapshot(self) -> Snapshot:
        commit_number, manifest = self._commits.latest()
        return Snapshot(self.spark, self.root, commit_number, **(manifest or {}))

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        return self.commit(Writes(replace={table: rows})).read(table)

    def reset(self, **schemas: StructType) -> Snapshot:
        """Commit a snapshot with only the given tables, all empty, and a new stream checkpoint."""
        commit_number = self.snapshot().number + 1
        tables = {
            name: _manifest_entry(schema, {}, commit_number)
            for name, schema in schemas.items()
        }
        empty_snapshot = Snapshot(
            self.spark, self.root, commit_number, files.unique_name(), tables=tables
        )
        return self._publish(empty_snapshot)

    def commit(
        self, writes: Writes, on: Snapshot | None = None, batch_id: int | None = None
    ) -> Snapshot:
        """Write the DataFrames in parallel, then publish them atomically.

        `on` is the snapshot that the DataFrames were computed from. The commit fails if another
        commit has been made since then (optimistic concurrency control).
        """
        base_snapshot = (on or self.snapshot()).without(writes.drop)
        commit_number = base_snapshot.number + 1
        write_plans = {table: (rows, {}) for table, rows in writes.replace.items()}
        for table, rows in writes.append.items():
            write_plans[table] = _plan_append(base_snapshot, table, rows, writes.retire)

        def write_table(
            table: str, rows: DataFrame, retained_folders: dict[str, int]
        ) -> dict:
            return _manifest_entry(
                rows.schema,
                retained_folders | self._write(table, rows, writes),
                commit_number,
            )

        with ThreadPoolExecutor(max(len(write_plans), 1)) as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(write_table), table, *plan
                )
                for table, plan in write_plans.items()
            }
        tables = base_snapshot.tables | {
            table: future.result() for table, future in futures.items()
        }
        for table, build_df in writes.append_last.items():
            tables[table] = write_table(
                table, *_plan_append(base_snapshot, table, build_df(), writes.retire)
            )
        batch_id = base_snapshot.batch_id if batch_id is None else batch_id
        return self._publish(
            replace(
                base_snapshot, number=commit_number, tables=tables, batch_id=batch_id
            )
        )

    def expose(self, state: Snapshot, tables: Collection[str] | None = None) -> None:
        """Register `tables` in the catalog; by default, those changed by the snapshot's commit."""
        changed_tables = [
            table for table in state.tables if state.changed_in(table) == state.number
        ]
        self._catalog(state, changed_tables if tables is None else tables)

    def _write(self, table: str, rows: DataFrame, writes: Writes) -> dict[str, int]:
        table_path = f"{self.root}/{table}"
        partition_cols = []
        options = {}
        load_folder = files.ManagedFolder(self.spark, table_path, prefix="load=w")
        if table in writes.split_by:
            rows = rows.withColumn("part", writes.split_by[table])
            partition_cols = ["part"]
        if lookup_key := writes.looked_up_by.get(table):
            rows = rows.sortWithinPartitions(*partition_cols, lookup_key)
            options = _lookup_options(lookup_key)
        codec = writes.compression.get(table)
        rows.write.options(**options).parquet(
            load_folder.path, partitionBy=partition_cols, compression=codec
        )
        partitions = (
            files.glob_names(self.spark, f"{load_folder.path}/part=*")
            if partition_cols
            else None
        )
        folders = (
            [f"{load_folder.name}/{name}" for name in partitions]
            if partition_cols
            else [load_folder.name]
        )
        self._written[load_folder.name] = load_folder
        return {
            name: files.get_size_bytes(self.spark, f"{table_path}/{name}")
            for name in folders
        }

    def _publish(self, state: Snapshot) -> Snapshot:
        manifest = {
            "stream": state.stream,
            "batch_id": state.batch_id,
            "tables": state.tables,
        }
        self._commits.add(state.number, manifest)
        self.expose(state)
        self._free_own_folders(state)
        return state

    def _free_own_folders(self, state: Snapshot) -> None:
        """Delete this run's superseded folders once their retention period has expired.

        This stops long-running streams from accumulating stale data. Other runs' folders are kept.
        """
        referenced_loads = {
            name for table in state.tables for name in state.loads(table)
        }
        now = time.monotonic()
        for name in self._written.keys() - referenced_loads:
            self._superseded.append((now, self._written.pop(name)))
        while self._superseded and now - self._superseded[0][0] >= GRACE_SECONDS:
            self._superseded.popleft()[1].remove()


def _lookup_options(column: str) -> dict[str, str]:
    """Return Parquet write options for key lookups: small pages and Bloom filters.

    The false positive rate is low enough to probe the filters for thousands of keys.
    """
    return {
        "parquet.page.row.count.limit": str(LOOKUP_PAGE_ROWS),
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.00001",
        "parquet.bloom.filter.max.bytes": str(8 << 20),
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "12",
    }


def _manifest_entry(schema: StructType, folders: dict[str, int], commit: int) -> dict:
    return {"schema": schema.jsonValue(), "folders": folders, "commit": commit}


def _plan_append(
    snapshot: Snapshot, table: str, rows: DataFrame, retire: Collection[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the rows to write and the folders to retain, compacting small folders if needed."""
    if (
        table in snapshot
        and snapshot.schema(table).simpleString() != rows.schema.simpleString()
    ):
        raise ValueError(
            f"rows of {rows.schema.simpleString()} do not fit table {table}"
        )
    retained = {
        name: size
        for name, size in snapshot.folders(table).items()
        if name not in retire
    }
    partitions = {
        name: name.partition("/")[2]
        for name in retained
        if retained[name] < SMALL_FOLDER_BYTES
    }
    small_folder_counts = Counter(partitions.values())
    to_compact = {
        name
        for name, part in partitions.items()
        if small_folder_counts[part] >= MAX_SMALL_FOLDERS
    }
    if not to_compact:
        return rows, retained
    compacted_df = rows.unionByName(snapshot.read(table, to_compact)).hint("rebalance")
    return compacted_df, {
        name: size for name, size in retained.items() if name not in to_compact
    }

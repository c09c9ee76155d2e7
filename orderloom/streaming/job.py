"""Structured Streaming job runner that commits each micro-batch exactly once."""

import logging
import math
import threading
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.files import create_scratch_folder
from orderloom.functions.messages import decode_messages
from orderloom.operators.enrich import Lookups
from orderloom.operators.joins import estimated_bytes
from orderloom.operators.lineage import cached, materialize
from orderloom.schemas import EVENT
from orderloom.sinks.tables import Snapshot, Writes, empty_frame
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

log = logging.getLogger(__name__)

_PROGRESS = StructType().add("batch_id", "long").add("done", "long")


class CacheScope(ExitStack):
    """Context manager that keeps DataFrames cached until it is closed."""

    def hold(self, df: DataFrame) -> DataFrame:
        return df if df.is_cached else self.enter_context(cached(df))


class LookupCache:
    """Lazily caches a stream's lookup tables. A change to any of them invalidates the cache."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._caches = CacheScope()
        self._version: tuple | None = None
        self._shop: Shop | None = None

    def current(self, batch: Callable[[], DataFrame]) -> Lookups:
        if (version := self._workspace.lookups_version()) != self._version:
            self.release()
            self._version, self._shop = version, self._workspace.current_shop()
        return Lookups(self._shop, batch, self._caches.hold)

    def release(self) -> None:
        self._caches.close()
        self._version = None


@dataclass
class MicroBatch:
    """A micro-batch's input rows and the table snapshot taken before processing them."""

    id: int
    rows: DataFrame
    stored: Snapshot
    workspace: Workspace
    caches: CacheScope
    loaded: LookupCache
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    when_stored: list[Callable[[], object]] = field(default_factory=list)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache the DataFrame until this batch is committed."""
        return self.caches.hold(df)

    def lookups(self) -> Lookups:
        """Return the current lookup tables, with large ones filtered to this batch's keys."""
        return self.loaded.current(batch=lambda: self.cache(self.rows))


BatchHandler = Callable[[MicroBatch], Writes]


class StreamJob:
    """Streams the topic into one table set, storing the checkpoint alongside the tables."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self.workspace = workspace
        self.tables = workspace.tables(name)
        self._lookups = LookupCache(workspace)
        self._storing = threading.Lock()

    @property
    def position(self) -> str:
        return self.tables.snapshot().position

    def events(self, in_order: bool = False) -> DataFrame:
        """Return the decoded message stream. With `in_order`, offsets increase across batches."""
        return decode_messages(self.workspace.topic.stream(self.position, in_order))

    def run(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> Snapshot:
        """Run the stream on the configured schedule, committing the handler's writes per batch."""
        self.tables.expose(self.tables.snapshot())
        schedule = self.workspace.config.schedule
        interval = f"{round(schedule.trigger_seconds * 1000)} milliseconds"
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(lambda df, batch_id: self._deliver(df, batch_id, handler))
            .option("checkpointLocation", f"{self.position}/checkpoint")
            .trigger(
                **(
                    {"availableNow": True}
                    if schedule.drain
                    else {"processingTime": interval}
                )
            )
            .start()
        )
        log.info("stream into %s started: %s", self.tables.root, query.status)
        try:
            query.awaitTermination(
                None if schedule.drain else max(schedule.run_seconds, 0.001)
            )
        finally:
            query.stop()
            log.info("stream into %s stopped: %s", self.tables.root, query.status)
            # Wait for any in-flight batch, which commits atomically or not at all.
            with self._storing:
                self._lookups.release()

        snapshot = self.tables.snapshot()
        # If no messages have arrived yet, commit an empty batch so the tables exist for readers.
        return (
            snapshot
            if snapshot.batch_id >= 0
            else self.store_without_batch(handler, stream.schema)
        )

    def run_in_order(self, stream: DataFrame, handler: BatchHandler) -> Snapshot:
        """Like `run`, for streams from `events(in_order=True)` that retain `event_offset`.

        An ordered stream delivers its entire backlog in one batch. The batch is split into offset
        ranges within the topic's message limit, and each range is committed with its end offset.
        """
        spark = self.workspace.spark
        topic = self.workspace.config.topic
        cores = spark.sparkContext.defaultParallelism

        def process_offset_ranges(batch: MicroBatch) -> Writes:
            if estimated_bytes(batch.rows) <= topic.bytes_per_batch(cores):
                return handler(batch)
            folder = create_scratch_folder(spark)
            snapshot = batch.stored
            offset = F.col("event_offset")
            batch.caches.callback(folder.remove)
            pending = materialize(batch.rows, folder)
            for progress in snapshot.read_or_empty("progress", _PROGRESS).collect():
                pending = (
                    pending.filter(offset > progress.done)
                    if progress.batch_id == batch.id
                    else pending
                )

            num_ranges = math.ceil(pending.count() / topic.messages_per_batch(cores))
            quantiles = [i / num_ranges for i in range(1, num_ranges)]
            for end in (
                pending.agg(F.percentile_approx(offset, quantiles)).first()[0]
                if quantiles
                else ()
            ):
                with CacheScope() as caches:
                    range_df = pending.filter(offset <= end)
                    writes = handler(
                        replace(batch, rows=range_df, stored=snapshot, caches=caches)
                    )
                    progress = spark.range(1, numPartitions=1).select(
                        F.lit(batch.id), F.lit(end)
                    )
                    writes |= Writes(
                        replace={"progress": progress.toDF(*_PROGRESS.names)}
                    )
                    snapshot = self.tables.commit(writes, on=snapshot)
                pending = pending.filter(offset > end)
            batch.stored = snapshot
            return handler(replace(batch, rows=pending))

        return self.run(stream, process_offset_ranges)

    def store_without_batch(
        self, handler: BatchHandler, schema: StructType = EVENT
    ) -> Snapshot:
        """Run `handler` on an empty batch and commit its writes without advancing the stream."""
        snapshot = self.tables.snapshot()
        empty_df = empty_frame(self.workspace.spark, schema)
        try:
            return self._store(empty_df, snapshot.batch_id, snapshot, handler)
        finally:
            self._lookups.release()

    def _deliver(self, df: DataFrame, batch_id: int, handler: BatchHandler) -> None:
        snapshot = self.tables.snapshot()
        if batch_id > snapshot.batch_id:
            self._store(df, batch_id, snapshot, handler)
            log.info("batch %d stored in %s", batch_id, self.tables.root)
        else:
            # A replayed batch must still be evaluated for the state store to advance.
            df.write.format("noop").mode("append").save()
            log.info("batch %d was already stored in %s", batch_id, self.tables.root)

    def _store(
        self, df: DataFrame, batch_id: int, snapshot: Snapshot, handler: BatchHandler
    ) -> Snapshot:
        with self._storing, CacheScope() as caches:
            batch = MicroBatch(
                batch_id, df, snapshot, self.workspace, caches, self._lookups
            )
            writes = handler(batch)
            snapshot = self.tables.commit(writes, on=batch.stored, batch_id=batch_id)
            for callback in batch.when_stored:
                callback()
        return snapshot

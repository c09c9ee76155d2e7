"""The order topic, backed by Kafka or by a log of Parquet files.

Both backends return messages as `event_offset`, `event_time` and `value`. A stream is opened with
a `checkpoint_dir`, a durable folder owned by its consumer.
"""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.config import TopicConfig
from orderloom.schemas import MESSAGES

# Kafka offsets are per partition. Interleaving makes them unique across the topic.
MAX_KAFKA_PARTITIONS = 1 << 14

# Logs in this size range are repartitioned: they benefit from parallel decoding, but may have too
# few row groups to use all cores.
MIN_REPARTITION_LOG_BYTES = 1 << 20
MAX_REPARTITION_BYTES_PER_CORE = 16 << 20

# By default, a file stream ignores files over a week older than the newest one it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

SortKeys = Sequence[Column | str]


def stream_path(path: str) -> str:
    """Return a glob matching only `path`. Spark streams globs and folders, but not single files."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "event_offset"
        ),
        F.col("timestamp").alias("event_time"),
        "value",
    )


def to_kafka_records(
    df: DataFrame,
    value: Column,
    order_by: SortKeys,
    partition_key: str,
    partitions: int,
) -> DataFrame:
    """Build keyless Kafka records so that each task writes to one Kafka partition, in order.

    With the producer's default partitioner, tasks would share partitions and their messages would
    interleave. Rows are hash-partitioned rather than range-partitioned, so that event time advances
    evenly across partitions. Rows with the same `partition_key` go to the same partition, where
    the highest offset identifies the latest one.
    """
    sorted_df = df.repartition(partitions, partition_key).sortWithinPartitions(
        *order_by
    )
    return sorted_df.select(
        value.alias("value"), F.spark_partition_id().alias("partition")
    )


class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, settings: TopicConfig) -> None:
        self._spark = spark
        self._settings = settings
        self._cores = spark.sparkContext.defaultParallelism
        self._cluster = {
            **settings.kafka_options,
            "kafka.bootstrap.servers": settings.kafka_servers,
        }

    def stream_options(self) -> dict[str, str]:
        return {
            **self._cluster,
            "subscribe": self._settings.name,
            "startingOffsets": self._settings.start_from,
            "maxOffsetsPerTrigger": str(self._settings.messages_per_batch(self._cores)),
            "minPartitions": str(self._cores),
        }

    def read(self, **options: str) -> DataFrame:
        reader = self._spark.read.format("kafka").options(**self._cluster, **options)
        return from_kafka_records(
            reader.option("subscribe", self._settings.name).load()
        )

    def stream(self, checkpoint_dir: str, preserve_order: bool = False) -> DataFrame:
        """Read the topic as a stream.

        Both arguments are unused: Spark checkpoints the starting offsets itself, and Kafka
        guarantees ordering within a partition.
        """
        reader = self._spark.readStream.format("kafka").options(**self.stream_options())
        return from_kafka_records(reader.load())

    def publish(self, df: DataFrame, value: Column, order_by: SortKeys) -> DataFrame:
        """Publish each row's `value`, and return all messages added since publishing started.

        Kafka writes from a failed task cannot be rolled back, so task retries produce duplicates.
        """
        if not (partitions := self._settings.kafka_partitions):
            raise ValueError(
                "publishing needs topic.kafka_partitions, the topic's partition count"
            )
        records_df = to_kafka_records(df, value, order_by, "order_id", partitions)
        started_ms = str(int(time.time() * 1000))
        records_df.write.format("kafka").options(
            **self._cluster, topic=self._settings.name
        ).save()
        return self.read(
            startingTimestamp=started_ms, startingOffsetsByTimestampStrategy="latest"
        )


class LogTopic:
    """A topic backed by an append-only log of Parquet files with increasing offsets."""

    def __init__(self, spark: SparkSession, settings: TopicConfig, path: str) -> None:
        self._spark = spark
        self._settings = settings
        self._cores = spark.sparkContext.defaultParallelism
        self._path = path

    def read(self) -> DataFrame:
        return self._on_all_cores(self._log())

    def stream(self, checkpoint_dir: str, preserve_order: bool = False) -> DataFrame:
        """Stream the log's files in place as they arrive.

        Files that arrive together have no defined order. With `preserve_order`, each micro-batch
        therefore reads all available files instead of being limited by size.
        """
        reader = self._spark.readStream.schema(MESSAGES).options(**ALL_FILES_OPTIONS)
        if not preserve_order:
            max_bytes = self._settings.bytes_per_batch(self._cores)
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        messages_df = reader.parquet(stream_path(self._path))
        return self._on_all_cores(
            _filter_after_offset(messages_df, self._start(checkpoint_dir))
        )

    def publish(self, df: DataFrame, value: Column, order_by: SortKeys) -> DataFrame:
        """Append each row's `value` with increasing offsets, and return the appended messages."""
        last_offset = _last_offset(self._log())
        next_offset = 0 if last_offset is None else last_offset + 1
        messages_df = df.orderBy(*order_by).select(
            (F.monotonically_increasing_id() + next_offset).alias("event_offset"),
            F.current_timestamp().alias("event_time"),
            value.alias("value"),
        )
        messages_df.write.mode("append").parquet(self._path)
        return _filter_after_offset(self._log(), last_offset)

    def _log(self) -> DataFrame:
        return self._spark.read.schema(MESSAGES).parquet(self._path)

    def _on_all_cores(self, messages_df: DataFrame) -> DataFrame:
        size_bytes = files.get_size_bytes(self._spark, self._path)
        if (
            MIN_REPARTITION_LOG_BYTES
            <= size_bytes
            <= MAX_REPARTITION_BYTES_PER_CORE * self._cores
        ):
            return messages_df.repartition(self._cores, "event_offset")
        return messages_df

    def _start(self, checkpoint_dir: str) -> int | None:
        """Return the consumer's exclusive start offset, persisted on its first run and then reused."""

        def resolve_start_offset() -> dict:
            skip_backlog = self._settings.start_from == "latest"
            return {"after": _last_offset(self._log()) if skip_backlog else None}

        return files.Journal(self._spark, f"{checkpoint_dir}/start").decide_once(
            resolve_start_offset
        )["after"]


def _last_offset(messages_df: DataFrame) -> int | None:
    return messages_df.agg(F.max("event_offset")).first()[0]


def _filter_after_offset(messages_df: DataFrame, offset: int | None) -> DataFrame:
    return (
        messages_df
        if offset is None
        else messages_df.filter(F.col("event_offset") > offset)
    )

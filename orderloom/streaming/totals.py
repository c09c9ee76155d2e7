"""Helpers for incrementally maintaining streaming aggregates.

Spark disables adaptive query execution for stateful streams and shuffles the entire static side of
a join on every trigger. Lookups are therefore joined inside the micro-batch, where they can be
filtered to its keys and skew is handled. The batch's totals are then added to the stored totals.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.operators.joins import join_null_safe, filter_to_batch_keys
from orderloom.sinks.tables import Writes
from orderloom.streaming.job import MicroBatch, StreamJob

TOTALS = "totals"
COUNTED_IDS = "counted_ids"


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires `update` mode.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its first-seen and last-seen batches are the same.
    """
    flagged = (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
    )
    return flagged.filter("_is_new").drop("_is_new")


def add_to_totals(
    batch: MicroBatch, keys: Sequence[str], *increments: DataFrame, table: str = TOTALS
) -> DataFrame:
    """Return the stored totals merged with `increments`, summing all non-key columns by `keys`."""
    updates = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), increments
    )
    existing = batch.stored.read_or_empty(table, updates.schema).select(
        *updates.columns
    )
    measure_columns = [column for column in updates.columns if column not in keys]
    return (
        updates.union(existing)
        .groupBy(*keys)
        .agg(*measures.sum_columns(*measure_columns))
    )


def count_new_ids(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Mapping[str, Column],
    table: str = COUNTED_IDS,
) -> tuple[DataFrame, Writes]:
    """Return the batch's increments to exact distinct counts and the write that persists new IDs.

    `id_columns` maps each output column to the ID to count. Groups with no new IDs are omitted.
    """
    ids = df.select(*keys, *(column.alias(name) for name, column in id_columns.items()))
    new_ids = (
        ids.unpivot(list(keys), list(id_columns), "counter", "id")
        .dropna(subset="id")
        .distinct()
    )
    new_ids = batch.cache(new_ids.withColumn("hash", F.xxhash64(*new_ids.columns)))
    if table in batch.stored:
        seen_ids = filter_to_batch_keys(batch.stored.read(table), new_ids, "hash")
        new_ids = batch.cache(
            join_null_safe(new_ids, seen_ids, new_ids.columns, "left_anti")
        )
    counts = new_ids.groupBy(*keys).agg(
        *(F.count_if(F.col("counter") == n).alias(n) for n in id_columns)
    )
    return counts, Writes(append={table: new_ids}, looked_up_by={table: "hash"})


def maintain_totals(
    job: StreamJob,
    stream: DataFrame,
    keys: Sequence[str],
    aggregate_batch: Callable[[MicroBatch], DataFrame],
    derive: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> DataFrame:
    """Incrementally update a table of additive totals and return it once the stream stops.

    `aggregate_batch` computes a batch's totals. `derive` adds derived columns such as means or
    ranks. The table is overwritten on every batch, so `keys` must have low cardinality.
    """

    def process_batch(batch: MicroBatch) -> Writes:
        return Writes(
            replace={TOTALS: derive(add_to_totals(batch, keys, aggregate_batch(batch)))}
        )

    return job.run(stream, process_batch, output_mode="update").read(TOTALS)

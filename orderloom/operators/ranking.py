"""Distributed ranking and running totals that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import max_salt_buckets, lookup_join
from orderloom.operators.lineage import materialize
from orderloom.session import shuffle_partitions

Ordering = Sequence[Column | str]

_NUMBERS_PER_BLOCK = 1024


def top_n(
    df: DataFrame, n: int, order_by: Ordering, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows, overall or per group, with a 1-based `rank` column.

    Spark applies the limit within each input partition before the shuffle.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    return top_n(df, 1, order_by, per=keys).drop("rank")


def running_totals(
    df: DataFrame, order_by: Ordering, totals: Mapping[str, Column]
) -> DataFrame:
    """Add global running sums; `order_by` must have no ties. Summing ones gives row numbers.

    Range partition boundaries come from a sample and can change on recomputation, so the
    partitioned data is materialized before use.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    totals_df = running_totals_by_range(
        materialize(partitioned_df), (), "_range", order_by, totals
    )
    return totals_df.drop("_range")


def row_number_by_group(
    df: DataFrame, group_col: str, order_by: Ordering, output_col: str
) -> DataFrame:
    """Add `row_number` within non-null groups too large for a task; `order_by` must have no ties."""
    numbered_df = materialize(
        running_totals(df, [group_col, *order_by], {output_col: F.lit(1)})
    )
    offsets = materialize(
        numbered_df.groupBy(group_col).agg((F.min(output_col) - 1).alias("_before"))
    )
    joined_df = lookup_join(numbered_df, offsets, group_col)
    return joined_df.withColumn(output_col, F.col(output_col) - F.col("_before")).drop(
        "_before"
    )


def running_totals_by_range(
    df: DataFrame,
    per: Sequence[str],
    ranges: str,
    order_by: Ordering,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running sums within each non-null `per` group; tied rows get the same total.

    `ranges` names a column that must be non-decreasing along `order_by`. Each range of a group is
    summed independently, then offset by the totals of the preceding ranges. Only those totals, one
    row per range, are shuffled to a single task.
    """
    partition_cols = [*per, ranges]
    offset_cols = {name: f"_before_{name}" for name in totals}
    preceding_window = (
        Window.partitionBy(*per)
        .orderBy(ranges)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*partition_cols)
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in totals.items()))
        .withColumns(
            {
                c: F.coalesce(F.sum(c).over(preceding_window), F.lit(0))
                for c in offset_cols.values()
            }
        )
    )
    range_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_sums = {
        name: F.col(offset_cols[name]) + F.sum(v).over(range_window)
        for name, v in totals.items()
    }
    return (
        df.join(offsets, partition_cols)
        .withColumns(running_sums)
        .drop(*offset_cols.values())
    )


def running_maximum(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of `value_col` along numeric `order_col`, using range buckets."""
    bucketed_df = df.withColumn("_range", range_bucket(df, F.col(order_col)))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_maxima = bucketed_df.groupBy("_range").agg(F.max(value_col).alias("_before"))
    preceding_maxima = range_maxima.withColumn(
        "_before", F.max("_before").over(preceding_window)
    )
    local_max = F.max(value_col).over(Window.partitionBy("_range").orderBy(order_col))
    running_max = F.greatest("_before", local_max).alias(output_col)
    return bucketed_df.join(preceding_maxima, "_range").select(*df.columns, running_max)


def number_runs(
    df: DataFrame, order_col: str, key: Column, output_col: str
) -> DataFrame:
    """Number runs of equal `key` from 1 along a unique numeric `order_col`, using range buckets."""
    # Wrap the key in a struct to distinguish a null key from the null `lag` gives the first row.
    key_struct = F.struct(key.alias("key"))
    bucketed_df = df.withColumns(
        {"_range": range_bucket(df, F.col(order_col)), "_key": key_struct}
    )
    range_window = Window.partitionBy("_range").orderBy(order_col)
    global_window = Window.orderBy("_range")
    flagged_df = bucketed_df.withColumn(
        "_starts", ~F.lag("_key").over(range_window).eqNullSafe(F.col("_key"))
    )
    range_stats = flagged_df.groupBy("_range").agg(
        F.count_if("_starts").alias("runs"),
        F.min_by("_key", order_col).alias("first"),
        F.max_by("_key", order_col).alias("last"),
    )
    continues_run = (
        F.lag("last").over(global_window).eqNullSafe(F.col("first")).cast("int")
    )
    offsets = range_stats.withColumn("new", F.col("runs") - continues_run).select(
        "_range", (F.sum("new").over(global_window) - F.col("runs")).alias("_before")
    )
    numbered_df = flagged_df.withColumn(
        output_col, F.count_if("_starts").over(range_window)
    )
    run_number = (F.col("_before") + F.col(output_col)).alias(output_col)
    return numbered_df.join(offsets, "_range").select(*df.columns, run_number)


def range_bucket(df: DataFrame, position: Column) -> Column:
    """Return the 1-based equal-width bucket of a numeric `position` within its range in `df`."""
    min_value, max_value = df.agg(F.min(position), F.max(position)).first()
    if min_value is None:
        return F.lit(1)
    bucket_width = (max_value - min_value) // max_salt_buckets(df) + 1
    return (
        F.floor((F.greatest(position, F.lit(min_value)) - min_value) / bucket_width) + 1
    )


def replicate_rows(df: DataFrame, num_copies: Column, output_col: str) -> DataFrame:
    """Repeat each row `num_copies` times (must be positive), with a 1-based index in `output_col`.

    Copies are generated in repartitioned blocks, so a row with a huge count is spread across tasks.
    """
    block_starts = F.sequence(F.lit(1), "_last", F.lit(_NUMBERS_PER_BLOCK))
    blocks = df.withColumn("_last", num_copies).withColumn(
        "_first", F.explode(block_starts)
    )
    partitioned_df = blocks.repartition(
        shuffle_partitions(df.sparkSession), *blocks.columns
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + _NUMBERS_PER_BLOCK - 1, "_last")
    )
    return partitioned_df.withColumn(output_col, F.explode(indices)).drop(
        "_first", "_last"
    )

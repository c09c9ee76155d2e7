"""Exact quantiles from value counts. Unlike sketch estimates, they do not depend on partitioning.

Values are cast to single precision and ties are aggregated before the shuffle. Each range bucket
then has at most 12,000 distinct values, and each group at most 300,000 buckets, regardless of size.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.runtime import store
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import running_totals_by_range

_BUCKETS_PER_DOUBLING = 1024


class Quantile(NamedTuple):
    """The smallest value whose cumulative fraction of the rows matching `among` reaches `share`."""

    share: float
    among: Column


def exact_quantiles(
    df: DataFrame, group_col: str, value: Column, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Return one row per non-null `group_col`, with a column for each named quantile of `value`.

    Null and non-positive values are ignored. A quantile with no matching rows is null, and groups
    with no valid values are omitted.
    """
    if not all(0 <= quantile.share <= 1 for quantile in quantiles.values()):
        raise ValueError("a quantile's share must be between 0 and 1")
    counts = store(
        df.groupBy(group_col, value.cast("float").cast("double").alias("_value"))
        .agg(
            *(
                F.count_if(quantile.among).alias(name)
                for name, quantile in quantiles.items()
            )
        )
        .filter(F.col(group_col).isNotNull() & (F.col("_value") > 0))
    )
    totals = counts.groupBy(group_col).agg(
        *(F.sum(name).alias(f"_all_{name}") for name in quantiles)
    )
    bucketed = counts.withColumn(
        "_range", F.floor(F.log2("_value") * _BUCKETS_PER_DOUBLING)
    )
    sum_cols = {f"_up_to_{name}": F.col(name) for name in quantiles}
    cumulative = running_totals_by_range(
        bucketed, [group_col], "_range", ["_value"], sum_cols
    )

    def compute_quantile(name: str) -> Column:
        reaches_quantile = (
            F.try_divide(f"_up_to_{name}", f"_all_{name}") >= quantiles[name].share
        )
        return F.min(
            F.when(reaches_quantile & (F.col(name) > 0), F.col("_value"))
        ).alias(name)

    return (
        lookup_join(cumulative, totals, group_col, origin=counts)
        .groupBy(group_col)
        .agg(*map(compute_quantile, quantiles))
    )

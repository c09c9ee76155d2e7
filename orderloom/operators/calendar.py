"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    first_day: Column,
    last_day: Column,
) -> DataFrame:
    """Fill each series' missing dates from `first_day` to `last_day` with zero counts.

    `daily_df` must have one row per key and date, all within that range; its other columns are
    counts. Each row is exploded over the dates up to the next row, avoiding a calendar table join.
    """
    count_cols = [
        column for column in daily_df.columns if column not in (*keys, date_col)
    ]
    window = Window.partitionBy(*keys).orderBy(date_col)
    bounded_df = daily_df.withColumns({"_first": first_day, "_last": last_day})
    date_ranges = bounded_df.withColumns(
        {
            "_from": F.when(
                F.lag(date_col).over(window).isNull(), F.col("_first")
            ).otherwise(F.col(date_col)),
            "_to": F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), "_last"),
        }
    )
    exploded_df = date_ranges.withColumn("_day", F.explode(F.sequence("_from", "_to")))
    is_observed = F.col("_day") == F.col(date_col)
    return exploded_df.select(
        *keys,
        F.col("_day").alias(date_col),
        *(
            F.when(is_observed, F.col(column)).otherwise(0).alias(column)
            for column in count_cols
        ),
    )

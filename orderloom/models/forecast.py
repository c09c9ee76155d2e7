"""Forecast daily orders per state."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.models.common import save_evaluation
from orderloom.operators.calendar import fill_days
from orderloom.operators.joins import join_null_safe
from orderloom.operators.lineage import materialize
from orderloom.plans.reports.trends import daily_orders_per_state
from orderloom.workspace import Workspace

FORECAST_FROM = date(2024, 12, 4)
HORIZON_DAYS = 28

# Half-life of the exponential decay applied to orders when computing each state's share.
SHARE_HALF_LIFE_DAYS = 365


def forecast_daily_orders(
    spark: SparkSession, source: Source, start: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual daily orders per state for the four weeks from `start`.

    Most states have too few orders to model individually, so the shop total is forecast as a
    linear trend times a weekday factor, fitted on data before `start`, and allocated by state
    share. Saves the squared error of the forecast and of a baseline using each state's daily mean.
    """
    workspace = Workspace(spark, source)
    daily_df = materialize(daily_orders_per_state(workspace.shop))
    history = daily_df.filter(F.col("order_date") < start)
    first_day = history.agg(F.min("order_date")).scalar()

    weighted_orders = F.col("orders") * F.pow(
        2.0, _day_number(start) / SHARE_HALF_LIFE_DAYS
    )
    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(HORIZON_DAYS - 1)))
    state_shares = (
        history.groupBy("customer_state")
        .agg(F.sum("orders").alias("orders"), F.sum(weighted_orders).alias("recent"))
        .select(
            "customer_state",
            F.try_divide("recent", F.sum("recent").over(Window.partitionBy())).alias(
                "share"
            ),
            (F.col("orders") / F.datediff(F.lit(start), first_day)).alias("baseline"),
        )
        .withColumn("order_date", F.explode(horizon))
        .withColumn("weekday", F.weekday("order_date"))
    )
    expected_orders = F.col("share") * F.coalesce("factor", F.lit(1.0)) * _trend(start)
    forecast = F.round(F.coalesce(expected_orders, "baseline"), 4)
    horizon_df = state_shares.join(
        _fit_trend_and_seasonality(history, first_day, start), "weekday", "left"
    )
    forecast_df = join_null_safe(
        horizon_df, daily_df, ["customer_state", "order_date"], "left"
    ).select(
        "customer_state",
        "order_date",
        F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        forecast.alias("forecast_orders"),
        "baseline",
    )

    stored_df = workspace.tables("order_forecast").store("forecast", forecast_df)
    metric_exprs = [
        F.sum(F.pow(F.col("actual_orders") - F.col(pred_col), 2)).alias(name)
        for pred_col, name in (
            ("forecast_orders", "squared_error"),
            ("baseline", "baseline_error"),
        )
    ]
    save_evaluation(workspace, "order_forecast", stored_df.agg(*metric_exprs))
    return stored_df.drop("baseline")


def _fit_trend_and_seasonality(
    history: DataFrame, first_day: Column, start: date
) -> DataFrame:
    """Return the shop-wide linear trend and a multiplicative seasonal factor for each weekday."""
    totals = history.groupBy("order_date").agg(*measures.sum_columns("orders"))
    filled_df = fill_days(
        totals, [], "order_date", first_day, F.lit(start - timedelta(1))
    )
    global_window = Window.partitionBy()
    coefficients = {
        "level": F.regr_intercept("orders", _day_number(start)).over(global_window),
        "slope": F.regr_slope("orders", _day_number(start)).over(global_window),
    }
    # Cap outliers such as sale days so that they do not distort the weekday factors.
    capped_orders = F.least("orders", 2 * _trend(start) + 3)
    return (
        filled_df.withColumns(coefficients)
        .groupBy(F.weekday("order_date").alias("weekday"), *coefficients)
        .agg(F.try_divide(F.sum(capped_orders), F.sum(_trend(start))).alias("factor"))
    )


def _day_number(start: date) -> Column:
    return F.datediff("order_date", F.lit(start))


def _trend(start: date) -> Column:
    trend = F.col("level") + F.col("slope") * _day_number(start)
    return F.when(trend < 0, 0.0).otherwise(trend)

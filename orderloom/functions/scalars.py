"""Scalar expressions for scores, amounts, dates and location names. Dates assume a UTC session."""

import unicodedata
from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schemas import DELIVERED, ESTIMATED_DELIVERY, PURCHASED_AT

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Dashboard dayparts and their inclusive hour ranges.
DAYPARTS = {
    "Dawn": (0, 6),
    "Morning": (7, 12),
    "Afternoon": (13, 18),
    "Night": (19, 23),
}

# Reviews scoring at or below this threshold count as negative.
LOW_SCORE = 2

# Orders with these statuses will never be delivered.
CLOSED_STATUSES = ("canceled", "unavailable")

_DECIMAL_PATTERN = r"\A *([+-]?\d+)(?:\.\d*)? *\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_score(text: Column) -> Column:
    """Parse the integer part of a plain decimal such as ` 4 ` or `4.5`; null for anything else."""
    return F.nullif(F.regexp_extract(text, _DECIMAL_PATTERN, 1), F.lit("")).try_cast(
        "int"
    )


def parse_time(text: Column) -> Column:
    """A valid `yyyy-MM-dd HH:mm:ss` in UTC; null for any other shape or an impossible date."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def is_member(column: str, values: Collection) -> Column:
    """Like `isin`, except that `None` in `values` matches null."""
    matches_value = F.col(column).isin([value for value in values if value is not None])
    return matches_value | F.col(column).isNull() if None in values else matches_value


def has_status(*statuses: str) -> Column:
    """Match the order status case-insensitively against lowercase `statuses`; false for null."""
    return F.coalesce(F.lower("order_status").isin(*statuses), F.lit(False))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since aggregates skip nulls but NaN propagates through sums."""
    return F.when(~F.isnan(number), number)


def finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def amount() -> Column:
    """Return the line total (price plus freight); null if either value is missing."""
    return nan_to_null(
        F.col("price").cast("double") + F.col("freight_value").cast("double")
    )


def total_price() -> Column:
    """Compute `amount` in 32-bit floats to match the serving table."""
    return nan_to_null(
        F.col("price").cast("float") + F.col("freight_value").cast("float")
    )


def cents(money: Column) -> Column:
    """Convert to integer cents, rounding half away from zero; null for non-finite values."""
    return (finite_or_null(money).cast("decimal(30,2)") * 100).cast("bigint")


def purchase_date() -> Column:
    return F.to_date(PURCHASED_AT)


def purchase_month() -> Column:
    return F.trunc(purchase_date(), "month")


def delivery_days(purchased_at_col: str = PURCHASED_AT) -> Column:
    """Return the calendar days from purchase to delivery, ignoring the time of day."""
    return F.datediff(DELIVERED, purchased_at_col)


def delay_days() -> Column:
    """Return the calendar days from estimated to actual delivery; negative if early."""
    return F.datediff(DELIVERED, ESTIMATED_DELIVERY)


def daypart(hour: Column) -> Column:
    return F.coalesce(
        *(F.when(hour.between(*hours), name) for name, hours in DAYPARTS.items())
    )


def fold_text(text: Column) -> Column:
    """Lowercase text and strip accents, regardless of its Unicode normalization form.

    Spark collations can compare text this way but cannot return the folded form, so this is the
    library's only Python UDF. Apply it to distinct names, not to fact rows. The UDF is nested so
    that it is pickled by value and executors do not need the package installed.
    """

    def fold(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()

    @F.pandas_udf("string")
    def fold_names(names: pd.Series) -> pd.Series:
        folded = {name: fold(name) for name in names.dropna().unique()}
        return names.map(folded.get, na_action="ignore")

    return fold_names(text)

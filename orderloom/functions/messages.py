"""The wire format of order messages: one UTF-8 JSON object per order item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from orderloom.functions.scalars import TIME_FORMAT, finite_or_null, parse_time
from orderloom.schemas import EVENT, ITEMS, ORDERS

# Message fields, typed as in the source exports.
_EXPORT_FIELDS = {field.name: field for field in (*ORDERS, *ITEMS)}
_PRODUCER_SCHEMA = StructType([_EXPORT_FIELDS[name] for name in EVENT.names])
_PRODUCER_JSON_OPTIONS = {
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

# Read all fields except the amounts as strings first, so each can be validated independently.
_CONSUMER_SCHEMA = StructType(
    [
        f if f.dataType == FloatType() else StructField(f.name, StringType())
        for f in EVENT
    ]
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match an unquoted NaN, skipping quoted strings and capturing all text since the previous match.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
_JSON_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d{1,2})?\z"
_SIMPLE_INTEGER_PATTERN = r"\A[1-9]\d*(\.0)?\z"
_END_SENTINEL = "end of message 5f1c0b7e"


def encode_message() -> Column:
    """Serialize an exported order line. Missing values are omitted, never sent as strings."""
    amount_cols = {"price", "freight_value"}
    fields = [
        finite_or_null(F.col(c)).alias(c) if c in amount_cols else c
        for c in EVENT.names
    ]
    return F.to_json(F.struct(*fields), _PRODUCER_JSON_OPTIONS).cast("binary")


def decode_with_producer_schema(value: Column) -> Column:
    """Deserialize to a struct with the source types; the exact inverse of `encode_message`."""
    return F.from_json(value.cast("string"), _PRODUCER_SCHEMA, _PRODUCER_JSON_OPTIONS)


def decode_messages(df: DataFrame) -> DataFrame:
    """Parse `value` in a batch or streaming DataFrame, adding `readable` and eleven typed fields.

    A message is readable if it is exactly one complete UTF-8 JSON object. Unquoted `NaN` is
    accepted because producers use it for missing values. An invalid field becomes null without
    affecting the others; all fields of an unreadable message are null.
    """
    # A generator blocks predicate pushdown, so filters do not each re-evaluate the JSON parse.
    parsed_df = df.withColumn(
        "_objects", F.explode(F.array(_parse_with_sentinel("value")))
    )
    objects = F.col("_objects")
    is_single_object = (F.size(objects) == 2) & (
        F.get(objects, 1)["order_id"] == _END_SENTINEL
    )
    payload = F.col("_payload")
    return parsed_df.withColumn(
        "_payload", F.when(is_single_object, F.get(objects, 0))
    ).select(
        *df.columns,
        payload.isNotNull().alias("readable"),
        *(_cast_field(payload[field.name], field).alias(field.name) for field in EVENT),
    )


def _parse_with_sentinel(value_col: str) -> Column:
    """Parse `[message, sentinel]` to detect trailing text, which `from_json` otherwise ignores."""
    text = F.col(value_col).cast("string")
    without_nan = F.regexp_replace(text, _UNQUOTED_NAN_PATTERN, "$1null")
    strict_json = F.when(text.contains("NaN"), without_nan).otherwise(text)
    json_array = F.concat(
        F.lit("["), strict_json, F.lit(f',{{"order_id":"{_END_SENTINEL}"}}]')
    )
    return F.from_json(
        F.when(F.is_valid_utf8(text), json_array),
        ArrayType(_CONSUMER_SCHEMA),
        _STRICT_JSON_OPTIONS,
    )


def _cast_field(raw: Column, field: StructField) -> Column:
    if field.name == "order_item_id":
        return _normalize_integer(raw)
    if field.dataType == TimestampType():
        return parse_time(raw)
    if field.dataType == StringType():
        return F.when(raw != "NaN", raw)
    return raw


def _normalize_integer(text: Column) -> Column:
    """Normalize an integer string to plain digits. Only rare forms like `1e2` need arithmetic."""
    number = F.when(text.rlike(_JSON_NUMBER_PATTERN), text).try_cast("decimal(38,18)")
    fast_path = F.when(
        text.rlike(_SIMPLE_INTEGER_PATTERN), F.substring_index(text, ".", 1)
    )
    return fast_path.when(number == F.floor(number), F.floor(number).cast("string"))

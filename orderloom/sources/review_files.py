"""Read and parse landed review files, which are loaded as one row of raw CSV text per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.csv_text import csv_fields, csv_records
from orderloom.functions.scalars import parse_score, parse_time

# The fields of a record, by position.
FIELDS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment",
    "review_answer_timestamp",
)


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder into a DataFrame with the `review_files` schema."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path", "modificationTime").alias("file_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").alias("landed_at"),
            F.col("content").cast("string").alias("content"),
        )
    )


def parse_review_files(files_df: DataFrame) -> DataFrame:
    """Parse each non-header record into a typed row. Invalid records get a rejection `reason`."""
    records_df = files_df.select(
        "file_id",
        "landed_at",
        F.posexplode(csv_records(F.col("content"))).alias("record_no", "record"),
    ).filter(F.col("record_no") > 0)
    # The explode is an optimizer barrier: each record is split once, regardless of later filters.
    fields_df = records_df.withColumn(
        "fields", F.explode(F.array(csv_fields(F.col("record"))))
    )
    raw_columns = {
        name: F.get("fields", position) for position, name in enumerate(FIELDS)
    }
    reason = F.when(F.size("fields") != len(FIELDS), "wrong_field_count").when(
        raw_columns["order_id"].isNull(), "no_order_id"
    )
    typed_columns = {
        **raw_columns,
        "review_score": parse_score(raw_columns["review_score"]),
        "review_answer_timestamp": parse_time(raw_columns["review_answer_timestamp"]),
        "reason": reason,
    }
    return fields_df.withColumns(typed_columns).drop("fields")


def accepted_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(F.col("reason").isNull()).select(
        "file_id", "landed_at", *FIELDS
    )


def rejected_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "record_no", "reason", "record"
    )

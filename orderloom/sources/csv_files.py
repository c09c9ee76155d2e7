"""Readers for CSV files with a header, selecting columns by name with explicit types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

# Quotes inside a quoted field are escaped by doubling; a backslash is a literal character.
DIALECT = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read the `schema` columns from a CSV file or folder, regardless of their header order.

    A missing column, a file with a different header or a value of the wrong type fails the job.
    Pass `multi_line=False` if fields never contain line breaks, which lets Spark split a large
    file across tasks.
    """
    options = _options(multi_line)
    reader = spark.read.options(**options).schema(
        _align_schema_to_header(spark, path, schema, options)
    )
    return reader.csv(path).select(*schema.names)


def csv_stream_reader(
    spark: SparkSession, path: str, schema: StructType
) -> DataStreamReader:
    """Return a stream reader for CSV files with the same header as those already at `path`."""
    options = _options(multi_line=True)
    reader = spark.readStream.format("csv").options(**options)
    return reader.schema(_align_schema_to_header(spark, path, schema, options))


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType, row_number_col: str
) -> DataFrame:
    """Like `read_csv`, but generate `row_number_col` in record order if the file lacks it."""
    if (
        row_number_col
        in spark.read.options(**DIALECT, multiLine="true").csv(path).columns
    ):
        return read_csv(spark, path, schema)
    df = read_csv(
        spark, path, StructType([f for f in schema if f.name != row_number_col])
    )
    return df.withColumn(row_number_col, F.monotonically_increasing_id() + 1).select(
        *schema.names
    )


def _options(multi_line: bool) -> dict[str, str]:
    strict_options = {"enforceSchema": "false", "mode": "FAILFAST"}
    return {
        **DIALECT,
        **strict_options,
        "multiLine": str(multi_line),
        "timeZone": "UTC",
    }


def _align_schema_to_header(
    spark: SparkSession, path: str, schema: StructType, options: dict
) -> StructType:
    header = spark.read.options(**options).csv(path).columns
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    declared_types = {field.name: field.dataType for field in schema}
    return StructType(
        [StructField(name, declared_types.get(name, StringType())) for name in header]
    )

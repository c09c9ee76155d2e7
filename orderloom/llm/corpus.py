"""Corpus table readers and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.session import configure, tune_shuffle_partitions

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

# A single file in this size range benefits from all cores, but may have only one row group,
# so it is repartitioned after reading.
_SINGLE_FILE_SIZE_RANGE = range(1 << 20, 128 << 20)


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    path = _path(corpus_dir, "documents")
    size_bytes = files.get_size_bytes(configure(spark), path)
    tune_shuffle_partitions(spark, lambda: size_bytes)
    documents = spark.read.parquet(path)
    if size_bytes in _SINGLE_FILE_SIZE_RANGE and len(documents.inputFiles()) == 1:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return configure(spark).read.parquet(_path(corpus_dir, "embeddings"))


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the `doc_id` of documents labelled as high quality and not flagged as toxic."""
    labels = spark.read.parquet(_path(corpus_dir, "labels"))
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def document_key(*content_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    return F.concat_ws(":", "doc_id", F.xxhash64(*content_columns)).alias("key")


def _path(corpus_dir: str, table: str) -> str:
    return f"{corpus_dir.rstrip('/')}/{table}.parquet"

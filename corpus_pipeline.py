"""Corpus pipeline: language ID, quality filtering, deduplication, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last return only the `documents` columns. Empty input produces empty output; each stage
documents how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import settings
from orderloom.llm.chunk_reuse import encode_documents
from orderloom.llm.corpus import (
    DOCUMENT_COLUMNS,
    document_key,
    read_documents,
    read_trusted_ids,
)
from orderloom.llm.language_id import learn_profiles, recognised_language
from orderloom.llm.mixing import mix_sources
from orderloom.llm.quality import classify_quality
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.operators.lineage import IterationCheckpointer
from orderloom.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages or contain no letters.

    A null `lang` is filled with the prediction. Duplicate rows and mixed-language texts are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    predicted_lang = recognised_language(
        spark, learn_profiles(docs), settings.MIN_LANGUAGE_SCORE
    )
    identified_df = docs.withColumn("answer", predicted_lang).filter(
        F.col("answer").isNotNull()
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "answer")).drop("answer")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or much higher surprisal than the trusted set in `labels`.

    The model is trained on all trusted documents. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    rejected_df = classify_quality(docs, read_trusted_ids(spark, sf_dir)).filter(
        ~F.col("kept")
    )
    keyed_df = docs.select("*", document_key("lang", "text"))
    return keyed_df.join(rejected_df.select("key").distinct(), "key", "left_anti").drop(
        "key"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Empty texts form one cluster."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.SIMHASH_RING)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target mixture weights, dropping those with no words.

    A null source or language is treated as a separate group.
    """
    with_domain_df = settings.with_domain(docs.select(*DOCUMENT_COLUMNS))
    return mix_sources(with_domain_df, settings.MIXTURE).select(*DOCUMENT_COLUMNS)


def encode_to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, packed token `ids` and `n_tokens` per row. Null text yields no tokens."""
    return encode_documents(docs).drop("reused_bytes")


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session("orderloom corpus pipeline"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

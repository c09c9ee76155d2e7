"""Queries that run each corpus operator with production settings, given a session and a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.llm import (
    backoff,
    chunk_reuse,
    language_id,
    line_rules,
    simhash,
    token_files,
)
from orderloom.llm.corpus import read_documents, read_embeddings, read_trusted_ids
from orderloom.llm.mixing import mix_sources
from orderloom.llm.quality import classify_quality
from orderloom.llm.settings import (
    END_OF_DOCUMENT,
    MIN_COSINE,
    MIXTURE,
    SHARDS,
    SHINGLE_WORDS,
    SIMHASH_RING,
    with_domain,
)
from orderloom.llm.sharding import assign_shards
from orderloom.llm.vectors import group_similar_vectors


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a stupid-backoff trigram model of the rest of the corpus."""
    return backoff.score_documents(read_documents(spark, folder))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_path = f"{files.create_scratch_folder(spark).path}/tokens"
    token_files.write_token_files(
        read_documents(spark, folder), output_path, END_OF_DOCUMENT
    )
    tokenized = token_files.read_token_documents(spark, output_path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a quarter of the corpus `held_out` from training."""
    documents = read_documents(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    profiles = language_id.learn_profiles(documents.filter(~held_out))
    prediction = language_id.predicted_language(spark, profiles)
    predicted = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("answer")
    )
    return predicted.select("doc_id", "held_out", "answer.*")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group same-label embeddings by cosine similarity and pick one representative per group."""
    return group_similar_vectors(read_embeddings(spark, folder), MIN_COSINE)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    Balancing by `bytes` recomputes all assignments when a shard is added, so `grown_shard` is null.
    """
    return assign_shards(read_documents(spark, folder), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents in the training mixture, once per epoch, with their leaf's budget."""
    mixed = mix_sources(with_domain(read_documents(spark, folder)), MIXTURE)
    return mixed.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "leaf_budget"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    documents = read_documents(spark, folder)
    groups = simhash.group_near_duplicates(documents, SHINGLE_WORDS, SIMHASH_RING)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded text."""
    encoded = chunk_reuse.encode_documents(read_documents(spark, folder), decode=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, filter result, and text without its source's boilerplate."""
    return line_rules.apply_line_rules(read_documents(spark, folder))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's filter result and perplexity under a model of trusted documents."""
    documents = read_documents(spark, folder)
    return classify_quality(documents, read_trusted_ids(spark, folder)).drop("key")

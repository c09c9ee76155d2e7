"""Quality rules: per-document text metrics, and removal of boilerplate lines within each host."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest

from orderloom.llm.arrays import Batches, rebatch_by_text_size
from orderloom.llm.corpus import document_key, sanitized_text
from orderloom.llm.runtime import passing_store, prepare_session, store
from orderloom.llm.words import Words
from orderloom.operators.joins import lookup_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE = string.whitespace.encode()
_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * len(string.digits))

_LINE_TYPE = pa.struct({"number": pa.int32(), "hash": pa.int64(), "words": pa.int32()})
_PROFILE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "host": pa.int64(),
        "content": pa.int64(),
        **dict.fromkeys(MEASURES, pa.int64()),
        "lines": pa.list_(_LINE_TYPE),
    }
)


@dataclass(frozen=True)
class LineRuleThresholds:
    """Thresholds for rejecting documents and detecting boilerplate lines.

    A line is boilerplate if it appears in more than `few_documents` of its host's documents,
    regardless of host size. Identical texts count once, so that exact duplicates are not emptied.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    few_documents: int = 3
    min_remaining_percent: int = 20


def apply_line_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: LineRuleThresholds = LineRuleThresholds(),
) -> DataFrame:
    """Compute metrics on `text`, remove per-host boilerplate, and flag passing rows as `kept`.

    Lines are compared after lowercasing, normalizing digits and collapsing whitespace. Blank lines
    are never removed. Null hosts are treated as one host, whose identical texts count as one
    document but are all returned. A null text has no words and fails. Returns `doc_id` and:

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
      that duplicate an earlier one) and `n_repeat_words` (words in repeated 8-grams);
    - `base_failed`: the text has too few words or too many repeated words;
    - `removed_lines` (zero-based line numbers), `remaining_words` and `clean_text`;
    - `kept`: the base checks pass, and enough words remain both by count and by percentage.
    """
    prepare_session(documents.sparkSession)
    texts = documents.select(
        "doc_id",
        sanitized_text(),
        document_key(host_col, "text"),
        F.xxhash64(host_col).alias("host"),
    )
    with passing_store() as store_temp:
        hashed = texts.drop("doc_id").withColumn("content", F.xxhash64("text"))
        raw_profiles = hashed.mapInArrow(
            _profile_documents, from_arrow_schema(_PROFILE_SCHEMA)
        )
        profiles = store_temp(raw_profiles.distinct())
        removals = _find_lines_to_remove(
            profiles, store_temp(_find_boilerplate(profiles, limits))
        )
        doc_stats = store(
            profiles.drop("host", "content", "lines").join(removals, "key", "left")
        )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    remaining_words = n_words - F.coalesce("removed_words", F.lit(0))
    too_few_remaining = remaining_words < F.greatest(
        F.lit(limits.min_words), n_words * limits.min_remaining_percent / 100
    )
    return _remove_lines(texts.join(doc_stats, "key", "left")).select(
        "doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        remaining_words.alias("remaining_words"),
        "clean_text",
    )


def _find_boilerplate(profiles: DataFrame, limits: LineRuleThresholds) -> DataFrame:
    """Return the `line` keys (host and line hash) found in too many of a host's distinct texts."""
    texts = profiles.select(
        "host", "content", F.array_distinct("lines.hash").alias("hashes")
    )
    line_hashes = texts.distinct().select("host", F.explode("hashes").alias("hash"))
    frequent = (
        line_hashes.groupBy("hash", "host")
        .count()
        .where(F.col("count") > limits.few_documents)
    )
    return frequent.select(
        F.xxhash64("host", "hash").alias("line"), F.lit(True).alias("is_removed")
    )


def _find_lines_to_remove(profiles: DataFrame, boilerplate: DataFrame) -> DataFrame:
    lines = profiles.select("key", "host", F.inline("lines"))
    lines = lines.select(
        "key", "number", "words", F.xxhash64("host", "hash").alias("line")
    )
    removed = lookup_join(lines, boilerplate, "line").where("is_removed")
    return removed.groupBy("key").agg(
        F.sort_array(F.collect_list("number")).alias("removed_lines"),
        F.sum("words").alias("removed_words"),
    )


def _remove_lines(df: DataFrame) -> DataFrame:
    lines = F.when(F.col("removed_lines").isNotNull(), F.split("text", "\n"))
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed_lines"
    )
    clean_text = F.array_join(
        F.transform(kept_indices, lambda index: F.get("lines", index)), "\n"
    )
    return df.withColumn("lines", lines).withColumn(
        "clean_text", F.coalesce(clean_text, "text")
    )


def _profile_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, texts = Words.of(batch["text"]), batch["text"].to_pylist()
        metrics = [
            words.lengths,
            *zip(*map(_compute_text_stats, texts)),
            _count_repeated_words(words),
        ]
        lines = [list(_hash_lines(text)) for text in texts]
        key_columns = [batch["key"], batch["host"], batch["content"]]
        yield pa.record_batch([*key_columns, *metrics, lines], schema=_PROFILE_SCHEMA)


def _compute_text_stats(text: str) -> tuple[int, int, int]:
    """Count the code points in words, the symbols, and the lines that duplicate an earlier one."""
    raw = text.encode()
    n_whitespace, n_symbols = (
        len(raw) - len(raw.translate(None, chars)) for chars in (_WHITESPACE, SYMBOLS)
    )
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(text) - n_whitespace, n_symbols, len(lines) - len(set(lines))


def _hash_lines(text: str) -> Iterator[tuple[int, int, int]]:
    for index, line in enumerate(
        text.lower().encode().translate(_DIGITS_TO_ZERO).split(b"\n")
    ):
        if words := line.split():
            yield index, int.from_bytes(
                xxh3_64_digest(b" ".join(words)), signed=True
            ), len(words)


def _count_repeated_words(words: Words) -> np.ndarray:
    *_, (ngrams, is_complete) = words.ngrams(
        REPEAT_WINDOW_WORDS, np.arange(len(words.lengths))
    )
    _, inverse, counts = np.unique(
        ngrams[is_complete], return_inverse=True, return_counts=True
    )
    end_positions = np.flatnonzero(is_complete)[counts[inverse] > 1]
    is_repeated = np.zeros(len(ngrams), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[end_positions - offset] = True
    return words.total(is_repeated).astype(np.int64)

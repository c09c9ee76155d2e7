"""Language identification by rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile ranks the most frequent character n-grams of a text or a language. The n-grams are one to
three characters long and are extracted from lowercased, space-padded runs of letters.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    Batches,
    positions_within_segments,
    rebatch_by_text_size,
)
from orderloom.llm.corpus import UNDETERMINED, sanitized_text
from orderloom.llm.runtime import prepare_session
from orderloom.operators.ranking import top_n

# All profiles are broadcast to every executor, so labels with higher cardinality are rejected.
MAX_LANGUAGES = 2000

# A text that mixes known languages matches no single profile, but most of its passages do.
PASSAGE_WORDS = 20
MIN_PASSAGE_SCORE = 0.5

# A profile with more distinct letters than this (e.g. Chinese) covers few of its language's
# n-grams, so even clean text scores low.
LARGE_SCRIPT_LETTERS = 128
MIN_LARGE_SCRIPT_SCORE = 0.1

_BLANK = ord(" ")
_BITS_PER_CHARACTER = sys.maxunicode.bit_length()


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles as parallel arrays: sorted `grams`, their language index (`owner`) and `rank`."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owner: np.ndarray
    rank: np.ndarray

    def closest(self, text: str) -> tuple[str, float]:
        """Return the closest language by out-of-place distance, and 1 - distance / max distance.

        Each n-gram in the text's profile adds the difference between its text and language ranks,
        or the profile size if the language lacks it. Ties are broken by language name.
        """
        ngrams, counts = np.unique(_extract_ngrams(text), return_counts=True)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        match_starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - match_starts
        text_rank = np.repeat(np.arange(len(profile)), match_counts)
        match_idx = match_starts[text_rank] + positions_within_segments(match_counts)
        match_scores = self.size - np.abs(text_rank - self.rank[match_idx])
        language_scores = np.bincount(
            self.owner[match_idx], match_scores, len(self.languages)
        )
        best_idx = language_scores.argmax()
        return self.languages[best_idx], language_scores[best_idx] / (
            self.size * len(profile)
        )

    def recognise(self, text: str, min_score: float) -> str | None:
        """Return the closest language if the text or most passages match a known one, else None."""
        language, score = self.closest(text)
        if score >= min_score or (
            score >= MIN_LARGE_SCRIPT_SCORE and self._is_large(language)
        ):
            return language
        words = text.split()
        starts = range(0, len(words), PASSAGE_WORDS)
        passages = [" ".join(words[start : start + PASSAGE_WORDS]) for start in starts]
        matched = [
            passage
            for passage in passages
            if self.closest(passage)[1] >= MIN_PASSAGE_SCORE
        ]
        return (
            language if 2 * sum(map(len, matched)) > sum(map(len, passages)) else None
        )

    def _is_large(self, language: str) -> bool:
        ngrams = self.grams[self.owner == self.languages.index(language)]
        return np.count_nonzero(ngrams <= sys.maxunicode) > LARGE_SCRIPT_LETTERS


def learn_profiles(examples: DataFrame, size: int = 600) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams in `text` for each non-null `lang`.

    Ties are broken by length, shortest first, then by code points. Rows are not deduplicated, and
    languages whose texts contain no letters are skipped.
    """
    prepare_session(examples.sparkSession)
    labelled = examples.select(F.col("lang").cast("string"), sanitized_text()).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_n(counts, size, [F.desc("count"), "gram"], per=["lang"])
    entries = ranked.orderBy("gram").limit(MAX_LANGUAGES * size + 1).toArrow()
    if len(entries) > MAX_LANGUAGES * size:
        raise ValueError(
            f"the examples are labelled with more than {MAX_LANGUAGES} languages"
        )
    languages, language_idx = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), size, ngrams, language_idx, ranks)


def predicted_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    """Return a struct of `lang_pred` and `score` (0 to 1), computed from the `text` column only.

    Texts that are null or have no letters get `und` and 0, as do all texts if `profiles` is empty.
    """
    broadcast_profiles = prepare_session(spark).sparkContext.broadcast(profiles)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_profiles.value.closest(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    # Marked nondeterministic only to stop Spark evaluating it in both a filter and a projection.
    return predict.asNondeterministic()(sanitized_text())


def recognised_language(
    spark: SparkSession, profiles: LanguageProfiles, min_score: float
) -> Column:
    """Return the language that `LanguageProfiles.recognise` finds in the `text` column, or null."""
    broadcast_profiles = prepare_session(spark).sparkContext.broadcast(profiles)

    @F.arrow_udf("string")
    def recognise(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_profiles.value.recognise(text.as_py(), min_score)
            for text in texts
        ]
        return pa.array(predictions, pa.string())

    # As in `predicted_language`, this stops Spark from evaluating the UDF twice.
    return recognise.asNondeterministic()(sanitized_text())


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            per_text_counts = [
                np.unique(_extract_ngrams(text.as_py()), return_counts=True)
                for text in texts
            ]
            ngrams, counts = map(np.concatenate, zip(*per_text_counts))
            unique_ngrams, group_ids = np.unique(ngrams, return_inverse=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(unique_ngrams)),
                    "gram": unique_ngrams,
                    "count": np.bincount(group_ids, counts).astype(np.int64),
                }
            )


def _extract_ngrams(text: str) -> np.ndarray:
    """Return all n-grams of the text, each with its code points packed into one integer."""
    normalized = unicodedata.normalize("NFC", f" {text} ").lower()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    is_letter = _letter_mask()[code_points]
    follows_letter = np.concatenate([[True], is_letter[:-1]])
    unigrams = np.where(is_letter, code_points, _BLANK)[
        is_letter | follows_letter
    ].astype(np.int64)
    in_word = unigrams != _BLANK
    bigrams = unigrams[:-1] << _BITS_PER_CHARACTER | unigrams[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | unigrams[2:]
    return np.concatenate([unigrams[in_word], bigrams, trigrams[in_word[1:-1]]])


@cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))

import unicodedata
import zlib
from collections import Counter, defaultdict

import pytest

from orderloom.llm import language_id, queries
from tests.compare import assert_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

PROFILE_SIZE = 80


def ngrams(text):
    normalized = unicodedata.normalize("NFC", text or "").lower()
    words = "".join(char if char.isalpha() else " " for char in normalized).split()
    grams = (
        f" {w} "[i : i + n]
        for w in words
        for n in (1, 2, 3)
        for i in range(len(w) + 3 - n)
    )
    return Counter(gram for gram in grams if gram != " ")


def build_profile(counts):
    ranked = sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))
    return {gram: rank for rank, gram in enumerate(ranked[:PROFILE_SIZE])}


def closest(text, profiles):
    doc_profile = build_profile(ngrams(text))
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(ranks[g] - rank) if g in ranks else PROFILE_SIZE
                for g, rank in doc_profile.items()
            ),
            language,
        )
        for language, ranks in profiles.items()
    )
    return language, 1 - distance / (PROFILE_SIZE * len(doc_profile))


def predict_languages(spark, training_rows, rows):
    prediction = language_id.predicted_language(
        spark,
        language_id.learn_profiles(
            make_documents_df(spark, training_rows), PROFILE_SIZE
        ),
    )
    return (
        make_documents_df(spark, rows)
        .select("doc_id", prediction.alias("answer"))
        .select("doc_id", "answer.*")
    )


def test_predictions_match_reference(spark, as_if_large):
    rows = edge_case_rows() + [
        (n, generate_text(n, 30, lang), lang) for n in range(9) for lang in SYLLABLES
    ]
    rows += [(1, "tie", "y"), (2, "tie", "x"), (3, "123", "digits")]
    counts = defaultdict(Counter)
    for _, text, language, *_ in rows:
        if language and ngrams(text):
            counts[language].update(ngrams(text))
    profiles = {language: build_profile(grams) for language, grams in counts.items()}
    assert_rows(
        predict_languages(spark, rows, rows),
        [(r[0], *closest(r[1], profiles)) for r in rows],
    )


def test_handles_empty_training_set_and_empty_input(spark):
    assert_rows(predict_languages(spark, [], [(1, "some words")]), [(1, "und", 0.0)])
    assert_rows(predict_languages(spark, [(1, "some words", "aa")], []), [])


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        predict_languages(
            spark, [(1, generate_text(1, 300, lang), lang) for lang in SYLLABLES], []
        )


def test_held_out_accuracy(spark, sample_shop, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.language_predictions(spark, sample_shop).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97

import random
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from orderloom.llm import kneser_ney
from orderloom.llm.corpus import DOCUMENT_COLUMNS
from orderloom.llm.language_id import learn_profiles
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text
from tests.llm.test_near_duplicates import simhash_groups
from tests.metrics import measure_shuffle_bytes

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(
    spark, library, sample_shop, sample_documents, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        def spy_stage(spark, docs, folder):
            assert tuple(docs.columns) == DOCUMENT_COLUMNS
            stage_inputs.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )
            return stage(spark, docs, folder)

        return spy_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, spy_on(s)) for n, s in STAGES.items()]
    )
    encoded = corpus_pipeline.run(spark, sample_shop).collect()
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    raw, identified, filtered, deduplicated, mixed = stage_inputs

    assert raw.keys() == texts.keys() and len(identified) > 0.99 * len(raw)
    assert filtered < identified and 0.8 * len(identified) < len(filtered) < 0.9 * len(
        identified
    )
    assert deduplicated == Counter(
        {g for *_, g in simhash_groups([(d, texts[d]) for d in filtered])}
    )
    assert mixed.keys() < deduplicated.keys() and set(mixed.values()) == {1, 2}
    assert Counter(row.doc_id for row in encoded) == mixed
    for row in encoded:
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == library.encode(texts[row.doc_id]).ids
        )


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, sample_shop, name):
    result_df = STAGES[name](
        spark, make_documents_df(spark, edge_case_rows()), sample_shop
    )
    ids = {row.doc_id for row in result_df.collect()}
    assert len(ids) > 20 and ids <= {row[0] for row in edge_case_rows()}
    assert name == "bpe_encoding" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert (
        STAGES[name](spark, make_documents_df(spark, []), sample_shop).collect() == []
    )


def test_drops_unknown_scripts_and_fills_missing_languages(spark):
    rows = [
        (1, generate_text(1, 200), "aa"),
        (2, generate_text(2, 50)),
        (3, generate_text(3, 50, "cc")),
        (4, "12", "aa"),
    ]
    result = corpus_pipeline.identify_languages(
        spark, make_documents_df(spark, rows), ""
    ).collect()
    assert {row.doc_id: row.lang for row in result} == {1: "aa", 2: "aa"}


def test_drops_unknown_languages_in_known_script_and_keeps_short_known_text(
    spark, sample_documents
):
    # The gibberish and the Polish and Finnish sentences are synthetic test data.
    rng = random.Random(0)
    unknown = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(45)),
        "asdf qwer zxcv jkl",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do kina, żeby obejrzeć nowy film.",
        "Eilen illalla kävimme ystävien kanssa elokuvissa katsomassa uuden elokuvan.",
    ]
    known = [(row["text"], row["lang"]) for row in sample_documents]
    short = [("It is in the", "en"), ("Der und die", "de"), ("Les des et", "fr")]
    texts = [
        *known,
        *((text, None) for text, _ in short),
        *((text, None) for text in unknown),
    ]
    rows = [(n, *text) for n, text in enumerate(texts)]
    result = corpus_pipeline.identify_languages(
        spark, make_documents_df(spark, rows), ""
    ).collect()
    expected = {n: lang for n, (_, lang) in enumerate(known + short)}
    assert {row.doc_id: row.lang for row in result} == expected


def test_keeps_mixed_languages_and_large_alphabets_despite_low_scores(spark):
    # Synthetic languages: four small alphabets and one with 3,000 characters.
    rng = random.Random(0)
    alphabets = ["abcde", "fghij", "klmno", "pqrst"]
    texts = [
        " ".join("".join(rng.choices(a, k=5)) for _ in range(200)) for a in alphabets
    ]
    characters, weights = zip(*((chr(0x4E00 + n), 1 / (n + 1)) for n in range(3000)))
    cjk_examples = [
        ("".join(rng.choices(characters, weights, k=200)), "zz") for _ in range(50)
    ]
    examples = [(" ".join(texts), None), *cjk_examples, *zip(texts, alphabets)]
    documents_df = make_documents_df(
        spark, [(n, *text) for n, text in enumerate(examples)]
    )
    profiles = learn_profiles(documents_df)
    assert all(profiles.closest(text)[1] < 0.4 for text, _ in examples[:2])
    assert corpus_pipeline.identify_languages(spark, documents_df, "").count() == len(
        examples
    )


def test_quality_stage_vocabulary_covers_all_trusted_documents(spark, tmp_path):
    # Synthetic jargon: each set of terms appears in exactly one trusted document.
    jargon = [" ".join(f"term{topic}x{n}" for n in range(30)) for topic in range(20)]
    trusted = [
        *(generate_text(n, 20) for n in range(1100)),
        *(f"{words} {words}" for words in jargon),
    ]
    texts = [*trusted, *jargon, jargon[0].upper()]
    labels_df = spark.range(len(trusted)).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(n, text, "aa", "web", len(text)) for n, text in enumerate(texts)]
    documents_df = spark.createDataFrame(rows, DOCUMENT_COLUMNS)

    result = STAGES["quality_classifier"](spark, documents_df, str(tmp_path)).collect()
    assert sorted(row.text for row in result if row.doc_id >= len(trusted)) == sorted(
        jargon
    )


def test_quality_stage_bounds_shuffle_bytes_per_trusted_word(spark, tmp_path):
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = make_documents_df(
        spark, [(n, generate_text(n, 1000), "aa") for n in range(200)]
    )

    def classify():
        assert (
            STAGES["quality_classifier"](spark, documents_df, str(tmp_path)).count()
            == 200
        )

    assert measure_shuffle_bytes(spark, classify) < 100 * 200_000


@pytest.fixture
def sixty_trusted(spark, tmp_path) -> str:
    labels_df = spark.range(60).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_quality_stage_scores_without_shuffling_text(
    spark, nothing_is_small, sixty_trusted
):
    # Synthetic junk documents, each with fifty very long words.
    junk = [random.Random(n).randbytes(50_000).hex(" ", 1000) for n in range(100)]
    texts = [*(generate_text(n, 30) for n in range(60)), *junk]
    documents_df = make_documents_df(
        spark, [(n, text, "aa") for n, text in enumerate(texts)]
    )

    def classify():
        assert (
            STAGES["quality_classifier"](spark, documents_df, sixty_trusted).count()
            == 60
        )

    assert measure_shuffle_bytes(spark, classify) < sum(map(len, junk)) / 2


def test_quality_stage_preaggregates_scores_per_task_and_deletes_model_files(
    spark, sixty_trusted, monkeypatch
):
    partial_sum_count = spark.sparkContext.accumulator(0)
    original_score = kneser_ney._score_lookups
    model_files, original_train = [], kneser_ney.train

    def spy_score(*args, **kwargs):
        for batch in original_score(*args, **kwargs):
            partial_sum_count.add(len(batch))
            yield batch

    def spy_train(*args, **kwargs):
        model = original_train(*args, **kwargs)
        model_files.extend(
            Path(uri.removeprefix("file:")) for uri in model.counts.inputFiles()
        )
        return model

    monkeypatch.setattr(kneser_ney, "_score_lookups", spy_score)
    monkeypatch.setattr(kneser_ney, "train", spy_train)
    documents_df = make_documents_df(
        spark, [(n, generate_text(n, 500), "aa") for n in range(100)]
    )
    assert (
        STAGES["quality_classifier"](spark, documents_df, sixty_trusted).count() == 100
    )
    assert (
        100
        < partial_sum_count.value
        <= 100 * (spark.sparkContext.defaultParallelism + 1)
    )
    assert model_files and not any(map(Path.exists, model_files))

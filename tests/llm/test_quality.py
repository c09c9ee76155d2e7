import math
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from orderloom.llm import kneser_ney, queries
from orderloom.llm.quality import classify_quality
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.metrics import measure_shuffle_bytes


def tokens_of(text):
    runs = groupby((text or "").encode().split())
    return (
        "<s>",
        *((word, n) for word, run in runs for n, _ in enumerate(run)),
        "</s>",
    )


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(
            tokens[end - n : end]
            for tokens in map(tokens_of, texts)
            for end in range(2, len(tokens) + 1)
            for n in range(1, min(order, end) + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in counts)
        self.after = defaultdict(dict)
        self.having = Counter()
        for ngram, count in counts.items():
            adjusted = (
                count
                if len(ngram) == order or ngram[0] == "<s>"
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = adjusted
            self.having[len(ngram), adjusted] += 1

    def discount(self, n, count):
        k = min(count, 3)
        count_of_counts = [self.having[n, freq] for freq in range(5)]
        if k and count_of_counts[k] and count_of_counts[1] + count_of_counts[2]:
            ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimate = k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
            if 0 < estimate < k:
                return estimate
        return k / 2

    def probability(self, ngram):
        if not ngram:
            return 1 / kneser_ney.OPEN_VOCABULARY
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.after.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        count = next_counts.get(ngram[-1], 0)
        count_of_counts = Counter(next_counts.values())
        discount_mass = sum(
            self.discount(len(ngram), freq) * num_words
            for freq, num_words in count_of_counts.items()
        )
        return (
            count - self.discount(len(ngram), count) + discount_mass * backoff_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        tokens = tokens_of(text)
        ngrams = [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel([generate_text(seed, 200) for seed in range(5)], 3)
    for context in [(), ("<s>",), tokens_of(generate_text(0, 200))[4:6]]:
        seen_mass = sum(model.probability((*context, word)) for word in model.after[()])
        num_unseen = kneser_ney.OPEN_VOCABULARY - len(model.after[()])
        assert seen_mass + num_unseen * model.probability(
            (*context, "?")
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "hot_ngrams"), [(1, 1), (3, 1 << 20), (4, 200)])
def test_perplexities_match_reference_model(
    spark, as_if_large, monkeypatch, order, hot_ngrams
):
    monkeypatch.setattr(kneser_ney, "MAX_HOT_NGRAMS", hot_ngrams)
    training = {
        "aa": [
            *(generate_text(seed, 150) for seed in range(12)),
            generate_text(0, 150),
            *EDGE_CASE_TEXTS,
        ],
        None: [generate_text(1, 20, "bb")],
    }
    examples = [
        (None, text, language) for language in training for text in training[language]
    ]
    model = kneser_ney.train(make_documents_df(spark, examples), order)

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60) for seed in range(8, 16)),
        generate_text(2, 40, "bb"),
    ]
    pairs = [(text, language) for text in texts for language in (*training, "unknown")]
    rows = [(unit, *pair) for unit, pair in enumerate(pairs)]
    units_df = make_documents_df(spark, rows, clashing=False).withColumnRenamed(
        "doc_id", "unit"
    )
    reference_models = {
        language: ReferenceNgramModel(training[language], order)
        for language in training
    }
    expected = [
        (unit, reference_models[language].perplexity(text))
        for unit, text, language in rows
        if language in reference_models and len(tokens_of(text)) > 2
    ]
    assert_rows(kneser_ney.compute_perplexities(units_df, model), expected)


def test_multi_pass_fold_scoring_with_hot_bigram_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_PASS", 100)
    monkeypatch.setattr(kneser_ney, "_HOT_KEY_SAMPLE", 1.0)
    rows = [
        (n, generate_text(n, 60) + " ka lo" * 30, "aa", (0, 1, None)[n % 3])
        for n in range(30)
    ]
    texts_df = spark.createDataFrame(
        rows, "unit long, text string, lang string, fold int"
    )
    fold_models = {
        held_out: ReferenceNgramModel(
            [row[1] for row in rows[:20] if row[3] != held_out], 3
        )
        for held_out in (0, 1, "none")
    }
    expected = [
        (unit, fold_models.get(fold, fold_models["none"]).perplexity(text))
        for unit, text, _, fold in rows
    ]
    model = kneser_ney.train(texts_df.filter("unit < 20"), folds=2)
    assert_rows(kneser_ney.compute_perplexities(texts_df, model), expected)


def test_training_shuffle_bytes_per_word_are_bounded(spark):
    texts_df = make_documents_df(
        spark, [(n, generate_text(n, 1000), "aa") for n in range(200)], clashing=False
    )
    assert (
        measure_shuffle_bytes(spark, lambda: kneser_ney.train(texts_df)) < 40 * 200_000
    )


def test_classification_shuffle_bytes_per_word_are_bounded(spark, nothing_is_small):
    documents_df = make_documents_df(
        spark, [(n, generate_text(n, 2000), "aa") for n in range(300)], clashing=False
    )

    def classify():
        predictions_df = classify_quality(
            documents_df, documents_df.filter("doc_id < 100")
        )
        assert predictions_df.filter("kept AND perplexity > 1").count() == 300

    assert measure_shuffle_bytes(spark, classify) < 16 * 600_000


def test_fold_containing_all_training_texts_of_a_language_is_not_scored(spark):
    rows = [
        (0, generate_text(0, 30), "aa", 0),
        (0, generate_text(1, 30), "aa", 1),
        (1, generate_text(2, 30), "aa", 0),
    ]
    texts_df = spark.createDataFrame(
        rows, "unit long, text string, lang string, fold int"
    )
    model = kneser_ney.train(texts_df.filter("unit = 1"), order=2, folds=2)
    expected = ReferenceNgramModel([rows[2][1]], 2).perplexity(rows[1][1])
    assert_rows(kneser_ney.compute_perplexities(texts_df, model), [(0, expected)])


def test_scores_match_reference_when_texts_exceed_task_buffer(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_HELD_TEXTS", 12)
    rows = [(n, generate_text(n, 80), "aa") for n in range(30)]
    texts_df = make_documents_df(spark, rows, clashing=False).withColumnRenamed(
        "doc_id", "unit"
    )
    reference_model = ReferenceNgramModel([text for _, text, _ in rows[:20]], 3)
    scores_df = kneser_ney.compute_perplexities(
        texts_df, kneser_ney.train(texts_df.filter("unit < 20"))
    )
    assert_rows(
        scores_df, [(unit, reference_model.perplexity(text)) for unit, text, _ in rows]
    )


def test_classifies_edge_case_rows(spark, as_if_large):
    clean = [(1000 + n, generate_text(1000 + n, 120), "aa") for n in range(80)]
    low_quality = [
        (2000, generate_text(1, 90).upper(), "aa"),
        (2001, "ka " * 50 + "lo " * 50, "aa"),
    ]
    unseen_language = [
        (3000, "no trusted text has this language", "zz"),
        (3001, " ", "zz"),
    ]
    rows = [*edge_case_rows(), *clean, *low_quality, *unseen_language]
    trusted_df = make_documents_df(spark, [*clean[:60], clean[0], (None, None)])
    predictions = classify_quality(
        make_documents_df(spark, rows), trusted_df, training_documents=20
    ).collect()

    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in rows)
    by_id = {row.doc_id: row for row in predictions}
    assert all(by_id[doc_id].kept for doc_id, *_ in clean)
    assert not any(by_id[doc_id].kept for doc_id, *_ in low_quality)
    assert (by_id[3000].kept, by_id[3000].perplexity, by_id[3000].tier) == (
        True,
        None,
        None,
    )
    assert (by_id[3001].kept, by_id[-5].kept, by_id[2**62].lang) == (
        False,
        False,
        "und",
    )


def test_model_and_threshold_use_all_trusted_texts(spark):
    rows = [(n, generate_text(n, 8), "aa") for n in range(1110)]
    documents_df = make_documents_df(spark, rows, clashing=False)
    trusted_df = documents_df.filter("doc_id < 1100")
    folds = dict(
        trusted_df.selectExpr("text", "pmod(xxhash64(lang, text), 2)").collect()
    )
    fold_models = {
        fold: ReferenceNgramModel([text for text in folds if folds[text] != fold], 3)
        for fold in (0, 1, None)
    }
    expected = [fold_models[folds.get(text)].perplexity(text) for _, text, _ in rows]
    threshold = 5 * sorted(expected[:1100])[1044]

    predictions = sorted(classify_quality(documents_df, trusted_df).collect())
    assert [row.perplexity for row in predictions] == pytest.approx(expected)
    assert [row.threshold for row in predictions] == pytest.approx(
        [threshold] * len(rows)
    )


def test_single_trusted_text_trains_model_but_sets_no_threshold(spark):
    rows = [(n, generate_text(n, 30), "aa") for n in range(2)]
    predictions = sorted(
        classify_quality(
            make_documents_df(spark, rows), make_documents_df(spark, rows[:1])
        ).collect()
    )
    expected = [
        ReferenceNgramModel([rows[0][1]], 3).perplexity(text) for _, text, _ in rows
    ]
    assert [row.perplexity for row in predictions] == pytest.approx(expected)
    assert [(row.threshold, row.kept) for row in predictions] == [(None, True)] * 2


def test_classification_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n % 70, 40 + n % 70), "aa") for n in range(90)]
    documents_df = make_documents_df(spark, rows)
    trusted_df = make_documents_df(spark, rows[:50])
    single_partition, multi_partition = (
        sorted(
            classify_quality(
                documents_df.repartition(num_partitions), trusted_df
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition == multi_partition and {
        row.tier for row in single_partition
    } == {"head", "middle", "tail"}


def test_handles_empty_trusted_set_or_empty_documents(spark):
    predictions_df = classify_quality(
        make_documents_df(spark, [(1, "words"), (2, None)]),
        make_documents_df(spark, []),
    )
    assert_rows(predictions_df.select("doc_id", "kept"), [(1, True), (2, False)])
    assert (
        classify_quality(
            make_documents_df(spark, []), make_documents_df(spark, [(1, None)])
        ).collect()
        == []
    )


def test_predictions_agree_with_sample_labels(spark, large_shop):
    kept_by_id = dict(
        queries.perplexity_verdicts(spark, large_shop)
        .select("doc_id", "kept")
        .collect()
    )
    outcomes = defaultdict(list)
    for label in pq.read_table(f"{large_shop}/labels.parquet").to_pylist():
        # Well-written toxic texts are not in the trusted set, so they act as held-out positives.
        outcomes[label["quality"], label["toxic"]].append(kept_by_id[label["doc_id"]])
    keep_rate = {
        group: sum(predictions) / len(predictions)
        for group, predictions in outcomes.items()
    }
    assert min(keep_rate[1, 0], keep_rate[1, 1]) > 0.98 and keep_rate[0, 0] < 0.1

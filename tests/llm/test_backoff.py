import math
from collections import Counter

import pytest

from orderloom.llm import queries, statements
from orderloom.llm.backoff import (
    _counts_in_other_blocks,
    _materialize_blocks,
    score_documents,
)
from orderloom.llm.runtime import prepare_session
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import make_documents_df, edge_case_rows


def ngram_counts(words, order):
    spans = (
        (start, n) for n in range(1, order + 1) for start in range(len(words) - n + 1)
    )
    return Counter(words[start : start + n] for start, n in spans) + Counter(
        {(): len(words)}
    )


def reference_backoff_scores(rows, order, backoff):
    tokenized_docs = [tuple((row[1] or "").encode().split()) for row in rows]
    corpus_counts = Counter()
    for words in tokenized_docs:
        corpus_counts.update(ngram_counts(words, order))

    def score(gram, doc_counts):
        if not gram:
            return 1 / (corpus_counts[()] - doc_counts[()] + 1)
        if corpus_counts[gram] > doc_counts[gram]:
            return (corpus_counts[gram] - doc_counts[gram]) / (
                corpus_counts[gram[:-1]] - doc_counts[gram[:-1]]
            )
        return backoff * score(gram[1:], doc_counts)

    for row, words in zip(rows, tokenized_docs):
        doc_counts = ngram_counts(words, order)
        grams = (words[max(0, end - order) : end] for end in range(1, len(words) + 1))
        total = math.fsum(math.log10(score(gram, doc_counts)) for gram in grams)
        matches = [
            sum(
                count
                for gram, count in doc_counts.items()
                if len(gram) == n and corpus_counts[gram] > count
            )
            for n in range(1, order + 1)
        ]
        yield row[0], len(words), total, total / len(words) if words else None, matches


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_reference(spark, as_if_large, order):
    scores_df = score_documents(
        make_documents_df(spark, edge_case_rows()), order, backoff=0.3
    )
    assert_rows(scores_df, list(reference_backoff_scores(edge_case_rows(), order, 0.3)))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone in the corpus")]])
def test_handles_empty_and_single_document_corpora(spark, rows):
    assert_rows(
        score_documents(make_documents_df(spark, rows)),
        list(reference_backoff_scores(rows, 3, 0.4)),
    )


def test_sample_scores_match_sql(spark, sample_shop):
    scores_df = queries.backoff_scores(spark, sample_shop)
    assert_matches_sql(scores_df, statements.BACKOFF_SCORES_SQL, sample_shop)


def test_ngram_count_and_join_reuse_one_shuffle(spark, settings):
    settings({"spark.sql.requireAllClusterKeysForCoPartition": "false"})
    documents_df = (
        prepare_session(spark)
        .range(2, numPartitions=2)
        .selectExpr("id doc_id", "'a b c' text")
    )
    counts_df = _counts_in_other_blocks(
        _materialize_blocks(documents_df), n=2, shards=3
    )
    assert sum(len(row.counts) for row in counts_df.collect()) == 4
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "hashpartitioning" not in plan

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.line_rules import LineRuleThresholds, apply_line_rules
from tests.compare import assert_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def normal(line):
    return " ".join(split_words(re.sub("[0-9]", "0", line.lower())))


def reference_line_rules(rows, thresholds):
    distinct_docs = {(text, host) for _, text, _, host in rows}
    doc_freq = Counter(
        (host, line)
        for text, host in distinct_docs
        for line in set(map(normal, (text or "").split("\n"))) - {""}
    )
    for doc_id, text, _, host in rows:
        words, lines = split_words(text or ""), (text or "").split("\n")
        nonblank_lines = [line for line in lines if split_words(line)]
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + k
            for i, gram in enumerate(ngrams)
            if ngram_counts[gram] > 1
            for k in range(8)
        }
        base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)

        max_doc_freq = thresholds.few_documents
        removed_indices = [
            n
            for n, line in enumerate(lines)
            if doc_freq[host, normal(line)] > max_doc_freq
        ]
        clean_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        n_clean_words = len(split_words(clean_text))
        yield (
            *(
                doc_id,
                len(words),
                sum(map(len, words)),
                len(re.findall("[#*$%&|<>]", text or "")),
            ),
            *(
                len(nonblank_lines) - len(set(nonblank_lines)),
                len(repeated_positions),
                base_failed,
            ),
            *(
                not base_failed and n_clean_words >= max(20, len(words) / 5),
                removed_indices,
                n_clean_words,
                clean_text,
            ),
        )


def test_edge_cases_match_reference(spark, as_if_large):
    thresholds = LineRuleThresholds(few_documents=2)
    result_df = apply_line_rules(
        make_documents_df(spark, edge_case_rows()), limits=thresholds
    )
    assert_rows(result_df, list(reference_line_rules(edge_case_rows(), thresholds)))


def test_removes_footer_only_on_host_where_it_repeats(spark):
    footer = "Visitor  {0}{0} reads the SAME footer as all the other visitors of this made-up site"
    rows = [
        (n, f"{generate_text(n, 30)}\n{footer.format(n)}", None, "a") for n in range(6)
    ]
    rows += [(6, f"{generate_text(6, 8)}\n{footer.format(6).lower()}", None, "a")]
    rows += [(7, f"{generate_text(7, 30)}\n{footer.format(7)}", None, "b")]
    result = {
        row.doc_id: row
        for row in apply_line_rules(make_documents_df(spark, rows)).collect()
    }
    assert all(
        result[n].kept and result[n].clean_text == generate_text(n, 30)
        for n in range(6)
    )
    assert not result[6].base_failed and not result[6].kept
    assert result[7].kept and result[7].clean_text == rows[7][1]


@pytest.mark.parametrize("host_size", [100, 100_000])
def test_boilerplate_removal_is_independent_of_host_size(spark, host_size):
    passage, quote = (
        generate_text(seed, 50).replace("\n", " ") for seed in (1000, 1001)
    )
    footers = [passage] * 20 + ["All rights reserved."] * 4 + [quote] * 3
    rows = [
        (n, f"{generate_text(n, 30)}\n{footer}", None, "a")
        for n, footer in enumerate(footers)
    ]
    unique_word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    filler_df = spark.range(len(rows), host_size).select("id", unique_word, F.lit("a"))
    documents_df = (
        make_documents_df(spark, rows)
        .select("doc_id", "text", "source")
        .union(filler_df)
    )
    result_df = apply_line_rules(documents_df).filter(F.col("doc_id") < len(rows))
    expected = [
        (n, text if quote in text else generate_text(n, 30), True)
        for n, text, *_ in rows
    ]
    assert_rows(result_df.select("doc_id", "clean_text", "kept"), expected)


def test_duplicate_documents_count_once_toward_line_frequency(spark):
    bodies = [generate_text(0, 40)] * 10 + [generate_text(n, 40) for n in (1, 2, 3)]
    rows = [
        (n, f"{body}\nAll rights reserved.", None, "a") for n, body in enumerate(bodies)
    ]
    result_df = apply_line_rules(make_documents_df(spark, rows)).select(
        "doc_id", "clean_text", "kept"
    )
    assert_rows(result_df, [(n, body, True) for n, body in enumerate(bodies)])


def test_sample_corpus_matches_reference(spark, sample_shop, sample_documents):
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in sample_documents
    ]
    assert_rows(
        queries.line_rule_verdicts(spark, sample_shop),
        list(reference_line_rules(rows, LineRuleThresholds())),
    )


def test_handles_empty_input(spark):
    assert apply_line_rules(make_documents_df(spark, [])).collect() == []

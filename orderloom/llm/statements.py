"""Reference DuckDB SQL for the corpus queries it can express. Tests check results against it."""

# One row per word in each document, with its 1-based position.
_WORDS_CTE = r"""
    split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    )
"""

BACKOFF_SCORES_SQL = f"""
    WITH {_WORDS_CTE},
    ngrams AS (
        SELECT *, lag(word) OVER in_text AS second, lag(word, 2) OVER in_text AS third
        FROM words
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    ),
    elsewhere AS (
        SELECT doc_id, place,
            count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
            count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
            count(second) OVER (PARTITION BY word, second)
                - count(second) OVER (PARTITION BY word, second, doc_id) AS c2,
            count(third) OVER (PARTITION BY word, second, third)
                - count(third) OVER (PARTITION BY word, second, third, doc_id) AS c3
        FROM ngrams
    ),
    scored AS (
        SELECT *, CASE
            WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
            WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER in_text
            WHEN c1 > 0 THEN pow(0.4, least(place, 3) - 1) * c1 / c0
            ELSE pow(0.4, least(place, 3)) / (c0 + 1)
        END AS score
        FROM elsewhere
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
        avg(log10(score)) AS mean_log10_score,
        [count(*) FILTER (c1 > 0), count(*) FILTER (c2 > 0), count(*) FILTER (c3 > 0)] AS matches
    FROM documents LEFT JOIN scored USING (doc_id)
    GROUP BY doc_id
"""

EMBEDDING_GROUPS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other
        FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
    ),
    reachable AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION
        SELECT reachable.vec_id, links.other
        FROM reachable JOIN links ON reachable.other = links.vec_id
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reachable
    GROUP BY vec_id
"""

"""Small test corpora. All texts, including the garbled ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi na pu ta ko la".split(),
    "bb": "sch ung ver ei tz ör ße ich".split(),
    "cc": "ση κα λο πο τε ρι ος να".split(),
}

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key node size row leaf epoch n_tokens draw unit group shard slot count ids host kept domain "
    "answer score block cell range identity fingerprint component_id n_words lines vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two Words",
    "1234 ... !!",
    "  leading and   trailing \n\n",
    "no  break  　 wide\x85 next \n line\x1c \x1f unit​ ᠎ x",
    "it's we'LL 'd ' s <|endoftext|> a  <|endoftext|>b<|endoftext|",
    "ÉCOLE İstanbul é 👩‍👩‍👧 \x00 � ﻿",
    "漢字かな交じり文" * 400,
    "same line\nsame line\r\nsame line\n\n \nsame line",
    "a " * 300,
    "#*$%&|<> " * 30,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random text with twelve words per line. Short words recur far more than long ones."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows with nulls, duplicates, skew and a very long text."""
    passage = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 + seed) for seed in range(10, 70)),
        *(
            f"{generate_text(seed, seed)} {passage}{generate_text(-seed, 30)}"
            for seed in range(2, 8)
        ),
        *[generate_text(8, 90)] * 45,
        generate_text(9, 60_000),
    ]
    rows = [
        (3 * n - 5, t, "aa", "hot" if n % 3 else f"s{n % 4}")
        for n, t in enumerate(texts)
    ]
    return [
        *rows,
        rows[20],
        rows[20],
        (rows[21][0], generate_text(100, 50), "aa", "hot"),
        (None, generate_text(101, 40), "aa", "hot"),
        (None, generate_text(102, 40), None, None),
        (None, None, None, None),
        (2**62, EDGE_CASE_TEXTS[10], None, "s1"),
        (-(2**62), generate_text(103, 40), "aa", None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, ...) rows, optionally with `CLASHING_COLUMNS`."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    schema = "doc_id long, text string, lang string, source string"
    documents_df = spark.createDataFrame(padded_rows, schema)
    documents_df = documents_df.withColumn(
        "n_chars", F.length("text").cast("long")
    ).coalesce(3)
    return documents_df.withColumns(
        dict.fromkeys(CLASHING_COLUMNS if clashing else (), F.lit("extra"))
    )


def connected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null ID in each node's connected component. Edges index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]

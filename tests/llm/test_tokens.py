import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import queries, token_files, tokenizer
from orderloom.llm.arrays import to_binary_array, flatten_bytes
from orderloom.llm.chunk_reuse import chunk_bounds, decode_token_ids, encode_documents
from orderloom.llm.planes import from_planes, to_planes
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　'sdaé1.漢👧",
    "  ",
    "<|endoftext|>",
]


def pack_token_ids(library, text, *extra_ids):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *extra_ids], "<u4").tobytes()


@pytest.fixture(scope="module")
def bpe():
    return tokenizer.ByteBpe(
        Path(tokenizer.default_tokenizer_path()).read_text("utf-8")
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(bpe, library, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [pack_token_ids(library, text) for text in texts]
    assert bpe.decode(ids).to_pylist() == texts


def test_word_cache_eviction_does_not_change_encoding(bpe, library, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 40)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert bpe.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(library, text)
        ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(bpe, library):
    rng = np.random.default_rng(0)
    for ids in (
        rng.integers(0, high, 500).astype("<u4") for high in (256, 256, 50_257, 60_000)
    ):
        expected = library.decode(ids.tolist(), skip_special_tokens=False)
        assert bpe.decode(pa.array([ids.tobytes(), None])).to_pylist() == [
            expected,
            None,
        ]


def test_rejects_non_byte_level_tokenizer(spark):
    unsupported_path = Path(tokenizer.default_tokenizer_path()).with_name(
        "word_bpe_49k.json"
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.broadcast_tokenizer(spark, str(unsupported_path))


def test_chunk_boundaries_are_independent_of_passage_offset():
    def split_chunks(text):
        data, offsets = flatten_bytes(pa.array([text]))
        return (
            to_binary_array(data, chunk_bounds(data, offsets, 64))
            .cast(pa.string())
            .to_pylist()
        )

    passage = generate_text(1, 500, "cc")
    assert len(split_chunks(passage)) > 20
    assert set(split_chunks(passage)[2:-1]) <= set(
        split_chunks(f"something before {passage} and after")
    )


@pytest.mark.parametrize("chunk_bytes", [3, 256])
def test_encoding_with_chunk_reuse_matches_reference_tokenizer(
    spark, library, as_if_large, chunk_bytes
):
    rows = [
        *edge_case_rows(),
        *((7, f"{n}{text}") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), chunk_bytes=chunk_bytes
    )
    result = encoded_df.withColumn(
        "text", decode_token_ids(spark, F.col("ids"))
    ).toArrow()
    expected = [
        (r[0], ids := pack_token_ids(library, r[1]), len(ids) // 4, r[1] or "")
        for r in rows
    ]
    assert_rows(result.drop_columns("reused_bytes"), expected)
    passage_rows = [
        row for row in result.to_pylist() if generate_text(1, 400) in row["text"]
    ]
    assert len(passage_rows) == 6 and all(
        row["reused_bytes"] > 1000 for row in passage_rows
    )


def test_round_trip_digests_on_sample_data(
    spark, library, sample_shop, sample_documents
):
    def compute_digests(row):
        ids = pack_token_ids(library, row["text"])
        text = row["text"].encode()
        return (
            row["doc_id"],
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text)),
        )

    result_df = queries.bpe_round_trip(spark, sample_shop).drop("reused_bytes")
    assert_rows(result_df, list(map(compute_digests, sample_documents)))


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [1, 8, 1001])
def test_planes_round_trip_arbitrary_ids(plane_bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count).astype("<u4")
    planes = to_planes(ids, plane_bits)
    assert len(planes) == 32 // plane_bits
    assert from_planes(planes, count).tolist() == ids.tolist()


def test_detects_corrupted_plane():
    planes = to_planes(np.random.default_rng(0).integers(0, 50_000, 999), 8)
    # Flip one bit to simulate corruption.
    planes[0] = planes[0][:500] + bytes([planes[0][500] ^ 1]) + planes[0][501:]
    with pytest.raises(zstandard.ZstdError):
        from_planes(planes, 999)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_preserve_stream_order(
    spark, library, as_if_large, settings, tmp_path, plane_bits
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = str(tmp_path / "tokens")
    rows = edge_case_rows()
    options = {"block_ids": 1000, "plane_bits": plane_bits}
    token_files.write_token_files(
        make_documents_df(spark, rows), folder, end_id=2, **options
    )

    stored = token_files.read_token_documents(spark, folder).toArrow().sort_by("start")
    assert_rows(
        stored.select(["doc_id", "ids"]),
        [(r[0], pack_token_ids(library, r[1], 2)) for r in rows],
    )
    doc_ids = stored["doc_id"].to_pylist()
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    assert stored["start"].to_pylist() == [0, *np.cumsum(stored["n_tokens"])[:-1]]

    index_df = spark.read.parquet(f"{folder}/index")
    num_segments = index_df.select("segment").distinct().count()
    assert 1 < num_segments and index_df.filter("n_ids != 1000").count() <= num_segments
    stream = b"".join(stored["ids"].to_pylist())
    for start, stop in ((0, 1), (999, 30_001), (10**9, 10**10)):
        range_rows = sorted(
            token_files.read_token_range(spark, folder, start, stop).collect()
        )
        assert b"".join(row.ids for row in range_rows) == stream[4 * start : 4 * stop]


def test_token_file_digests_on_sample_data(
    spark, library, sample_shop, sample_documents
):
    expected, start = [], 0
    for row in sorted(sample_documents, key=lambda row: row["doc_id"]):
        ids = pack_token_ids(library, row["text"], 2)
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows(queries.token_file_digests(spark, sample_shop), expected)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert encode_documents(make_documents_df(spark, [])).collect() == []
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path / "none"), end_id=2
    )
    assert (
        token_files.read_token_documents(spark, str(tmp_path / "none")).collect() == []
    )

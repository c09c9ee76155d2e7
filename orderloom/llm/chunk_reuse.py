"""BPE encoding that tokenizes passages shared across documents only once.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same
chunks regardless of its offset. Repeated chunks are encoded once, and their token ids are joined
back to the documents that contain them. A chunk boundary may split a token, so the words at each
boundary are re-encoded, expanding outwards until the result matches the existing ids.

Most documents have no shared chunks; they are encoded within their partition, without a shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from orderloom.llm.arrays import (
    SMALL_BATCH_BYTES,
    Batches,
    to_binary_array,
    flatten_bytes,
    rebatch_by_text_size,
)
from orderloom.llm.bloom import BloomFilter, broadcast_bloom_filter
from orderloom.llm.corpus import document_key, sanitized_text
from orderloom.llm.runtime import passing_store, prepare_session, store
from orderloom.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    ByteBpe,
    broadcast_tokenizer,
    word_bounds,
)
from orderloom.operators.joins import lookup_join

# The Gear hash shifts left and adds a random value per byte, so it covers the last 16 bytes.
_WINDOW = 16
_GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)

_OCCURRENCES_SCHEMA = "key string, start int, length int, digest string, text string"
_ENCODED_SCHEMA = "doc_id bigint, ids binary, reused_bytes bigint, decoded string"

_TokenizerFactory = Callable[[], ByteBpe]


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 256,
    decode: bool = False,
) -> DataFrame:
    """Encode each row's `text` exactly as the tokenizers library does, adding no special tokens.

    Returns `doc_id`, `ids` (packed, see `tokenizer`), `n_tokens`, and `reused_bytes`: the number of
    text bytes covered by shared chunks, which are `chunk_bytes` long on average. Null and empty
    texts produce no token ids. Null document ids and duplicate rows are preserved.

    If `decode` is set, the ids are also decoded into a `decoded` column. This is equivalent to
    `decode_token_ids`, but avoids a second Python worker per task.
    """
    if chunk_bytes < 2:
        raise ValueError("chunk_bytes must be at least 2")
    tokenizer = broadcast_tokenizer(
        prepare_session(documents.sparkSession), tokenizer_path
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text(), document_key("text")
    )
    shared_chunks = _encode_shared_chunks(texts, tokenizer, chunk_bytes)

    reuse_filter = broadcast_bloom_filter(shared_chunks.select(F.xxhash64("key")))
    texts = texts.withColumn("probe", F.xxhash64("key"))
    encode_unshared = partial(
        _encode_without_reuse, tokenizer=tokenizer, decode=decode, sharing=reuse_filter
    )
    encoded_with_reuse = (
        texts.mapInArrow(
            partial(_filter_reuse_candidates, sharing=reuse_filter), texts.schema
        )
        .join(shared_chunks, "key", "left")
        .mapInArrow(
            partial(_encode_with_reuse, tokenizer=tokenizer, decode=decode),
            _ENCODED_SCHEMA,
        )
    )
    encoded = texts.mapInArrow(encode_unshared, _ENCODED_SCHEMA).union(
        encoded_with_reuse
    )
    n_tokens = (
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens")
    )
    result = encoded.select("doc_id", "ids", n_tokens, "reused_bytes", "decoded")
    return result if decode else result.drop("decoded")


def decode_token_ids(
    spark: SparkSession, ids: Column, tokenizer_path: str | None = None
) -> Column:
    """Decode packed token ids to text, including special tokens. Null input returns null."""
    tokenizer = broadcast_tokenizer(prepare_session(spark), tokenizer_path)

    @F.arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        return tokenizer().decode(packed_ids)

    return decode(ids)


def chunk_bounds(
    data: np.ndarray, text_bounds: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return `text_bounds` merged with content-defined cut points aligned to UTF-8 characters.

    A cut point is a local minimum of the rolling hash within half a chunk on either side. This
    gives more uniform chunk sizes than applying a threshold to the hash.
    """
    rolling_hash, window_size = _GEAR[data], 1
    while window_size < _WINDOW:
        rolling_hash[window_size:] += rolling_hash[:-window_size] << window_size
        window_size *= 2
    is_continuation_byte = data & 0xC0 == 0x80
    rolling_hash[is_continuation_byte] = np.iinfo(rolling_hash.dtype).max

    radius = chunk_bytes // 2
    forward_min = rolling_hash.copy()
    window_size = 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        forward_min[:-step] = np.minimum(forward_min[:-step], forward_min[step:])
        window_size += step
    is_local_min = (rolling_hash == forward_min)[radius:] & (
        rolling_hash[radius:] < forward_min[:-radius]
    )
    cut_points = np.flatnonzero(is_local_min) + radius

    # Drop cut points so close to either end of a text that they depend on the adjacent text.
    text_indices = np.searchsorted(text_bounds, cut_points, "right") - 1
    margin = np.minimum(
        cut_points - text_bounds[text_indices] - _WINDOW,
        text_bounds[text_indices + 1] - cut_points,
    )
    return np.union1d(cut_points[margin >= radius], text_bounds)


def _encode_shared_chunks(
    texts: DataFrame, tokenizer: _TokenizerFactory, chunk_bytes: int
) -> DataFrame:
    """Return the shared `chunks` (start, length, ids) for each document `key` that has any."""
    with passing_store() as store_temp:
        count_chunks = partial(_count_chunks, chunk_bytes=chunk_bytes)
        counts = texts.select("text").mapInArrow(count_chunks, "hash long, count long")
        counts = counts.groupBy("hash").agg(F.sum("count").alias("count"))
        repeated_filter = broadcast_bloom_filter(
            store_temp(counts.filter(F.col("count") > 1).select("hash"))
        )

        find_repeated = partial(
            _find_repeated_chunks, repeated=repeated_filter, chunk_bytes=chunk_bytes
        )
        occurrences = store_temp(texts.mapInArrow(find_repeated, _OCCURRENCES_SCHEMA))
        distinct_chunks = occurrences.select("digest", "text").dropna().distinct()
        encode_chunks = partial(_encode_chunks, tokenizer=tokenizer)
        encoded_chunks = store_temp(
            distinct_chunks.mapInArrow(encode_chunks, "digest string, ids binary")
        )

        encoded_occurrences = lookup_join(
            occurrences.drop("text"), encoded_chunks, "digest"
        ).repartition("key")
        chunks = F.sort_array(F.collect_set(F.struct("start", "length", "ids")))
        return store(encoded_occurrences.groupBy("key").agg(chunks.alias("chunks")))


def _split_into_chunks(texts: pa.Array, chunk_bytes: int) -> pa.RecordBatch:
    data, text_bounds = flatten_bytes(texts)
    cut_points = chunk_bounds(data, text_bounds, chunk_bytes)
    chunks = to_binary_array(data, cut_points)
    text_indices = np.searchsorted(text_bounds, cut_points[:-1], "right") - 1
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chunks.to_numpy(zero_copy_only=False)), np.uint64
    )
    return pa.record_batch(
        {
            "owner": text_indices,
            "start": (cut_points[:-1] - text_bounds[text_indices]).astype(np.int32),
            "length": np.diff(cut_points).astype(np.int32),
            "hash": hashes.view(np.int64),
            "bytes": chunks,
        }
    )


def _count_chunks(batches: Batches, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        hashes, counts = np.unique(
            _split_into_chunks(batch["text"], chunk_bytes)["hash"], return_counts=True
        )
        yield pa.record_batch({"hash": hashes, "count": counts})


def _find_repeated_chunks(
    batches: Batches, repeated: Broadcast[BloomFilter], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated chunk positions, with `text` set only on a chunk's first row in each batch."""
    for batch in rebatch_by_text_size(batches):
        chunks = _split_into_chunks(batch["text"], chunk_bytes)
        chunks = chunks.filter(repeated.value.may_hold(chunks["hash"].to_numpy()))
        contents = chunks["bytes"].to_numpy(zero_copy_only=False)
        digests = list(map(xxh3_128_hexdigest, contents))
        pending_texts = dict(zip(digests, contents))
        yield pa.record_batch(
            {
                "key": batch["key"].take(chunks["owner"]),
                "start": chunks["start"],
                "length": chunks["length"],
                "digest": pa.array(digests, pa.string()),
                "text": pa.array(
                    [pending_texts.pop(digest, None) for digest in digests], pa.string()
                ),
            }
        )


def _encode_chunks(
    batches: Batches, tokenizer: _TokenizerFactory
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, SMALL_BATCH_BYTES):
        ids = tokenizer().encode(batch["text"])
        yield pa.record_batch({"digest": batch["digest"], "ids": ids.cast(pa.binary())})


def _filter_reuse_candidates(
    batches: Batches, sharing: Broadcast[BloomFilter]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(sharing.value.may_hold(batch["probe"].to_numpy()))


def _encode_without_reuse(
    batches: Batches,
    tokenizer: _TokenizerFactory,
    decode: bool,
    sharing: Broadcast[BloomFilter],
) -> Iterator[pa.RecordBatch]:
    unshared_batches = (
        batch.filter(~sharing.value.may_hold(batch["probe"].to_numpy()))
        for batch in batches
    )
    for batch in rebatch_by_text_size(unshared_batches, SMALL_BATCH_BYTES):
        bpe = tokenizer()
        ids = bpe.encode(batch["text"])
        yield _build_encoded_batch(
            batch, ids, np.zeros(len(batch)), bpe if decode else None
        )


def _encode_with_reuse(
    batches: Batches, tokenizer: _TokenizerFactory, decode: bool
) -> Iterator[pa.RecordBatch]:
    """Encode unshared segments, merge in the shared chunks' ids, and repair chunk boundaries."""
    for batch in rebatch_by_text_size(batches, SMALL_BATCH_BYTES):
        bpe = tokenizer()
        data, text_bounds = flatten_bytes(batch["text"])
        chunks_per_text = pc.list_value_length(batch["chunks"]).fill_null(0).to_numpy()
        text_indices = np.repeat(np.arange(len(batch)), chunks_per_text)
        relative_starts, chunk_lengths, shared_ids = batch["chunks"].flatten().flatten()
        chunk_starts = text_bounds[text_indices] + relative_starts.to_numpy()
        shared_bounds = np.concatenate(
            [chunk_starts, chunk_starts + chunk_lengths.to_numpy()]
        )

        cut_points = np.union1d(text_bounds, shared_bounds)
        is_unshared = ~np.isin(cut_points[:-1], chunk_starts)
        unshared_ids = bpe.encode(to_binary_array(data, cut_points).filter(is_unshared))
        segment_ids = pa.concat_arrays(
            [unshared_ids, shared_ids.cast(pa.large_binary())]
        )
        merged_ids, _ = flatten_bytes(
            segment_ids.take(
                np.argsort(np.concatenate([cut_points[:-1][is_unshared], chunk_starts]))
            )
        )

        word_offsets = word_bounds(data, text_bounds)
        boundary_word_indices = (
            np.searchsorted(
                word_offsets, np.setdiff1d(shared_bounds, text_bounds), "right"
            )
            - 1
        )
        word_ids = bpe.cut_at(merged_ids.view(TOKEN_ID_DTYPE), word_offsets)
        packed_ids, word_id_offsets = flatten_bytes(
            _repair_chunk_boundaries(
                bpe,
                to_binary_array(data, word_offsets),
                word_ids,
                boundary_word_indices,
            )
        )
        ids = to_binary_array(
            packed_ids, word_id_offsets[np.searchsorted(word_offsets, text_bounds)]
        )
        reused_bytes = np.bincount(text_indices, chunk_lengths.to_numpy(), len(batch))
        yield _build_encoded_batch(batch, ids, reused_bytes, bpe if decode else None)


def _repair_chunk_boundaries(
    bpe: ByteBpe, words: pa.Array, word_ids: pa.Array, pending_indices: np.ndarray
) -> pa.Array:
    """Re-encode the words at `pending_indices`, then the neighbours of changed words, until stable.

    Words are encoded independently, so a boundary error cannot extend past an unchanged word.
    """
    while len(pending_indices):
        pending_indices = np.unique(pending_indices)
        reencoded_ids = bpe.encode_afresh(words.take(pending_indices))
        is_changed = pc.not_equal(reencoded_ids, word_ids.take(pending_indices))
        changed_indices = pending_indices[is_changed.to_numpy(zero_copy_only=False)]
        if len(changed_indices):
            source_indices = np.arange(len(words))
            source_indices[changed_indices] = len(words) + np.arange(
                len(changed_indices)
            )
            word_ids = pa.concat_arrays(
                [word_ids, reencoded_ids.filter(is_changed)]
            ).take(source_indices)
        pending_indices = np.concatenate(
            [changed_indices - 1, changed_indices + 1]
        ).clip(0, len(words) - 1)
    return word_ids


def _build_encoded_batch(
    documents: pa.RecordBatch,
    ids: pa.Array,
    reused_bytes: np.ndarray,
    decoder: ByteBpe | None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "ids": ids.cast(pa.binary()),
            "reused_bytes": reused_bytes.astype(np.int64),
            "decoded": (
                decoder.decode(ids) if decoder else pa.nulls(len(ids), pa.string())
            ),
        }
    )

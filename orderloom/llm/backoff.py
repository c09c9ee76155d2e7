"""Leave-one-out document scoring with Stupid Backoff (Brants et al., EMNLP 2007).

For each n-gram order, the n-grams are hash-partitioned and aggregated into a count table, which is
joined back to the exploded n-grams. The counts are then shuffled back to score their documents.

A corpus has several n-grams per word, so two optimizations limit shuffle size. Documents are
grouped into blocks that emit each distinct n-gram once, which also mitigates skew from hot keys.
N-grams are also shuffled as arrays and exploded only in the partition that counts them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    rebatch_by_text_size,
)
from orderloom.llm.corpus import sanitized_text
from orderloom.llm.planes import from_planes, to_planes
from orderloom.llm.runtime import SMALL_ROW_GROUPS, prepare_session, store
from orderloom.llm.words import Words, chain
from orderloom.session import changed_settings, shuffle_partitions

# Each shard holds about this many blocks' worth of n-grams, so it can be counted and joined in
# memory. If the shard count exceeds the partition limit, a sort-merge join is used instead.
BLOCKS_PER_SHARD = 2
MAX_PARTITIONS = 200_000

# Let the join reuse the existing partitioning by shard, and group its output by block without
# falling back to sort-based aggregation.
_COPARTITIONED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
}

_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, n_words bigint, "
    "words struct<vocabulary: array<bigint>, planes: array<binary>, lengths: array<bigint>>"
)
_REQUEST_SCHEMA = "block bigint, shard int, grams array<bigint>, occurrences array<int>"
_COUNTS_SCHEMA = "shard int, gram bigint, count bigint"
_RESPONSE_SCHEMA = "block bigint, shard int, steps array<int>, counts array<bigint>"
_SCORES_SCHEMA = (
    "doc_id bigint, n_words bigint, log10_score double, matches array<bigint>"
)


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Score the `text` of each `doc_id` using the n-gram counts of all other rows.

    A word's score is the relative frequency of the longest n-gram ending in it that occurs in
    other rows, multiplied by `backoff` for each context word dropped. An out-of-vocabulary word
    backs off once more, to 1 / (word count of other rows + 1). Excluding a row's own counts stops
    it from inflating its own score, but duplicate texts and rows do contribute to each other's
    scores. IDs are only passed through.

    Returns `doc_id`, `n_words`, `log10_score` (summed over words), `mean_log10_score` (null if
    there are no words) and `matches` (the number of n-grams of each order found in other rows).
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    spark = prepare_session(docs.sparkSession)
    blocks_df = _materialize_blocks(docs)
    block_count, total_words = blocks_df.agg(F.count("*"), F.sum("n_words")).first()
    shards = max(shuffle_partitions(spark), block_count // BLOCKS_PER_SHARD)

    # Materialize each order separately, so executor disks hold only one order's n-grams at a time.
    with changed_settings(spark, _COPARTITIONED_JOIN_CONF):
        counts = [
            store(_counts_in_other_blocks(blocks_df, n, shards))
            for n in range(order, 0, -1)
        ]

    def score_group(block: pa.Table, other_counts: pa.Table) -> pa.Table:
        return _score_block(block, other_counts, order, backoff, total_words, shards)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartition(min(shards, MAX_PARTITIONS), "block").groupBy("block")

    grouped_counts = group_by_block(reduce(DataFrame.union, counts))
    scores_df = (
        group_by_block(blocks_df)
        .cogroup(grouped_counts)
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    mean_score = F.try_divide("log10_score", "n_words").alias("mean_log10_score")
    return scores_df.select("doc_id", "n_words", "log10_score", mean_score, "matches")


def _materialize_blocks(docs: DataFrame) -> DataFrame:
    texts_df = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    blocks_df = texts_df.mapInArrow(_encode_blocks, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return store(blocks_df, **SMALL_ROW_GROUPS)


def _counts_in_other_blocks(blocks_df: DataFrame, n: int, shards: int) -> DataFrame:
    """Count each block's n-grams in all other blocks, omitting n-grams unique to the block."""
    num_partitions = min(shards, MAX_PARTITIONS)
    requests_df = blocks_df.select("block", "words").mapInArrow(
        partial(_emit_ngram_counts, n=n, shards=shards), _REQUEST_SCHEMA
    )
    # Spark reuses this exchange for both sides of the join only if their plans match: both must
    # read every column and include the null filter that the join would otherwise add to one side.
    requests_df = requests_df.filter(F.col("shard").isNotNull()).repartitionById(
        num_partitions, "shard"
    )
    counts_df = (
        requests_df.groupBy("shard")
        .applyInArrow(_count_shard, _COUNTS_SCHEMA)
        .repartitionById(num_partitions, "shard")
        .hint("shuffle_hash" if num_partitions == shards else "merge")
    )
    ngrams_df = requests_df.select(
        "*", F.posexplode_outer("grams").alias("slot", "gram")
    ).select(
        "block",
        "shard",
        "slot",
        "gram",
        F.get("occurrences", F.col("slot")).alias("own"),
    )
    # Joins are much faster when the join key fits in 64 bits, so check the full hash in a filter.
    join_condition = [
        ngrams_df.shard == counts_df.shard,
        _low_bits(ngrams_df.gram) == _low_bits(counts_df.gram),
        ngrams_df.gram.bitwiseXOR(counts_df.gram) == 0,
    ]
    grouped_matches = ngrams_df.join(counts_df, join_condition).groupBy(
        "block", ngrams_df.shard
    )
    responses_df = grouped_matches.agg(
        F.collect_list("slot"), F.collect_list(F.col("count") - F.col("own"))
    )
    return responses_df.mapInArrow(_delta_encode_slots, _RESPONSE_SCHEMA).withColumn(
        "n", F.lit(n)
    )


def _low_bits(ngram_hash: Column) -> Column:
    return ngram_hash.bitwiseAND(0x7FFFFFFF).cast("int")


def _encode_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch, dictionary-encoding word hashes with a per-block vocabulary."""
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        encoded = pa.array(words.hashes).dictionary_encode()
        fields = {
            "vocabulary": encoded.dictionary,
            "planes": pa.array(to_planes(encoded.indices.to_numpy())),
            "lengths": words.lengths,
        }
        packed = pa.StructArray.from_arrays(
            list(map(_to_single_list_array, fields.values())), list(fields)
        )
        doc_ids = _to_single_list_array(batch["doc_id"])
        yield pa.record_batch(
            {"doc_ids": doc_ids, "n_words": [len(encoded)], "words": packed}
        )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


def _unpack_words(packed: pa.StructScalar) -> Words:
    vocabulary, lengths = (
        packed[field].values.to_numpy() for field in ("vocabulary", "lengths")
    )
    return Words(
        vocabulary[from_planes(packed["planes"].as_py(), lengths.sum())], lengths
    )


def _get_shard_ids(ngrams: np.ndarray, shards: int) -> np.ndarray:
    """Assign shards by equal-width hash range. An n-gram's slot is its rank within that range."""
    return (((ngrams >> 32) + (1 << 31)) * shards >> 32).astype(np.int32)


def _emit_ngram_counts(
    batches: Batches, n: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, words in zip(batch["block"], batch["words"]):
            *_, (ngrams, is_complete) = _unpack_words(words).ngrams(n)
            unique_ngrams, occurrences = np.unique(
                ngrams[is_complete], return_counts=True
            )
            shard_ids, sizes = np.unique(
                _get_shard_ids(unique_ngrams, shards), return_counts=True
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(shard_ids)),
                    "shard": shard_ids,
                    "grams": to_list_array(unique_ngrams, lengths_to_offsets(sizes)),
                    "occurrences": to_list_array(
                        occurrences.astype(np.int32), lengths_to_offsets(sizes)
                    ),
                }
            )


def _count_shard(sent: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts, omitting single-block n-grams, which are counted locally."""
    ngrams, occurrences = (
        pc.list_flatten(sent[c]).to_numpy() for c in ("grams", "occurrences")
    )
    unique_ngrams, inverse, num_blocks = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    counts = np.bincount(inverse, occurrences).astype(np.int64)[num_blocks > 1]
    shard_ids = pa.repeat(sent["shard"][0], len(counts))
    return pa.table(
        {"shard": shard_ids, "gram": unique_ngrams[num_blocks > 1], "count": counts}
    )


def _delta_encode_slots(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Delta-encode each list of slots, since deltas compress much better."""
    for batch in filter(len, batches):
        block_ids, shard_ids, slots, counts = batch.columns
        flat_slots = slots.flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(slots).to_numpy())
        deltas = np.diff(flat_slots, prepend=np.int32(0))
        deltas[offsets[:-1]] = flat_slots[offsets[:-1]]
        yield pa.record_batch(
            {
                "block": block_ids,
                "shard": shard_ids,
                "steps": to_list_array(deltas, offsets),
                "counts": counts,
            }
        )


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_indices: np.ndarray, other_counts: pa.Table, shards: int
) -> np.ndarray:
    """Count how often each n-gram in a block occurs outside its own document."""
    unique_ngrams, inverse, counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    # Only n-grams repeated within the block can be repeated within a document.
    own_counts = np.ones_like(ngrams)
    repeated_idx = np.flatnonzero((counts > 1)[inverse])
    doc_ngram_keys = chain(ngrams[repeated_idx], doc_indices[repeated_idx])
    _, key_inverse, key_counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    own_counts[repeated_idx] = key_counts[key_inverse]

    lengths = pc.list_value_length(other_counts["steps"]).to_numpy()
    prefix_sums = lengths_to_offsets(pc.list_flatten(other_counts["steps"]).to_numpy())
    shard_starts = np.searchsorted(
        _get_shard_ids(unique_ngrams, shards), other_counts["shard"].to_numpy()
    )
    ngram_idx = prefix_sums[1:] + np.repeat(
        shard_starts - prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    counts[ngram_idx] += pc.list_flatten(other_counts["counts"]).to_numpy()
    return counts[inverse] - own_counts


def _score_block(
    block: pa.Table,
    other_counts: pa.Table,
    order: int,
    backoff: float,
    total_words: int,
    shards: int,
) -> pa.Table:
    words = _unpack_words(block["words"][0])
    context_counts = total_words - np.repeat(words.lengths, words.lengths)
    scores = 1 / (context_counts + 1)
    matches = []
    for n, (ngrams, is_complete) in enumerate(words.ngrams(order), start=1):
        doc_indices = words.owners[is_complete]
        counts_for_n = other_counts.filter(pc.equal(other_counts["n"], n))
        counts = np.zeros_like(ngrams)
        counts[is_complete] = _leave_one_out_counts(
            ngrams[is_complete], doc_indices, counts_for_n, shards
        )
        scores[is_complete] *= backoff
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        matches.append(words.total(counts > 0).astype(np.int64))
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": words.lengths,
            "log10_score": words.total(np.log10(scores)),
            "matches": np.column_stack(matches).tolist(),
        }
    )

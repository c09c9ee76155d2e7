"""Interpolated modified Kneser-Ney word models (Chen and Goodman, 1998), one per language.

Each n-gram has a weight, such that a text's log probability is the sum of the weights of all its
n-grams found in the model, plus a constant per token (Heafield et al., EMNLP 2012). Scoring is
therefore one shuffle and one aggregation, with no further joins between related n-grams.

A model has more n-grams than its corpus has words, so the layout minimizes disk usage. N-grams are
sharded by their second-to-last word, which co-locates each with its suffix and its context. If that
word is too frequent for one shard, they are spread by their last two words (Brants et al.,
EMNLP 2007), and their contexts are aggregated across shards. N-grams are shuffled in packets, with
frequent words encoded as small integers. Only counts are stored, since they compress and weights
do not. Texts are scored in passes, each against a subset of the shards.

Each text is wrapped in start and end markers. Each consecutive repetition of a word is treated as
a distinct token, so stuffing a page with a common word does not raise its likelihood.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64

from orderloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    positions_within_segments,
    rebatch_by_text_size,
)
from orderloom.llm.corpus import sanitized_text
from orderloom.llm.hash_index import HashIndex
from orderloom.llm.packets import Packet, pack_by_destination, pack, unpack
from orderloom.llm.runtime import (
    SMALL_ROW_GROUPS,
    passing_store,
    prepare_session,
    store,
)
from orderloom.llm.words import Words, chain
from orderloom.operators.joins import lookup_join
from orderloom.session import changed_settings

# Unigrams are interpolated with a uniform distribution over this many words, seen or unseen.
OPEN_VOCABULARY = 10_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Maximum number of frequent unigrams to broadcast. These are encoded as their ranks in shuffles.
MAX_HOT_NGRAMS = 1 << 20

# Target amount of training text per shard, chosen so that a shard's n-grams fit in task memory.
SHARD_TEXT_BYTES = 2 << 20

# Scoring makes one pass over the texts per TOKENS_PER_PASS tokens, up to MAX_PASSES. Only one
# pass's n-grams are on the executors' disks at a time.
TOKENS_PER_PASS = 1 << 22
MAX_PASSES = 5

# Fraction of the texts sampled to estimate each shard's load. Only affects partitioning.
_HOT_KEY_SAMPLE = 0.01

# Approximate sample size for ranking words by frequency. Ranks only affect the n-gram layout.
_VOCABULARY_SAMPLE_BYTES = 128 << 20

# A word's n-grams are spread over all shards if they would fill this fraction of a single shard.
_HOT_WORD_SHARD_FRACTION = 0.25

# Maximum shards per task. Scoring uses fewer tasks because each emits a partial sum per text.
_SHARDS_PER_TASK = 4
_SHARDS_PER_SCORING_TASK = 64

# A scoring task buffers partial sums for up to this many texts. The rest are emitted immediately.
_HELD_TEXTS = 1 << 22

# Lookups identify a text by its index in a batch. If a retried task produces different batches,
# Spark must also rerun the downstream tasks that read the original ones.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_NO_WORD, _START_MARK, _END_MARK = 0, 1, 2

# Count statistics hold the sum of the counts, then the counts-of-counts for 1, 2, 3, 4 and 5+.
_COUNT_STATS_WIDTH = 6

# Row types: a shard's n-grams, sums replicated from other shards, sums it owns, per-language count
# statistics, n-grams to score, and text metadata for the batch that sent those n-grams. Sums are
# per word if `n` is 1, and per context otherwise.
_NGRAMS, _BORROWED, _OWNED, _TALLIES, _LOOKUPS, _TEXTS = range(6)
_PACKET_ROW_SCHEMA = "shard long, part long, n long, sender long, packet array<binary>"

# Besides weights, a text's score rows track its `pending` lookups. Only one row carries its IDs.
_ID_COLUMNS = ("unit", "draw", "language")
_SCORE_COLUMNS = ("text", "pending", "n_tokens", *_ID_COLUMNS)


class _PacketRow(NamedTuple):
    shard: int
    part: int
    n: int
    sender: int
    packet: Packet


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one order, with the index of each one's suffix in the order below."""

    windows: np.ndarray
    languages: np.ndarray
    adjusted: np.ndarray
    suffixes: np.ndarray | None


@dataclass(frozen=True)
class _Layout:
    """Assigns n-grams to `shards`. Hot words, those ranked up to `spread`, span multiple shards."""

    shards: int
    spread: int

    def is_spread(self, words: np.ndarray) -> np.ndarray:
        return words.view(np.uint64) <= self.spread

    def shard_of(self, words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
        keys = chain(prev_words, words * self.is_spread(prev_words))
        return ((keys.view(np.uint64) >> 32) * self.shards >> 32).view(np.int64)

    def owner_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the shard that aggregates each word or context. Its lookups already go there."""
        if windows.shape[1] == 1:
            windows = _to_context_windows(windows)
        return self.shard_of(windows[:, 0], windows[:, 1])


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. `counts` holds the packets of all shards.

    Language IDs index `roots`. A word's ID is its 1-based rank in `frequent`, or else its hash.
    Each count is stored per variant: the full model, then one with each of the `folds` held out.
    `tallies` holds statistics of the adjusted counts by order, language and variant.
    """

    order: int
    folds: int
    layout: _Layout
    roots: np.ndarray
    frequent: Broadcast[HashIndex]
    tallies: np.ndarray
    counts: DataFrame


def train(
    texts: DataFrame,
    order: int = 3,
    folds: int = 0,
    keep: Callable[..., DataFrame] = store,
) -> KneserNeyModel:
    """Train a model on `text` for each `lang`, including null. Rows are not deduplicated.

    If `folds` is set, each text's `fold` must be null or less than `folds`. The model then has one
    variant per fold, estimated with that fold's texts held out.
    The model is valid only as long as the counts materialized by `keep` exist.
    """
    if order < 1:
        raise ValueError("order must be positive")
    sc = prepare_session(texts.sparkSession).sparkContext
    texts = texts.select(_language_root_hash(), _variant_index(folds), sanitized_text())
    size = F.sum(F.octet_length("text")).alias("size")
    bytes_by_root = dict(store(texts.groupBy("root").agg(size)).collect())
    roots = np.array(sorted(bytes_by_root), np.int64)
    text_bytes = sum(bytes_by_root.values())
    n_shards = max(MAX_PASSES * sc.defaultParallelism, text_bytes // SHARD_TEXT_BYTES)
    word_index, frequencies = _find_frequent_words(texts, text_bytes)
    layout = _Layout(
        n_shards, int((frequencies * n_shards >= _HOT_WORD_SHARD_FRACTION).sum())
    )
    frequent = sc.broadcast(word_index)

    emit_ngrams = partial(
        _emit_ngrams,
        order=order,
        folds=folds,
        roots=roots,
        frequent=frequent,
        layout=layout,
    )
    ngrams = _map_shards(
        _repartition_by_shard(
            texts.mapInArrow(emit_ngrams, _PACKET_ROW_SCHEMA), n_shards
        ),
        _count_ngrams,
    )
    ngrams = keep(ngrams, **SMALL_ROW_GROUPS)
    partial_sums = _map_shards(ngrams, partial(_emit_partial_sums, layout=layout))
    sums = keep(
        _map_shards(_repartition_by_shard(partial_sums, n_shards), _merge_partial_sums),
        **SMALL_ROW_GROUPS,
    )

    count_stats = np.zeros((order, len(roots), folds + 1, _COUNT_STATS_WIDTH), np.int64)
    emit_stats = partial(_emit_sparse_count_stats, shape=count_stats.shape)
    sparse_stats = _map_shards(
        sums.where(F.col("part") == _TALLIES), emit_stats, "at long, count long"
    )
    for flat_index, count in sparse_stats.groupBy("at").sum("count").collect():
        count_stats.flat[flat_index] = count
    counts = ngrams.union(sums.where(F.col("part") != _TALLIES))
    return KneserNeyModel(order, folds, layout, roots, frequent, count_stats, counts)


def compute_perplexities(
    texts: DataFrame, model: KneserNeyModel, folds: DataFrame | None = None
) -> DataFrame:
    """Compute the per-token `perplexity` of each `unit` (bigint) under the model for its `lang`.

    If the model has folds, a text with a `fold` is scored by the variant that holds that fold out.
    Alternatively, texts can have a `draw` (bigint) join key that matches at most one `fold` row in
    `folds`. That table is joined to the scores to avoid shuffling the texts.
    Rows with the same unit are scored as one text. Units with no words or no model are omitted.
    """
    spark = prepare_session(texts.sparkSession)
    draw = (
        _variant_index(model.folds).cast("bigint") if folds is None else F.col("draw")
    )
    texts = texts.select(
        "unit", draw.alias("draw"), _language_root_hash(), sanitized_text()
    )
    smoothing = _Smoothing.of(model.tallies)
    layout = model.layout
    build_lookups = partial(
        _lookups, roots=model.roots, frequent=model.frequent, layout=layout
    )
    hot_unigrams = spark.sparkContext.broadcast(_hot_unigrams(model, smoothing))
    emit_lookups = partial(
        _emit_lookups,
        find=build_lookups,
        order=model.order,
        smoothing=smoothing,
        hot=hot_unigrams,
    )
    score_lookups = partial(
        _score_lookups, layout=layout, smoothing=smoothing, room=_HELD_TEXTS
    )

    # Salt shards skewed by a very frequent bigram: their lookups are split across replicas (lanes).
    loads = _estimate_shard_loads(texts, build_lookups, layout.shards)
    lanes = np.maximum(loads // max(loads.mean(), 1), 1).astype(np.int64)
    lane_to_shard = np.repeat(np.arange(layout.shards), lanes)
    n_passes = min(MAX_PASSES, int(loads.sum()) // TOKENS_PER_PASS + 1)
    weight_cols = _weight_columns(model.folds + 1)
    sum_exprs = [F.sum(name).alias(name) for name in ("n_tokens", *weight_cols)]

    def score_pass(lane_ids: np.ndarray) -> DataFrame:
        shards = lane_to_shard[lane_ids]
        lane_mapping = spark.createDataFrame(
            pa.table({"shard": shards, "lane": lane_ids})
        )
        counts = model.counts.where(
            F.col("shard").between(int(shards[0]), int(shards[-1]))
        )
        replicas = counts.join(F.broadcast(lane_mapping), "shard").select(
            "lane", *_PacketRow._fields[1:]
        )
        lookups = texts.mapInArrow(
            partial(emit_lookups, lanes=lanes, first=lane_ids[0], last=lane_ids[-1]),
            _PACKET_ROW_SCHEMA,
        )
        rows = _repartition_by_shard(
            lookups.union(replicas), len(lane_ids), _SHARDS_PER_SCORING_TASK
        )
        schema = [
            *(f"{name} long" for name in _SCORE_COLUMNS),
            *(f"{name} double" for name in weight_cols),
        ]
        text_scores = rows.mapInArrow(score_lookups, ", ".join(schema)).groupBy("text")
        id_exprs = [F.max(name).alias(name) for name in _ID_COLUMNS]
        text_scores = text_scores.agg(
            *id_exprs, *sum_exprs, F.sum("pending").alias("pending")
        )
        retry_error = F.raise_error(
            "texts changed their order while a lost task was repeated"
        )
        return text_scores.where(
            F.when(F.col("pending") == 0, True).otherwise(retry_error)
        ).drop("text")

    with changed_settings(
        spark, _SHUFFLE_CHECKSUM_CONF
    ), passing_store() as materialize:
        pass_scores = [
            materialize(score_pass(lane_ids))
            for lane_ids in np.array_split(np.arange(lanes.sum()), n_passes)
        ]
        scores = store(
            reduce(DataFrame.union, pass_scores).groupBy(*_ID_COLUMNS).agg(*sum_exprs)
        )
    variant = F.col("draw")
    if folds is not None:
        scores = lookup_join(scores, folds.select("draw", "fold"), "draw")
        variant = _variant_index(model.folds)
    scores = scores.withColumn("weight", F.array(*weight_cols)[variant]).where(
        ~F.isnan("weight")
    )
    mean_log_prob = F.sum("weight") / F.sum("n_tokens")
    return scores.groupBy("unit").agg(F.exp(-mean_log_prob).alias("perplexity"))


@dataclass(frozen=True)
class _Smoothing:
    """Holds `discounts` by order, language, variant and count, and statistics for `unigrams`."""

    discounts: np.ndarray
    unigrams: np.ndarray

    @classmethod
    def of(cls, count_stats: np.ndarray) -> "_Smoothing":
        counts_of_counts = np.moveaxis(count_stats, -1, 0)
        discounts = np.zeros(count_stats.shape)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = counts_of_counts[1] / (
                counts_of_counts[1] + 2 * counts_of_counts[2]
            )
            for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
                estimate = k - (k + 1) * ratio * (
                    counts_of_counts[k + 1] / counts_of_counts[k]
                )
                is_valid = (estimate > 0) & (estimate < k)
                discounts[..., k:] = np.where(is_valid, estimate, fallback)[..., None]
        return cls(discounts, count_stats[0])

    def discounted(
        self, n: int, languages: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the discount to subtract from each count."""
        _, n_variants, _ = self.unigrams.shape
        offsets = (
            languages[:, None] * n_variants + np.arange(n_variants)
        ) * _COUNT_STATS_WIDTH
        return self.discounts[n - 1].take(
            offsets + np.minimum(counts, _COUNT_STATS_WIDTH - 1)
        )

    def freed(
        self, n: int, languages: np.ndarray, context_stats: np.ndarray
    ) -> np.ndarray:
        """Return the total discount mass of each context, given its count statistics."""
        return np.einsum("ijk,ijk->ij", context_stats, self.discounts[n - 1][languages])

    def backoff(
        self, n: int, languages: np.ndarray, context_stats: np.ndarray
    ) -> np.ndarray:
        return _backoff_weights(
            self.freed(n, languages, context_stats), context_stats[..., 0]
        )

    def unknown(self) -> np.ndarray:
        """Return the probability of an out-of-vocabulary word, by language and variant."""
        return (
            self.backoff(1, np.arange(len(self.unigrams)), self.unigrams)
            / OPEN_VOCABULARY
        )

    def unigram(self, languages: np.ndarray, counts: np.ndarray) -> np.ndarray:
        totals = np.maximum(self.unigrams[..., 0], 1).take(languages, 0)
        discounted_probs = (counts - self.discounted(1, languages, counts)) / totals
        return discounted_probs + self.unknown().take(languages, 0)

    def weights_of_sums(
        self, n: int, languages: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Return each word's log gain over an unseen word, or each context's log backoff weight."""
        if n == 1:
            return np.log(self.unigram(languages, sums) / self.unknown()[languages])
        return np.log(self.backoff(n, languages, sums))


class _LookupBatch(NamedTuple):
    """A batch's texts that have words and a model, with the `shards` to query for their `tokens`."""

    texts: pa.RecordBatch
    languages: np.ndarray
    tokens: Words
    shards: np.ndarray


_LookupBuilder = Callable[[Batches], Iterator[_LookupBatch]]


def _language_root_hash() -> Column:
    """Return the hash of a language's empty n-gram, which seeds all its other n-gram hashes."""
    return F.xxhash64("lang").alias("root")


def _variant_index(folds: int) -> Column:
    """Return the index of the variant that holds out a text's fold, or 0 for the full model."""
    return (F.coalesce(F.col("fold") + 1, F.lit(0)) if folds else F.lit(0)).alias(
        "variant"
    )


def _weight_columns(n_variants: int) -> list[str]:
    return [f"weight_{variant}" for variant in range(n_variants)]


def _backoff_weights(discount_mass: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the probability mass each context reserves for lower orders, or 1 if it is unseen."""
    return np.divide(
        discount_mass, totals, out=np.ones_like(discount_mass), where=discount_mass > 0
    )


def _repartition_by_shard(
    rows: DataFrame, shards: int, shards_per_task: int = _SHARDS_PER_TASK
) -> DataFrame:
    """Repartition and sort rows by shard. `shards` is the number of consecutive shard IDs."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        shards, parallelism * math.ceil(shards / shards_per_task / parallelism)
    )
    partitioned = rows.repartitionById(n_partitions, F.col("shard").cast("int"))
    return partitioned.sortWithinPartitions("shard", "part", "n", "sender")


def _map_shards(
    rows: DataFrame,
    func: Callable[[Iterator[_PacketRow]], Batches],
    schema: str = _PACKET_ROW_SCHEMA,
) -> DataFrame:
    """Apply `func` to each shard like a grouped map, but stream rows instead of buffering them."""

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard_rows in _group_by_shard(batches):
            yield from func(shard_rows)

    return rows.mapInArrow(map_partition, schema)


def _group_by_shard(batches: Batches) -> Iterator[Iterator[_PacketRow]]:
    rows = (_PacketRow(**row) for batch in batches for row in batch.to_pylist())
    return (shard_rows for _, shard_rows in groupby(rows, attrgetter("shard")))


def _packets_to_batches(
    packets: Iterable[tuple[int, Packet]], row_type: int, n: int = 0, sender: int = 0
) -> Iterator[pa.RecordBatch]:
    if rows := [
        _PacketRow(shard, row_type, n, sender, packet)._asdict()
        for shard, packet in packets
    ]:
        yield pa.RecordBatch.from_pylist(rows)


def _find_frequent_words(
    texts: DataFrame, text_bytes: int
) -> tuple[HashIndex, np.ndarray]:
    """Return the hashes and relative frequencies of the top tokens, most frequent first."""

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            tokens = _build_tokens(Words.of(batch["text"]), batch["root"].to_numpy())
            yield pa.record_batch(
                list(np.unique_counts(tokens.hashes)), ["word", "times"]
            )

    sample = texts.sample(
        min(1.0, _VOCABULARY_SAMPLE_BYTES / max(text_bytes, 1)), seed=0
    )
    counts = sample.mapInArrow(count_tokens, "word long, times long")
    with passing_store() as materialize:
        counts = materialize(counts.groupBy("word").agg(F.sum("times").alias("times")))
        histogram = sorted(counts.groupBy("times").count().collect(), reverse=True)
        frequencies, n_words = np.array(histogram, np.int64).reshape(-1, 2).T
        cutoff = int(frequencies[n_words.cumsum() > MAX_HOT_NGRAMS].max(initial=0))
        ranked = counts.where(F.col("times") > cutoff).toArrow()
    ranked = ranked.sort_by([("times", "descending"), ("word", "ascending")])
    return HashIndex(ranked["word"].to_numpy()), ranked["times"].to_numpy() / (
        frequencies @ n_words
    )


def _hot_unigrams(
    model: KneserNeyModel, smoothing: _Smoothing
) -> tuple[HashIndex, np.ndarray]:
    """Return IDs and weights of hot words and end markers, whose owner shards are not queried."""
    end_ids = _to_word_ids(_hash_marker(model.roots, _END_MARK), model.frequent.value)
    layout = model.layout

    def emit_hot_weights(rows: Iterator[_PacketRow]) -> Iterator[pa.RecordBatch]:
        for row in rows:
            languages, sums, words = unpack([row.packet])
            hot_idx = np.flatnonzero(
                layout.is_spread(words) | (words == end_ids[languages])
            )
            weights = smoothing.weights_of_sums(
                row.n, languages[hot_idx], sums[hot_idx]
            )
            weight_lists = to_list_array(
                weights.ravel(), np.arange(len(weights) + 1) * weights.shape[1]
            )
            yield pa.record_batch({"gram": words[hot_idx], "weights": weight_lists})

    owned_sums = model.counts.where((F.col("part") == _OWNED) & (F.col("n") <= 2))
    hot_table = _map_shards(
        owned_sums, emit_hot_weights, "gram long, weights array<double>"
    ).toArrow()
    weights = hot_table["weights"].combine_chunks().flatten().to_numpy()
    return _sum_by_ngram(
        [(hot_table["gram"].to_numpy(), weights.reshape(-1, model.folds + 1))]
    )


def _estimate_shard_loads(
    texts: DataFrame, find: _LookupBuilder, shards: int
) -> np.ndarray:
    """Estimate the number of lookups per shard from a sample of the texts."""

    def count_lookups(batches: Batches) -> Iterator[pa.RecordBatch]:
        for lookups in find(batches):
            yield pa.record_batch(
                list(np.unique_counts(lookups.shards)), ["shard", "count"]
            )

    counts = texts.sample(_HOT_KEY_SAMPLE, seed=0).mapInArrow(
        count_lookups, "shard long, count long"
    )
    loads = dict(counts.groupBy("shard").sum("count").collect())
    return np.array([loads.get(shard, 0) for shard in range(shards)]) / _HOT_KEY_SAMPLE


def _hash_marker(roots: np.ndarray, marker: int) -> np.ndarray:
    return chain(roots, np.array([marker]))


def _build_tokens(words: Words, roots: np.ndarray) -> Words:
    offsets = lengths_to_offsets(words.lengths + 2)
    hashes = np.empty(offsets[-1], np.int64)
    is_word = np.ones(offsets[-1], bool)
    for marker_idx, marker in (
        (offsets[:-1], _START_MARK),
        (offsets[1:] - 1, _END_MARK),
    ):
        hashes[marker_idx], is_word[marker_idx] = marker, False
    hashes[is_word] = words.hashes
    repeat_idx = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    run_lengths = np.diff(
        np.flatnonzero(np.diff(repeat_idx, prepend=-1, append=-1) != 1)
    )
    hashes[repeat_idx] = chain(
        hashes[repeat_idx], positions_within_segments(run_lengths)
    )
    return Words(chain(np.repeat(roots, words.lengths + 2), hashes), words.lengths + 2)


def _to_word_ids(hashes: np.ndarray, frequent: HashIndex) -> np.ndarray:
    ranks = frequent.find(hashes) + 1
    return np.where(ranks, ranks, hashes)


def _ngram_windows(
    tokens: Words, at: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at sorted indices `at`, last token first, and their text indices."""
    offsets = lengths_to_offsets(tokens.lengths)
    text_idx = np.repeat(
        np.arange(len(tokens.lengths)), np.diff(np.searchsorted(at, offsets))
    )
    history_lengths = at - offsets[text_idx]
    columns = [
        np.where(
            history_lengths >= lag, tokens.hashes.take(at - lag, mode="clip"), _NO_WORD
        )
        for lag in range(order)
    ]
    return np.array(columns).T, text_idx


def _hash_windows(windows: np.ndarray) -> np.ndarray:
    return reduce(chain, windows.T)


def _to_context_windows(windows: np.ndarray) -> np.ndarray:
    """Add a placeholder next word so that contexts hash differently from identical n-grams."""
    return np.array([np.full(len(windows), _NO_WORD), *windows.T]).T


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in order of first appearance, and each key's group ID."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_idx = np.empty(len(unique_keys), np.int64)
    unique_idx[group_ids] = np.arange(len(keys))
    return unique_idx, group_ids


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of values as an integer key that preserves lexicographic order."""
    major, minor = (pd.factorize(values, sort=True)[0] for values in (first, second))
    return major * len(minor) + minor


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` by group ID."""
    sums = np.zeros((group_ids.max(initial=-1) + 1, *values.shape[1:]), values.dtype)
    width = math.prod(values.shape[1:])
    flat_idx = group_ids[:, None] * width + np.arange(width)
    np.add.at(sums.ravel(), flat_idx.ravel(), values.ravel())
    return sums


def _sum_by_ngram(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[HashIndex, np.ndarray]:
    ngrams, values = map(np.concatenate, zip(*parts))
    group_ids, unique_ngrams = pd.factorize(ngrams)
    return HashIndex(unique_ngrams), _sum_by_group(group_ids, values)


def _count_stats_by_group(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = _sum_by_group(group_ids, counts)
    flat_idx = (
        group_ids[:, None] * counts.shape[1] + np.arange(counts.shape[1])
    ) * _COUNT_STATS_WIDTH
    flat_idx += np.minimum(counts, _COUNT_STATS_WIDTH - 1)
    count_stats = np.bincount(
        flat_idx.ravel(), minlength=sums.size * _COUNT_STATS_WIDTH
    ).reshape(*sums.shape, _COUNT_STATS_WIDTH)
    count_stats[..., 0] = sums
    return count_stats


def _emit_ngrams(
    batches: Batches,
    order: int,
    folds: int,
    roots: np.ndarray,
    frequent: Broadcast[HashIndex],
    layout: _Layout,
) -> Iterator[pa.RecordBatch]:
    """Emit highest-order n-gram counts, pre-aggregated per batch. Lower orders derive from them."""
    variants = np.arange(folds + 1)
    for batch in rebatch_by_text_size(batches):
        seeds = batch["root"].to_numpy()
        tokens = _build_tokens(Words.of(batch["text"]), seeds)
        tokens = Words(_to_word_ids(tokens.hashes, frequent.value), tokens.lengths)
        windows, text_idx = _ngram_windows(
            tokens, np.flatnonzero(tokens.positions), order
        )
        in_training_set = (batch["variant"].to_numpy()[:, None] != variants) | (
            variants == 0
        )
        unique_idx, group_ids = _factorize(_hash_windows(windows))
        counts = _sum_by_group(
            group_ids, in_training_set.astype(np.int64).take(text_idx, 0)
        )
        words = windows.T.take(unique_idx, 1)
        languages = np.searchsorted(roots, seeds)[text_idx[unique_idx]]
        packets = pack_by_destination(
            layout.owner_of(words.T), languages, counts, *words
        )
        yield from _packets_to_batches(packets, _NGRAMS)


def _count_ngrams(rows: Iterator[_PacketRow]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's highest-order counts, keeping n-grams with a common 2+ word suffix adjacent."""
    rows = list(rows)
    languages, counts, *words = unpack(row.packet for row in rows)
    words = np.array(words)
    unique_idx, group_ids = _factorize(_hash_windows(words.T))
    words = words.take(unique_idx, 1)
    sort_idx = np.argsort(reduce(_pair_keys, [*words[1::-1], *words[2:-1]]))
    counts = _sum_by_group(group_ids, counts).take(sort_idx, 0)
    packet = pack(languages[unique_idx[sort_idx]], counts, *words.take(sort_idx, 1))
    return _packets_to_batches([(rows[0].shard, packet)], _NGRAMS)


def _build_ngram_levels(ngrams: Packet) -> list[_NgramLevel]:
    """Build one level per order. Lower orders use continuation counts, except at a text's start."""
    languages, counts, *words = unpack([ngrams])
    words, levels = np.array(words), []
    while len(words) > 1:
        is_complete = words[-1, :, None] != _NO_WORD
        if len(words) > 2:
            is_new_suffix = np.append(
                True, (words[:-1, 1:] != words[:-1, :-1]).any(axis=0)
            )
            unique_idx = np.flatnonzero(is_new_suffix)
            suffixes = np.cumsum(is_new_suffix) - 1
        else:
            unique_idx, suffixes = _factorize(words[0])
            sort_idx = np.argsort(words[0, unique_idx])
            unique_idx = unique_idx[sort_idx]
            suffixes = np.argsort(sort_idx)[suffixes]
        levels.append(_NgramLevel(words.T, languages, counts * is_complete, suffixes))
        counts = _sum_by_group(suffixes, np.where(is_complete, counts > 0, counts))
        words = words[:-1].take(unique_idx, 1)
        languages = languages[unique_idx]
    return [_NgramLevel(words.T, languages, counts, None), *reversed(levels)]


def _find_shared_contexts(
    contexts: np.ndarray, layout: _Layout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the owner shards and indices of contexts that may span shards, sorted by owner."""
    shared_idx = np.flatnonzero(layout.is_spread(contexts[:, 0]))
    owner_shards = layout.owner_of(contexts[shared_idx])
    sort_idx = np.lexsort([*contexts[shared_idx].T[::-1], owner_shards])
    return owner_shards[sort_idx], shared_idx[sort_idx]


def _emit_partial_sums(
    rows: Iterator[_PacketRow], layout: _Layout
) -> Iterator[pa.RecordBatch]:
    """Emit a shard's count statistics and its partial sums for words and shared contexts."""
    (row,) = rows
    (windows, languages, counts, _), *higher_orders = _build_ngram_levels(row.packet)
    packets = pack_by_destination(
        layout.owner_of(windows), languages, counts, *windows.T
    )
    yield from _packets_to_batches(packets, _OWNED, 1, row.shard)
    for n, (windows, languages, counts, _) in enumerate(higher_orders, start=2):
        yield from _packets_to_batches(
            [(row.shard, pack(_count_stats_by_group(languages, counts)))], _TALLIES, n
        )
        shared_idx = np.flatnonzero(layout.is_spread(windows[:, 1]))
        unique_idx, group_ids = _factorize(_hash_windows(windows[shared_idx, 1:]))
        owner_shards, sort_idx = _find_shared_contexts(
            windows[shared_idx[unique_idx], 1:], layout
        )
        unique_idx = shared_idx[unique_idx[sort_idx]]
        count_stats = _count_stats_by_group(group_ids, counts[shared_idx])[sort_idx]
        packets = pack_by_destination(
            owner_shards, languages[unique_idx], count_stats, *windows[unique_idx, 1:].T
        )
        yield from _packets_to_batches(packets, _OWNED, n, row.shard)


def _merge_partial_sums(rows: Iterator[_PacketRow]) -> Iterator[pa.RecordBatch]:
    """Merge partial sums. Each sender gets the totals in its own order, so keys are omitted."""
    for (row_type, n), group in groupby(rows, attrgetter("part", "n")):
        partials = list(group)
        shard = partials[0].shard
        if row_type == _TALLIES:
            yield from _packets_to_batches(
                ((shard, row.packet) for row in partials), row_type, n
            )
            continue
        languages, values, *words = unpack(row.packet for row in partials)
        sizes = [len(*unpack([row.packet[:1]])) for row in partials]
        unique_idx, group_ids = _factorize(reduce(chain, words))
        sums, languages = _sum_by_group(group_ids, values), languages[unique_idx]
        requests = zip(partials, np.split(group_ids, np.cumsum(sizes)))
        responses = (
            (row.sender, pack(sums.take(sum_idx, 0))) for row, sum_idx in requests
        )
        yield from _packets_to_batches(responses, _BORROWED, n, shard)
        yield from _packets_to_batches(
            [(shard, pack(languages, sums, *np.take(words, unique_idx, 1)))], _OWNED, n
        )
        if n == 1:
            yield from _packets_to_batches(
                [(shard, pack(_count_stats_by_group(languages, sums)))], _TALLIES, n
            )


def _emit_sparse_count_stats(
    rows: Iterator[_PacketRow], shape: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    for row in rows:
        (count_stats,) = unpack([row.packet])
        nonzero_idx = np.flatnonzero(count_stats)
        offset = (row.n - 1) * math.prod(shape[1:])
        yield pa.record_batch(
            {"at": offset + nonzero_idx, "count": count_stats.ravel()[nonzero_idx]}
        )


def _compute_log_gains(
    ngrams: Packet,
    replicated_sums: list[_PacketRow],
    layout: _Layout,
    smoothing: _Smoothing,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the log ratio of each n-gram's probability to its backoff estimate, for n >= 2.

    Also yield the log backoff weights of the contexts that are local to this shard.
    """
    unigrams, *higher_orders = _build_ngram_levels(ngrams)
    counts = np.empty_like(unigrams.adjusted)
    request_order = np.argsort(layout.owner_of(unigrams.windows), kind="stable")
    (counts[request_order],) = unpack(
        row.packet for row in replicated_sums if row.n == 1
    )
    probs = smoothing.unigram(unigrams.languages, counts)
    for n, (windows, languages, counts, suffixes) in enumerate(higher_orders, start=2):
        unique_idx, context_ids = _factorize(_hash_windows(windows[:, 1:]))
        contexts = windows.T[1:].take(unique_idx, 1).T
        discounts = smoothing.discounted(n, languages, counts)
        totals = _sum_by_group(context_ids, counts)
        discount_mass = _sum_by_group(context_ids, discounts)
        _, shared_idx = _find_shared_contexts(contexts, layout)
        if len(shared_idx):
            (sums,) = unpack(row.packet for row in replicated_sums if row.n == n)
            totals[shared_idx] = sums[..., 0]
            discount_mass[shared_idx] = smoothing.freed(
                n, languages[unique_idx[shared_idx]], sums
            )
        backoffs = _backoff_weights(discount_mass, totals)
        backoff_probs = backoffs.take(context_ids, 0) * probs.take(suffixes, 0)
        probs = (counts - discounts) / np.maximum(totals, 1).take(
            context_ids, 0
        ) + backoff_probs
        yield _hash_windows(windows), np.log(probs / backoff_probs)
        backoffs[shared_idx] = 1
        yield _hash_windows(_to_context_windows(contexts)), np.log(backoffs)


def _lookups(
    batches: Batches, roots: np.ndarray, frequent: Broadcast[HashIndex], layout: _Layout
) -> Iterator[_LookupBatch]:
    """Tokenize texts and assign each token a shard. Start markers are not predicted and get -1."""
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        seeds = batch["root"].to_numpy()
        is_scored = np.isin(seeds, roots) & (words.lengths > 0)
        if not is_scored.any():
            continue
        hashes = words.hashes
        if words.lengths[~is_scored].any():
            hashes = hashes[np.repeat(is_scored, words.lengths)]
        tokens = _build_tokens(
            Words(hashes, words.lengths[is_scored]), seeds[is_scored]
        )
        word_ids = _to_word_ids(tokens.hashes, frequent.value)
        shards = layout.shard_of(word_ids, np.roll(word_ids, 1))
        shards[lengths_to_offsets(tokens.lengths)[:-1]] = -1
        texts = batch.select(["unit", "draw"]).filter(is_scored)
        languages = np.searchsorted(roots, seeds[is_scored])
        yield _LookupBatch(texts, languages, Words(word_ids, tokens.lengths), shards)


def _emit_lookups(
    batches: Batches,
    find: _LookupBuilder,
    order: int,
    smoothing: _Smoothing,
    hot: Broadcast[tuple[HashIndex, np.ndarray]],
    lanes: np.ndarray,
    first: int,
    last: int,
) -> Iterator[pa.RecordBatch]:
    """Emit lookups for lanes `first` to `last`. A text's unit is the salt that selects the lane.

    The sender ID is a hash of the batch. Each batch's text metadata is routed through a single
    lane, and in the first pass also carries each text's token count and base weights.
    """
    lane_offsets = lengths_to_offsets(lanes)
    first_shard, last_shard = np.searchsorted(lane_offsets, [first, last], "right") - 1
    for texts, languages, tokens, shards in find(batches):
        units = texts["unit"].fill_null(0).to_numpy()
        draws = texts["draw"].to_numpy()
        is_null = np.asarray(texts["unit"].is_null()).astype(np.int64)
        digest = xxh3_64(tokens.hashes)
        digest.update(np.array([units, is_null, draws]))
        sender = digest.intdigest() - (1 << 63)

        selected_idx = np.flatnonzero((first_shard <= shards) & (shards <= last_shard))
        (windows, text_idx), shards = (
            _ngram_windows(tokens, selected_idx, max(order, 2)),
            shards[selected_idx],
        )
        lane_ids = (
            lane_offsets[shards] + chain(units, is_null)[text_idx] % lanes[shards]
        )
        selected_idx = np.flatnonzero((first <= lane_ids) & (lane_ids <= last))
        packets = pack_by_destination(
            lane_ids[selected_idx],
            text_idx[selected_idx],
            *windows.T.take(selected_idx, 1),
        )
        yield from _packets_to_batches(packets, _LOOKUPS, sender=sender)

        n_tokens = np.zeros_like(units)
        base_weights = np.zeros_like(smoothing.unknown()[languages])
        if first == 0:
            n_tokens = tokens.lengths - 1
            base_weights = _compute_base_weights(tokens, languages, smoothing, hot)
        pending = np.bincount(text_idx[selected_idx], minlength=len(texts))
        packet = pack(
            base_weights.view(np.int64),
            pending,
            n_tokens,
            units,
            is_null,
            draws,
            languages,
        )
        metadata_lane = int(first) + sender % int(last - first + 1)
        yield from _packets_to_batches([(metadata_lane, packet)], _TEXTS, sender=sender)


def _compute_base_weights(
    tokens: Words,
    languages: np.ndarray,
    smoothing: _Smoothing,
    hot: Broadcast[tuple[HashIndex, np.ndarray]],
) -> np.ndarray:
    """Compute the text weights that need no shard lookup. NaN if a variant lacks the language."""
    word_index, weights = hot.value
    hot_idx = word_index.find(tokens.hashes)
    base_weights = (tokens.lengths - 1)[:, None] * np.log(
        smoothing.unknown()[languages]
    )
    sums = _sum_by_group(
        tokens.owners[hot_idx >= 0], weights.take(hot_idx[hot_idx >= 0], 0)
    )
    base_weights[: len(sums)] += sums
    return np.where(smoothing.unigrams[languages, :, 0] > 0, base_weights, np.nan)


def _score_lookups(
    batches: Batches, layout: _Layout, smoothing: _Smoothing, room: int
) -> Iterator[pa.RecordBatch]:
    """Compute each shard's weights from its counts, then sum them per text over its lookups.

    Up to `room` texts are buffered and pre-aggregated into one row each across the task's shards.
    """
    buffered = {}
    for rows in _group_by_shard(batches):
        counts = {_NGRAMS: [], _BORROWED: [], _OWNED: []}
        for row_type, group in groupby(rows, attrgetter("part")):
            if row_type in counts:
                counts[row_type] = list(group)
            elif row_type == _TEXTS:
                yield from map(_build_text_metadata_batch, group)
            else:
                for sender, sums in _resolve_lookups(
                    group, *_compute_shard_weights(counts, layout, smoothing)
                ):
                    if sender not in buffered and room < len(sums):
                        yield _build_lookup_result_batch(sender, sums)
                        continue
                    prev_sums = buffered.get(sender, sums[:0])
                    shorter, buffered[sender] = sorted((prev_sums, sums), key=len)
                    buffered[sender][: len(shorter)] += shorter
                    room -= len(buffered[sender]) - len(prev_sums)
    yield from map(_build_lookup_result_batch, buffered, buffered.values())


def _resolve_lookups(
    rows: Iterator[_PacketRow], grams: HashIndex, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each packet's sender with the lookup count and summed weights of each of its texts."""
    for row in rows:
        text_idx, last_words, *history = unpack([row.packet])
        keys, token_weights = (
            np.array([last_words, np.full_like(last_words, _NO_WORD)]),
            0,
        )
        for words in history:
            keys = chain(keys, words)
            weight_idx = grams.find(keys.ravel()).reshape(keys.shape)
            token_weights += weights.take(weight_idx, 0, mode="clip").sum(axis=0)
        sums = [np.bincount(text_idx, column) for column in (None, *token_weights.T)]
        yield row.sender, np.column_stack(sums)


def _build_text_metadata_batch(row: _PacketRow) -> pa.RecordBatch:
    base_weights, pending, n_tokens, units, is_null, draws, languages = unpack(
        [row.packet]
    )
    id_arrays = pa.array(units, mask=is_null > 0), draws, languages
    text_ids = row.sender + np.arange(len(units))
    weights = base_weights.view(np.float64).T
    columns = [*_SCORE_COLUMNS, *_weight_columns(len(weights))]
    return pa.record_batch([text_ids, pending, n_tokens, *id_arrays, *weights], columns)


def _build_lookup_result_batch(sender: int, sums: np.ndarray) -> pa.RecordBatch:
    text_idx = np.flatnonzero(sums[:, 0])
    n_resolved, *weights = sums[text_idx].T
    null_arrays = [pa.nulls(len(text_idx), pa.int64())] * len(_SCORE_COLUMNS[2:])
    columns = [*_SCORE_COLUMNS, *_weight_columns(len(weights))]
    return pa.record_batch(
        [sender + text_idx, -n_resolved.astype(np.int64), *null_arrays, *weights],
        columns,
    )


def _compute_shard_weights(
    counts: dict[int, list[_PacketRow]], layout: _Layout, smoothing: _Smoothing
) -> tuple[HashIndex, np.ndarray]:
    """Return a shard's n-gram index and weights by variant. Entry 0 covers all unseen n-grams.

    A word's weight is applied at the next token, and a shared context's at its own last word.
    """
    parts = [(np.array([_NO_WORD]), np.zeros((1, smoothing.unigrams.shape[1])))]
    for row in counts[_NGRAMS]:
        parts += _compute_log_gains(row.packet, counts[_BORROWED], layout, smoothing)
    for row in counts[_OWNED]:
        languages, sums, *words = unpack([row.packet])
        windows = np.array(words).T
        weights = smoothing.weights_of_sums(row.n, languages, sums)
        if len(words) == 1:
            windows = _to_context_windows(windows)
            weights[layout.is_spread(*words)] = 0
        parts.append((_hash_windows(windows), weights))
    return _sum_by_ngram(parts)

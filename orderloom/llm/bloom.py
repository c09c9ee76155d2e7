"""A size-bounded Bloom filter for pruning non-matching rows before a shuffle."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Capped at 32 MiB. Exceeding capacity only adds false positives, which the exact join removes.
MAX_WORDS = 1 << 22
KEYS_PER_WORD = 3

# A key's low bits select a 64-bit word. The six bits at each of these offsets select a bit in it.
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        masks = np.zeros_like(keys)
        for shift in _BIT_SHIFTS:
            masks |= 1 << (keys >> shift & 63)
        return self.words[keys & len(self.words) - 1] & masks == masks


def broadcast_bloom_filter(materialized_keys_df: DataFrame) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter from a single column of 64-bit hashes.

    The input is scanned twice. Only the filter's bits are collected to the driver.
    """
    keys = materialized_keys_df.toDF("key")
    num_words = min(
        MAX_WORDS, 2 ** math.ceil(math.log2(keys.count() / KEYS_PER_WORD + 1))
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = F.col("key").bitwiseAND(num_words - 1).cast("int").alias("word")
    word_masks = (
        keys.groupBy(word_index).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(BloomFilter(words))

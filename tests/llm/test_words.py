import pickle

import numpy as np
import pyarrow as pa

from orderloom.llm.hash_index import HashIndex
from orderloom.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS


def test_word_hashes_are_equal_iff_words_are_equal():
    # Synthetic words across a range of lengths that differ by one byte or only in length.
    similar_words = [
        f"{'x' * n}{char}{'x' * m}"
        for n in range(70)
        for char in "xy\0"
        for m in range(9)
    ]
    texts = [*EDGE_CASE_TEXTS, *similar_words, "\t".join(similar_words), "", None]
    words = Words.of(pa.array(["left out", *texts])[1:])
    tokenized = [(text or "").encode().split() for text in texts]
    pairs = set(
        zip(
            (word for tokens in tokenized for word in tokens),
            words.hashes.tolist(),
            strict=True,
        )
    )
    assert words.lengths.tolist() == list(map(len, tokenized))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


def test_hash_index_handles_low_bit_collisions():
    keys = np.array([5 << 40, -(2**63), 7, 0, 1 << 40, -1])
    index = pickle.loads(pickle.dumps(HashIndex(keys)))
    assert index.find(np.append(keys, [3 << 40, 8])).tolist() == [
        0,
        1,
        2,
        3,
        4,
        5,
        -1,
        -1,
    ]
    assert HashIndex(keys[:0]).find(keys).tolist() == [-1] * 6

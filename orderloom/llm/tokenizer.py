"""A byte-level BPE tokenizer that operates on Arrow batches.

Token ids are packed into binary values as little-endian unsigned 32-bit integers.

The tokenizer's split pattern never extends a token from a non-whitespace character into whitespace.
Text can therefore be split at those boundaries into words, each with its leading whitespace, that
encode independently. Most words are cached, and only cache misses go to the tokenizers library.
"""

import json
import os
import sys
from collections.abc import Callable
from functools import cache, cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm.arrays import lengths_to_offsets, to_binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-worker limits on the cache of encoded words, in entries and in bytes.
REMEMBERED_WORDS = 1 << 18
MAX_CACHE_BYTES = 16 << 20

_WORDS_PER_CALL = 512
_IS_ASCII_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(
    spark: SparkSession, path: str | None
) -> Callable[[], "ByteBpe"]:
    """Broadcast a tokenizer file and return a function that tasks call to load the tokenizer."""
    definition = Path(path or default_tokenizer_path()).read_text("utf-8")
    _require_independent_words(json.loads(definition))
    broadcast_definition = spark.sparkContext.broadcast(definition)
    return lambda: _load_tokenizer(broadcast_definition.value)


class ByteBpe:
    """Encodes and decodes exactly like the tokenizers library, without adding or skipping tokens."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._spellings = _build_token_bytes_table(json.loads(definition))
        self._token_lengths = (
            pc.binary_length(self._spellings).to_numpy().astype(np.int32)
        )
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as packed token ids."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = word_bounds(data, text_offsets)
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        words = dict_array.dictionary
        word_ids = pa.concat_arrays(
            [self._word_ids, self.encode_afresh(words[n_cached:])]
        )
        self._remember(words, word_ids)
        packed, packed_offsets = flatten_bytes(
            word_ids.take(dict_array.indices[n_cached:])
        )
        return to_binary_array(
            packed, packed_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def encode_afresh(self, texts: pa.Array) -> pa.Array:
        """Encode without the cache. Texts that meet at a word boundary share a library call."""
        data, offsets = flatten_bytes(texts)
        can_merge = np.isin(offsets, word_bounds(data, offsets[:0]))
        can_merge[::_WORDS_PER_CALL] = False
        merged_texts = (
            to_binary_array(data, offsets[~can_merge])
            .cast(pa.large_string())
            .to_pylist()
        )
        encode = self._library.encode_batch_fast
        encoded = (
            encode([text], add_special_tokens=False)[0].ids for text in merged_texts
        )
        return self.cut_at(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), offsets
        )

    def cut_at(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Pack the ids of the tokens that start between consecutive byte offsets in the text."""
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), offsets)
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed ids to text, skipping unknown ids and replacing invalid UTF-8."""
        unknown_id = len(self._spellings) - 1

        def decode_ids(ids: bytes) -> str:
            tokens = self._spellings.take(
                np.frombuffer(ids, TOKEN_ID_DTYPE).clip(max=unknown_id)
            )
            return str(flatten_bytes(tokens)[0], "utf-8", "replace")

        texts = [decode_ids(ids.as_py()) if ids.is_valid else None for ids in packed]
        return pa.array(texts, pa.string())

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _remember(self, words: pa.Array, word_ids: pa.Array) -> None:
        """Update the cache. On overflow, evict the newer half: frequent words tend to come first."""
        while (
            len(words) > REMEMBERED_WORDS
            or words.nbytes + word_ids.nbytes > MAX_CACHE_BYTES
        ):
            words, word_ids = words[: len(words) // 2], word_ids[: len(words) // 2]
        self._words, self._word_ids = words, word_ids


def word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return `text_offsets` plus each UTF-8 offset where ASCII whitespace follows non-whitespace."""
    is_whitespace = _IS_ASCII_WHITESPACE[data]
    candidates = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    suffixes = (
        data[np.maximum(candidates - 2, 0)].astype(np.uint16) << 8
        | data[candidates - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~_unicode_whitespace_suffix_mask()[suffixes]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _unicode_whitespace_suffix_mask() -> np.ndarray:
    """Return a lookup mask of the byte pairs that can end a non-ASCII whitespace character."""
    characters = np.arange(128, sys.maxunicode + 1, dtype="<u4").view("<U1")
    mask = np.zeros(1 << 16, bool)
    for whitespace in characters[np.strings.isspace(characters)]:
        mask[int.from_bytes(whitespace.encode()[-2:])] = True
    return mask


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def _build_token_bytes_table(definition: dict) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final empty entry for unknown ids.

    The tokenizer file stores printable bytes as is and maps the rest to code points from 256 up.
    """
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(escaped_bytes)}
    vocab = definition["model"]["vocab"].items()
    token_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab
    }
    token_bytes |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return pa.array(
        [token_bytes.get(i, b"") for i in range(max(token_bytes) + 2)],
        pa.large_binary(),
    )


def _require_independent_words(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_standard_bpe = (
        definition["normalizer"] is None
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not model["dropout"]
    )
    if not is_standard_bpe or any(
        map(_crosses_word_boundary, definition["added_tokens"])
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern is supported"
        )


def _crosses_word_boundary(token: dict) -> bool:
    has_whitespace = any(character.isspace() for character in token["content"])
    return has_whitespace or token["lstrip"] or token["rstrip"]

"""Exact token counts without a shuffle and without materializing token ids.

A text's token count is the sum of its pre-tokens' counts. Each task looks these up in two tiers: a
broadcast hash table of frequent pre-tokens, then a per-worker cache that falls back to the encoder.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.llm.batches import (
    to_byte_buffer,
    map_slices,
    broadcast_value,
    segment_sums,
    sanitize_text,
)
from insightmill.llm.bpe import Tokenizer
from insightmill.llm.frequent_items import find_frequent_items
from insightmill.llm.pretoken_cache import PretokenCache

_MAX_KEY_BYTES = 15
_SLOTS_PER_ENTRY = 4
# Odd constants for multiplicative hashing, which mix both halves of a key into the high bits.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, frequent: Sequence[bytes] | None = None
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for the full `text`, both 0 if it is null or empty.

    Existing columns with these names are replaced. `frequent` lists the pre-tokens to broadcast and
    defaults to the result of `frequent_pretokens`. It affects only performance, never the counts.
    """
    frequent = frequent_pretokens(docs, tokenizer) if frequent is None else frequent
    get_counter = broadcast_value(
        docs.sparkSession, _TwoTierCounter(tokenizer, frequent)
    )
    text = sanitize_text("text")
    n_tokens = map_slices(text, lambda texts: get_counter().count_all(texts), "long")
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens}
    )


def frequent_pretokens(
    docs: DataFrame, tokenizer: Tokenizer, most: int = 1 << 16
) -> list[bytes]:
    """Return up to `most` frequent short pre-tokens from the full texts, most frequent first.

    This scans `docs` once. Reuse the result to skip the scan when counting similar texts.
    """
    split = tokenizer.pretokenizer.split
    texts = docs.select(sanitize_text("text"))
    return find_frequent_items(
        texts, lambda batch: split(batch).as_array(), most, _MAX_KEY_BYTES
    )


class LengthTable:
    """A hash table mapping short pre-tokens to token counts, using 17 bytes per slot.

    Each key packs the pre-token and its byte length into two integers, so there are no false
    positives. On a collision, the first pre-token keeps the slot and lookups of the others miss.
    """

    def __init__(self, lengths: dict[bytes, int]):
        entries = {
            text: length
            for text, length in lengths.items()
            if len(text) <= _MAX_KEY_BYTES
        }
        slot_bits = max(1, _SLOTS_PER_ENTRY * len(entries) - 1).bit_length()
        self._shift = np.uint64(64 - slot_bits)
        self._heads, self._tails = np.zeros((2, 1 << slot_bits), np.uint64)
        self._lengths = np.zeros(1 << slot_bits, np.uint8)
        heads, tails = _pack_keys(*to_byte_buffer(pa.array(list(entries), pa.binary())))
        slots, first_indices = np.unique(self._slots(heads, tails), return_index=True)
        self._heads[slots], self._tails[slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        self._lengths[slots] = np.array(list(entries.values()), np.uint8)[first_indices]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each slice of `data` delimited by `offsets`, or 0 on a miss."""
        heads, tails = _pack_keys(data, offsets)
        slots = self._slots(heads, tails)
        is_hit = (self._heads[slots] == heads) & (self._tails[slots] == tails)
        return (self._lengths[slots] * is_hit).astype(np.int64)

    def _slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return (
            (heads * _HASH_MULTIPLIERS[0] + tails * _HASH_MULTIPLIERS[1]) >> self._shift
        ).view(np.int64)


class _TwoTierCounter:
    def __init__(self, tokenizer: Tokenizer, frequent: Sequence[bytes]):
        self._tokenizer = tokenizer
        self._table = LengthTable(
            {pretoken: self._length(pretoken) for pretoken in frequent}
        )

    def count_all(self, texts: pa.Array) -> pa.Array:
        pretokens = self._tokenizer.pretokenizer.split(texts)
        lengths = self._table.find(pretokens.data, pretokens.cuts)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._cache.get_all(
            pretokens.as_array().take(misses)
        ).to_numpy()
        return pa.array(segment_sums(lengths, pretokens.firsts))

    @cached_property
    def _cache(self) -> PretokenCache:
        return PretokenCache(self._length, pa.int32())

    def _length(self, pretoken: bytes) -> int:
        return len(self._tokenizer.encode_pretoken(pretoken))


def _pack_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into two 64-bit integers.

    The head holds the first 8 bytes. The tail holds the next 7 and the byte length, capped at 16.
    """
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    words = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _MAX_KEY_BYTES + 1)
    heads = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    tails = words[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return heads, tails << np.uint64(8) | sizes.view(np.uint64)

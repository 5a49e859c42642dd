"""Byte-level BPE using longest-match backtracking instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens. The encoder picks the
longest token compatible with the previous one and backtracks at a dead end. Dead ends are never
revisited, so the running time is linear in the input length.
"""

import json
import os
from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa

from insightmill.llm.batches import from_byte_buffer, to_byte_buffer, get_offsets
from insightmill.llm.pretoken_cache import PretokenCache
from insightmill.llm.pretokens import Pretokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

_BYTE_VOCAB_SIZE = 256
_PAIR_CACHE_SIZE = 1 << 16


class Tokenizer:
    """Byte-level BPE encoder and decoder. Its memory footprint scales with the vocabulary file.

    Tokens are identified internally by rank: the 256 bytes first, then the merges in order.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ):
        tokens = [bytes([byte]) for byte in range(_BYTE_VOCAB_SIZE)] + [
            a + b for a, b in merges
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._halves = [None] * _BYTE_VOCAB_SIZE + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {pair: rank for rank, pair in enumerate(self._halves) if pair}
        if len(ranks) < len(tokens) or any(
            max(p) >= rank for p, rank in self._merged.items()
        ):
            raise ValueError("every merge must make a new token from two earlier ones")
        self._ids = [ids[token] for token in tokens]
        self._sizes = list(map(len, tokens))
        self._reserved = dict(special_tokens)
        self._automaton, self._shorter = self._index_reachable(tokens)
        by_id = {
            token_id: token
            for token, token_id in (*ids.items(), *special_tokens.items())
        }
        # Lookup table for decoding. Unknown ids map to the last entry, which is empty.
        decode_table = [by_id.get(token_id, b"") for token_id in range(max(by_id) + 2)]
        self._spelled = pa.array(decode_table, pa.large_binary())
        self.pretokenizer = Pretokenizer(special_tokens)

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> "Tokenizer":
        """Load a `tokenizers` JSON file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`.

        Only the driver needs the file. Truncation, padding and post-processing are ignored, and
        settings that would produce different ids from plain byte-level BPE are rejected.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path.name} is not a plain byte-level BPE tokenizer")
        unicode_to_byte = _build_unicode_to_byte_map()
        model = config["model"]

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        ids = {
            to_bytes(token): n
            for token, n in model["vocab"].items()
            if token not in added
        }
        special_tokens = {token.encode(): token_id for token, token_id in added.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            special_tokens | ids,
            [(to_bytes(a), to_bytes(b)) for a, b in pairs],
            special_tokens,
        )

    def encode_pretoken(self, pretoken: bytes) -> list[int]:
        """Encode a non-empty pre-token as token ids."""
        if pretoken in self._reserved:
            return [self._reserved[pretoken]]
        lengths = self._sizes
        longest_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = [0] * len(pretoken)
        for end_index, token in self._automaton.iter(pretoken.decode("latin-1")):
            longest_match[end_index + 1 - lengths[token]] = token
        dead_end = bytearray(len(pretoken) + 1)
        stack, start, token = [], 0, longest_match[0]
        while True:
            end = start + lengths[token]
            if not dead_end[end] and (not stack or is_compatible(stack[-1], token)):
                stack.append(token)
                if end == len(pretoken):
                    return [self._ids[rank] for rank in stack]
                start, token = end, longest_match[end]
            elif token >= _BYTE_VOCAB_SIZE:
                token = longest_prefix[token]
            else:
                dead_end[start] = True
                token = stack.pop()
                start -= lengths[token]

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running BPE only on distinct, uncached pre-tokens."""
        pretokens = self.pretokenizer.split(texts)
        data, byte_offsets = to_byte_buffer(
            self._packed_ids.get_all(pretokens.as_array())
        )
        list_offsets = pa.array(byte_offsets[pretokens.firsts] // 4, pa.int32())
        return pa.ListArray.from_arrays(list_offsets, data.view(np.int32))

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spelled) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = to_byte_buffer(self._spelled.take(ids))
        list_offsets = get_offsets(id_lists)
        raw_texts = from_byte_buffer(
            data, byte_offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def __getstate__(self) -> dict:
        """Exclude caches when pickling the tokenizer for workers."""
        cache_attrs = ("_packed_ids", "_compatible")
        return {
            name: value for name, value in vars(self).items() if name not in cache_attrs
        }

    @cached_property
    def _packed_ids(self) -> PretokenCache:
        def encode_and_pack(pretoken: bytes) -> bytes:
            return array("i", self.encode_pretoken(pretoken)).tobytes()

        return PretokenCache(encode_and_pack, pa.binary())

    @cached_property
    def _compatible(self) -> Callable[[int, int], bool]:
        """The token pair compatibility check, memoized in a per-worker LRU cache."""
        return lru_cache(_PAIR_CACHE_SIZE)(
            lambda a, b: self._stay_apart(a, b, len(self._halves))
        )

    def _stay_apart(self, left: int, right: int, horizon: int) -> bool:
        """Return True if no merge with a rank below `horizon` crosses the two tokens' boundary.

        Merges at the boundary are undone in reverse order. Equal-rank merges apply left to right,
        so a merge across the boundary also takes precedence over an equal-rank one to its right.
        """
        while self._merged.get((left, right), horizon) >= horizon:
            if left < _BYTE_VOCAB_SIZE and right < _BYTE_VOCAB_SIZE:
                return True
            if left > right:
                horizon, left = left, self._halves[left][1]
            else:
                horizon, right = right + 1, self._halves[right][0]
        return False

    def _index_reachable(
        self, tokens: list[bytes]
    ) -> tuple[ahocorasick.Automaton, dict[int, int]]:
        """Build an automaton of reachable tokens and map each to its longest reachable prefix."""
        reachable = set(range(_BYTE_VOCAB_SIZE))
        for pair, rank in self._merged.items():
            if reachable.issuperset(pair) and self._stay_apart(*pair, horizon=rank):
                reachable.add(rank)
        ranks = {tokens[rank].decode("latin-1"): rank for rank in reachable}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        longest_prefix = {}
        for token, rank in ranks.items():
            automaton.add_word(token, rank)
            if rank >= _BYTE_VOCAB_SIZE:
                prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
                longest_prefix[rank] = next(
                    ranks[prefix] for prefix in prefixes if prefix in ranks
                )
        automaton.make_automaton()
        return automaton, longest_prefix


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the vocabulary's substitute characters (from U+0100) to non-printable bytes and space."""
    remapped_bytes = [
        byte
        for byte in range(_BYTE_VOCAB_SIZE)
        if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(remapped_bytes, start=0x100))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    boundary_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type", "BPE"), pretokenizer.get("type")) == ("BPE", "ByteLevel")
        and pretokenizer.get("use_regex", True)
        and not (config["normalizer"] or pretokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in boundary_flags
        )
    )

r"""Vectorized pre-tokenization of text batches for byte-level BPE.

Array operations on the UTF-8 bytes produce the same splits as the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from insightmill.llm.batches import from_byte_buffer, to_byte_buffer

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_NUM_CODE_POINTS = 0x110000


class Pretokens(NamedTuple):
    """Pre-token `i` is `data[cuts[i]:cuts[i + 1]]`; text `j` starts at pre-token `firsts[j]`."""

    data: np.ndarray
    cuts: np.ndarray
    firsts: np.ndarray

    def as_array(self) -> pa.Array:
        return from_byte_buffer(self.data, self.cuts)


class Pretokenizer:
    """Splits texts into pre-tokens. Each of the `reserved_tokens` is always a single pre-token."""

    def __init__(self, reserved_tokens: Iterable[bytes] = ()):
        longest_first = sorted(reserved_tokens, key=len, reverse=True)
        self._reserved = longest_first and re.compile(
            b"|".join(map(re.escape, longest_first))
        )

    def split(self, texts: pa.Array) -> Pretokens:
        data, text_offsets = to_byte_buffer(texts)
        reserved_spans = self._reserved_spans(data, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[reserved_spans.ravel()] = True
        char_classes = self._kinds_of_bytes(data)
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_last_whitespace(is_start, is_hard_boundary, data, char_classes == _WHITE)
        _split_contractions(is_start, is_hard_boundary, data)
        for start, end in reserved_spans:
            is_start[start + 1 : end] = False
        token_offsets = np.flatnonzero(is_start)
        return Pretokens(
            data, token_offsets, np.searchsorted(token_offsets, text_offsets)
        )

    def _reserved_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        text_spans = (
            pairwise(text_offsets)
            if self._reserved and self._reserved.search(data)
            else ()
        )
        return _match_spans(
            match
            for span in text_spans
            for match in self._reserved.finditer(data, *span)
        )

    @cached_property
    def _kinds(self) -> np.ndarray:
        """Lookup table from code point to character class; non-ASCII entries are filled lazily."""
        char_classes = np.full(_NUM_CODE_POINTS, _UNKNOWN, np.uint8)
        char_classes[:128] = [
            _classify_character(chr(code_point)) for code_point in range(128)
        ]
        return char_classes

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256]), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, since regex engines differ in Unicode version."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, example in _CHAR_CLASS_EXAMPLES.items()
        if len(split(example + character)) == 1
    )
    return next(matches, _WHITE)


def _split_last_whitespace(
    is_start: np.ndarray,
    is_hard_boundary: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; attach a plain space to the word."""
    positions = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    final_byte = data[positions]
    is_start[positions + 1] = final_byte != ord(" ")
    non_ascii = np.flatnonzero(final_byte >= 0x80)
    positions[non_ascii] -= np.where(data[positions[non_ascii] - 1] >= 0xC0, 1, 2)
    is_start[positions] = True


def _split_contractions(
    is_start: np.ndarray, is_hard_boundary: np.ndarray, data: np.ndarray
) -> None:
    """Make each contraction suffix its own pre-token if its apostrophe already starts one."""
    start, end = _match_spans(_CONTRACTION_PATTERN.finditer(data)).T
    is_valid = (
        is_start[start] & ~is_hard_boundary[start + 1] & ~is_hard_boundary[end - 1]
    )
    is_start[start[is_valid] + 1] = False
    is_start[end[is_valid]] = True


def _match_spans(matches: Iterable[re.Match]) -> np.ndarray:
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2)

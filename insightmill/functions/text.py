"""Locale-independent text helpers that operate on code points."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_LENGTH = 200

# Matches a sequence of alphabetic characters, or a single kana, Han or Hangul character.
_WORD_PATTERN = r"[a-z'\u00df-\u1fff]+|[\u3041-\ud7a3]"


def text_preview(text: Column | str, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate text to `length` characters for display."""
    return F.substring(text, 1, length)


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, for matching equal texts without shuffling them."""
    return F.unhex(F.sha2(text, 256))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams in `text`.

    Uses a single regex pass. Taking a substring at each offset would be quadratic in the text
    length, because each call scans from the start of the UTF-8 bytes.
    """
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def words(text: Column | str) -> Column:
    """Split text into lowercase words. Each kana, Han or Hangul character counts as a word."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)

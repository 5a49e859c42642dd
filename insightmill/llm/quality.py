"""A quality filter: two fixed checks, then interpretable rules learned from labelled documents."""

import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.llm.batches import as_bytes, map_slices, sanitize_text
from insightmill.llm.decision_list import Rule, first_match, learn_rules

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The bytes that each statistic counts. UTF-8 continuation bytes are excluded so that a multi-byte
# character is counted once.
_COUNTED_BYTES = {
    "word_chars": set(range(256))
    - set(string.whitespace.encode())
    - set(range(0x80, 0xC0)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_BYTE_CLASSES = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _COUNTED_BYTES.values()
    ],
    np.int64,
)
STATISTICS = ("n_words", "n_lines", "n_dup_lines", "n_repeat_words", *_COUNTED_BYTES)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the `STATISTICS` counts for the full text, all zero if null or empty.

    Words are split on ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines` counts
    those that duplicate an earlier line. `n_repeat_words` counts the words covered by any word
    trigram that occurs more than once, including its first occurrence.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return map_slices(sanitize_text(text), _compute_batch_statistics, schema)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> list[Rule]:
    """Learn rules that reject the documents whose `quality` in `labels` is 0.

    Samples up to `max_examples` labelled documents by id hash and collects their statistics to the
    driver. If a document has several labels, the lowest is used. Null labels, labels with no
    matching document and documents that already fail the fixed checks are ignored. Returns an
    empty list unless there are both good and bad examples.
    """
    sample_key = F.xxhash64("doc_id")
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("quality")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(sample_key).limit(max_examples)
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.select("doc_id", "bad", text_statistics("text").alias("statistics"))
    statistics = F.col("statistics")
    features = _build_features(statistics)
    examples = (
        sample.orderBy(sample_key, statistics)
        .limit(max_examples)
        .filter(~_fails_base_rules(statistics))
        .select("bad", *(value.alias(name) for name, value in features.items()))
        .toArrow()
    )
    feature_values = {name: examples[name].to_numpy() for name in features}
    return learn_rules(feature_values, examples["bad"].to_numpy())


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, the text statistics, `base_failed`, `kept` and `rule` for each input row.

    `base_failed` is true if the text has fewer than 50 words (including null and empty texts) or
    over half of its words are repeated. `rule` is the first learned rule that rejects it, or null.
    """
    doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    statistics = F.col("statistics")
    return doc_stats.select(
        "doc_id",
        "statistics.*",
        _fails_base_rules(statistics).alias("base_failed"),
        _passes_quality_rules(statistics, rules).alias("kept"),
        first_match(rules, _build_features(statistics)).alias("rule"),
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns, without a shuffle."""
    return docs.filter(_passes_quality_rules(text_statistics("text"), rules))


def _passes_quality_rules(statistics: Column, rules: Sequence[Rule]) -> Column:
    return (
        ~_fails_base_rules(statistics)
        & first_match(rules, _build_features(statistics)).isNull()
    )


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    n_repeated = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _build_features(statistics: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": statistics["n_words"].cast("double"),
    }


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    counts = np.array([_compute_statistics(text) for text in as_bytes(texts)], np.int64)
    return pa.StructArray.from_arrays(list(counts.T), STATISTICS)


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        *class_counts,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, (1, 1, 1)))

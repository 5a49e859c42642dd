"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes some of the words at a position and ignores the others. Document seeds are
joined to benchmark seeds, and each hit is verified by comparing the surrounding words. Only
built-in Spark functions are used. A fixed-size Bloom filter drops almost all seeds map-side, so
shuffle volume scales with the amount of contamination rather than the size of the corpus.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.llm.corpus import document_key, unique_column_name
from insightmill.operators.joins import is_broadcastable, join_dimension
from insightmill.sources import materialize

# A word is a run of letters, marks and digits, or one character in scripts written without spaces.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
# Maximum number of 64-bit rows in the Bloom filter, regardless of benchmark size.
_SIEVE_ROWS = 1 << 21
_BLOOM_BIT_SHIFTS = (32, 40, 48)


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and the spaced seed masks that detect every such overlap.

    A document overlaps an item if they share `window` consecutive words with at most
    `substitutions` mismatches. In a mask, `#` is a hashed word and `-` is an ignored word. Raises
    `ValueError` if the masks would miss an overlap for any combination of substitution positions.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#-######", "###-####", "####--#--##")

    def __post_init__(self) -> None:
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("a mask must start and end with #")
        if len(self.context) > 63:
            raise ValueError("the window is too wide for the shortest mask")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.hashed_offsets
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def hashed_offsets(self) -> list[list[int]]:
        return [
            [i for i, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]

    @property
    def context(self) -> range:
        """Offsets from a seed's first word that a window containing the seed can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `first_word` and `last_word` per overlapping document and item.

    Case, punctuation and whitespace are ignored. The word positions are zero-based and span all
    overlaps between the document and the item. An item too short to fill a window must match in
    full, and one shorter than the shortest mask is too generic and never matches. Null and empty
    texts have no overlaps. Rows with the same id and text are deduplicated.
    """
    overlaps = _find_overlaps(docs, _build_item_seeds(benchmark, scheme), scheme)
    return overlaps.select("key.doc_id", "item_id", "first_word", "last_word")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return `doc_id` and a `contaminated` flag for each input row.

    For contaminated rows, `item_id` is the smallest overlapping item id, and `first_word` and
    `last_word` span the overlaps with all items. See `find_benchmark_overlaps` for matching rules.
    """
    matches = _find_contaminated_docs(docs, benchmark, scheme)
    joined = docs.select(document_key().alias("key")).join(matches, "key", "left")
    contaminated = F.isnotnull("first_word").alias("contaminated")
    return joined.select(
        "key.doc_id", contaminated, "item_id", "first_word", "last_word"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    keys = _find_contaminated_docs(docs, benchmark, scheme).select(
        F.col("key").alias(key_col)
    )
    contaminated = materialize(keys, "contaminated")
    contaminated = (
        F.broadcast(contaminated) if is_broadcastable(contaminated) else contaminated
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated, key_col, "left_anti")
        .drop(key_col)
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Return one row per contaminated document.

    Passages shared by several items are deduplicated first to avoid a many-to-many join between
    those items and their matching documents.
    """
    passages = _build_item_seeds(benchmark, scheme).groupBy(
        "seed", "item_context", "needed"
    )
    overlaps = _find_overlaps(
        docs, passages.agg(F.min("item_id").alias("item_id")), scheme
    )
    return overlaps.groupBy("key").agg(
        F.min("item_id").alias("item_id"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )


def _build_item_seeds(benchmark: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Return each item's seeds with their context words and the matches `needed` per window."""
    min_matches = F.least(F.size("words"), F.lit(scheme.window - scheme.substitutions))
    return _generate_seeds(benchmark, F.col("item_id"), scheme).select(
        "item_id",
        "seed",
        _context_words(scheme).alias("item_context"),
        min_matches.alias("needed"),
    )


def _find_overlaps(
    docs: DataFrame, item_seeds: DataFrame, scheme: SeedScheme
) -> DataFrame:
    item_seeds = materialize(item_seeds, "benchmark-seeds")
    candidates = _bloom_filter_seeds(
        _generate_seeds(docs, document_key().alias("key"), scheme), item_seeds
    )
    hits = candidates.select(
        "key", "position", "seed", _context_words(scheme).alias("context")
    )
    joined = join_dimension(
        materialize(hits, "seed-hits"), item_seeds, ["seed"], ["key"]
    )
    overlap_bits = F.col("shared")
    start = F.col("position") + scheme.context.start
    return (
        joined.withColumn("equal", _match_bitmask(scheme))
        .withColumn(
            "shared", _matching_window_bits(F.col("equal"), F.col("needed"), scheme)
        )
        .groupBy("key", "item_id")
        .agg(
            F.min(start + _highest_bit(overlap_bits.bitwiseAND(-overlap_bits))).alias(
                "first_word"
            ),
            F.max(start + _highest_bit(overlap_bits)).alias("last_word"),
        )
        .filter(F.isnotnull("first_word"))
    )


def _generate_seeds(texts: DataFrame, id_col: Column, scheme: SeedScheme) -> DataFrame:
    """Return one row per `position` and mask, with its `seed` and the text's hashed `words`.

    Within a whole-stage codegen stage, rows reference `words` without copying it. Outer explodes
    are used because Spark would add a filter before an inner explode that tokenizes each text again.
    """
    words = F.regexp_extract_all(F.upper("text"), F.lit(_WORD_PATTERN), 0)
    hashed = texts.select(
        id_col, F.transform(words, lambda w: F.xxhash64(w)).alias("words")
    )
    seeds = [
        F.when(
            F.col("position") + offsets[-1] < F.size("words"),
            F.xxhash64(F.lit(mask_index), *map(_word_at, offsets)),
        )
        for mask_index, offsets in enumerate(scheme.hashed_offsets)
    ]
    exploded = hashed.select("*", F.posexplode_outer("words").alias("position", "word"))
    return exploded.withColumn("seed", F.explode_outer(F.array(*seeds))).filter(
        "seed IS NOT NULL"
    )


def _bloom_filter_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Keep rows whose `seed` may be in `item_seeds` (no false negatives, few false positives)."""
    row_index = F.col("seed").bitwiseAND(_SIEVE_ROWS - 1)
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(seed >> {n} & 63))" for n in _BLOOM_BIT_SHIFTS)
    )
    bloom_filter = item_seeds.groupBy(row_index.alias("sieve_row")).agg(
        F.bit_or(bits).alias("sieve_bits")
    )
    might_contain = (row_index == F.col("sieve_row")) & (
        F.col("sieve_bits").bitwiseAND(bits) == bits
    )
    return doc_seeds.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("position") + offset)


def _context_words(scheme: SeedScheme) -> Column:
    return F.array(*map(_word_at, scheme.context))


def _match_bitmask(scheme: SeedScheme) -> Column:
    """Return a 64-bit mask of the positions where the document and item contexts match."""
    doc_context = F.col("context")
    item_context = F.col("item_context")
    return sum(
        F.when(doc_context[i] == item_context[i], 1 << i).otherwise(0).cast("long")
        for i in range(len(scheme.context))
    )


def _matching_window_bits(
    match_bits: Column, min_matches: Column, scheme: SeedScheme
) -> Column:
    """Keep the `match_bits` that fall in a window with at least `min_matches` bits set."""
    starts = range(len(scheme.context) - scheme.window + 1)
    windows = (
        match_bits.bitwiseAND(((1 << scheme.window) - 1) << start) for start in starts
    )
    matching_windows = (
        F.when(F.bit_count(window) >= min_matches, window).otherwise(0)
        for window in windows
    )
    return reduce(lambda acc, window: acc.bitwiseOR(window), matching_windows)


def _highest_bit(bits: Column) -> Column:
    """Return the index of the highest set bit, or null if none is set."""
    return F.when(bits > 0, F.length(F.bin(bits)) - 1)

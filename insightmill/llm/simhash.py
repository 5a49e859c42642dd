"""Near-duplicate detection with SimHash, using exact Hamming distances between fingerprints.

Distinct fingerprints are grouped into tiles (arrays) by popcount. Two fingerprints whose popcounts
differ by more than the Hamming radius cannot match, so those tile pairs are never generated. All
other pairs are compared exhaustively with NumPy's XOR and bit count.

That alone would be quadratic in the corpus size. A large corpus is therefore first partitioned into
buckets of roughly constant size, using a banding scheme with no false negatives, and tiles are
compared only within a bucket (the `shelf` column).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.llm.batches import as_bytes, map_slices, sanitize_text
from insightmill.llm.components import LINK_SCHEMA, connected_components, union_sets
from insightmill.llm.corpus import document_key, unique_column_name
from insightmill.operators.joins import join_dimension, salted_join
from insightmill.sources import materialize

SHINGLE_WORDS = 3
RADIUS = 3

_BITS = 64
_HASH_SEED = 42
_BUCKET_SIZE = 1 << 15
_HASHES_PER_BATCH = 1 << 15
# Comparisons per NumPy call, sized to fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is set if it is set in over
    half of the XXH64 hashes of the text's shingles, including duplicates. A text shorter than a
    shingle is treated as one shingle. A null or blank text has fingerprint zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    return map_slices(sanitize_text(text), hash_batch, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are linked if their fingerprints differ in at most `radius` bits, and `component_id`
    is the minimum `doc_id` in the connected component. Texts with no words are duplicates of each
    other. Rows with null ids are linked as usual; a group of only such rows has a null component.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius).select(
        "key.doc_id", "fingerprint", F.col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate to exactly one row per group, with the minimum `doc_id` and all its columns."""
    key_col = unique_column_name(docs, "key")
    canonical = _assign_duplicate_groups(docs, shingle_words, radius).filter(
        F.col("key") == F.col("first.key")
    )
    # A semi-join would be pushed below the aggregate, shuffling the texts twice.
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical.select(F.col("key").alias(key_col)).distinct(), key_col)
        .drop(key_col)
    )


def spanning_links(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = _BUCKET_SIZE
) -> DataFrame:
    """Return a sparse set of edges between distinct `fingerprint`s.

    The edges give the same connected components as linking all pairs within `radius`. Each tile
    pair emits at most one edge per fingerprint, regardless of cluster density.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"radius must be from 0 to {_BITS - 1}")
    compare = partial(_compare_tiles, radius=radius)
    return _build_tile_pairs(fingerprints, radius, bucket_size).mapInArrow(
        compare, LINK_SCHEMA
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, and its group's canonical document as `first`."""
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    doc_hashes = materialize(
        docs.select(document_key().alias("key"), simhash), "fingerprints"
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    nodes = materialize(
        doc_hashes.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), "classes"
    )
    # Two Python steps in one task would double each executor's worker pool for all later jobs.
    edges = materialize(spanning_links(nodes.select("fingerprint"), radius), "links")
    components = connected_components(edges)
    linked = materialize(
        nodes.join(components.toDF("fingerprint", "label"), "fingerprint"), "linked"
    )
    canonical = linked.groupBy("label").agg(F.min("first").alias("group_first"))
    remapped = salted_join(
        linked.select("fingerprint", "label"), canonical, ["label"], ["fingerprint"]
    )
    groups = nodes.join(remapped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("first")
    )
    return salted_join(doc_hashes, groups, ["fingerprint"], ["key"])


def _build_tile_pairs(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Pair each `left` tile with the `right` tiles in its bucket with 0 to `radius` more set bits.

    Skewed buckets are split into parts to bound the tile size and spread a dense cluster's
    comparisons across tasks.
    """
    simhash = F.col("fingerprint")
    masks = _shelf_masks(fingerprints.count() / bucket_size, radius)
    bucket_keys = F.array(
        *(simhash.bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    bucketed = fingerprints.select(
        simhash, F.posexplode(bucket_keys).alias("band", "shelf")
    )
    part_counts = bucketed.groupBy("band", "shelf").agg(
        F.ceil(F.count("*") / bucket_size).alias("parts")
    )
    tiles = (
        join_dimension(
            bucketed,
            materialize(part_counts, "shelves"),
            ["band", "shelf"],
            ["fingerprint"],
        )
        .withColumns(
            {
                "weight": F.bit_count(simhash),
                "part": F.pmod(F.xxhash64(simhash), "parts"),
            }
        )
        .groupBy("band", "shelf", "weight", "part")
        .agg(F.collect_list(simhash).alias("tile"), F.max("parts").alias("parts"))
    )
    left_tiles = (
        tiles.toDF("band", "shelf", "own_weight", "own_part", "left", "parts")
        .withColumn(
            "weight", F.explode(F.sequence("own_weight", F.col("own_weight") + radius))
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter("weight > own_weight OR part >= own_part")
    )
    pairs = left_tiles.join(tiles.hint("merge"), ["band", "shelf", "weight", "part"])
    return pairs.select("left", F.col("tile").alias("right"))


def _shelf_masks(n_buckets: float, radius: int) -> list[int]:
    """Return the bitmask that extracts a fingerprint's bucket key for each band.

    Given `radius + n_matching` disjoint bit blocks, two fingerprints within `radius` agree on at
    least `n_matching`, so each combination of that many blocks is a band. More blocks allow more
    buckets but require more bands, so the count is chosen to minimize comparisons: at radius 3,
    four bands for up to 5 billion fingerprints and ten for up to a trillion. If everything fits in
    one bucket, the only mask is zero.
    """
    key_bits = math.ceil(math.log2(max(n_buckets, 1)))

    def block_width(n_matching: int) -> int:
        return min(math.ceil(key_bits / n_matching), _BITS // (radius + n_matching))

    def estimate_cost(n_matching: int) -> float:
        return math.comb(radius + n_matching, n_matching) * max(
            1, n_buckets / 2 ** (n_matching * block_width(n_matching))
        )

    n_matching = min(range(1, _BITS - radius + 1), key=estimate_cost)
    blocks = [
        ((1 << block_width(n_matching)) - 1) << (i * block_width(n_matching))
        for i in range(radius + n_matching)
    ]
    masks = set(map(sum, combinations(blocks, n_matching)))
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _spanning_forest(left.values.to_numpy(), right.values.to_numpy(), radius)
            for left, right in zip(batch["left"], batch["right"])
        ]
        nodes, roots = map(np.concatenate, zip(*forests))
        yield pa.record_batch({"node": nodes, "root": roots})


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    chunk_size = max(1, _CELLS_PER_CHUNK // len(right))
    for start in range(0, len(left), chunk_size):
        diff_bits = (left[start : start + chunk_size, None] ^ right).view(np.uint64)
        rows, columns = np.divmod(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius), len(right)
        )
        union_sets(roots, node_indices[start + rows], node_indices[len(left) + columns])
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _HASHES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )

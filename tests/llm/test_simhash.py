import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from insightmill.llm import components, jobs, simhash
from insightmill.llm.components import connected_components
from insightmill.llm.corpus import read_corpus
from insightmill.sources import materialize
from tests.llm.corpora import (
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_texts,
    split_words,
    write_corpus,
)
from tests.support import to_multiset, settings


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def is_within_hamming_distance(radius, left, right):
    return ((left ^ right) % 2**64).bit_count() <= radius


def generate_similar_fingerprints(count):
    """Generate signed fingerprints, most by flipping one to five bits of an earlier one."""
    rng = random.Random(1)
    values = [0, 2**64 - 1, 2**63]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return sorted({value - 2**64 * (value >> 63) for value in values})


def test_fingerprints_and_groups_match_brute_force(spark, sample_docs, tmp_path):
    base_words = generate_text(1, 3000).split()
    overlapping_docs = [
        (5000 + step, " ".join(base_words[12 * step :])) for step in range(40)
    ]
    rows = with_edge_case_texts(sample_docs[:300]) + overlapping_docs
    expected = {doc_id: reference_fingerprint(text) for doc_id, text, *_ in rows}
    edges = [
        (a, b)
        for a, b in combinations(expected, 2)
        if is_within_hamming_distance(3, expected[a], expected[b])
    ]
    groups = reference_connected_components(expected, edges)
    assert any(
        not is_within_hamming_distance(3, expected[node], expected[min_id])
        for node, min_id in groups.items()
    )
    result = jobs.near_duplicate_documents(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert to_multiset(result) == to_multiset(
        (n, f"{value:016x}", groups[n]) for n, value in expected.items()
    )


@pytest.mark.parametrize(
    ("radius", "shelf_size"), [(3, 10_000), (3, 40), (0, 40), (5, 300)]
)
def test_bucketing_splitting_and_tile_pruning_preserve_components(
    spark, radius, shelf_size
):
    values = generate_similar_fingerprints(1200)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.spanning_links(fingerprints, radius, shelf_size).collect()
    all_edges = [
        pair
        for pair in combinations(values, 2)
        if is_within_hamming_distance(radius, *pair)
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, all_edges)


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("shelves", [1, 1_000, 2**16, 2**20, 2**28])
def test_masks_provide_enough_buckets_without_false_negatives(shelves, radius):
    masks = [mask % 2**64 for mask in simhash._shelf_masks(shelves, radius)]
    assert len(masks) <= 20 and all(2 ** mask.bit_count() >= shelves for mask in masks)
    for flipped_bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(not mask & sum(flipped_bits) for mask in masks)


def test_large_corpus_bucket_masks_match_brute_force_components(spark, monkeypatch):
    masks = simhash._shelf_masks(2**20, 3)
    monkeypatch.setattr(simhash, "_shelf_masks", lambda num_buckets, radius: masks)
    values = generate_similar_fingerprints(1200)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.spanning_links(fingerprints).collect()
    all_edges = [
        pair for pair in combinations(values, 2) if is_within_hamming_distance(3, *pair)
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, all_edges)


def test_dense_cluster_produces_bounded_tiles_and_minimal_edges(spark):
    values = [(1 << a) | (1 << b) for a, b in combinations(range(60), 2)]
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    max_tile_size = (
        simhash._build_tile_pairs(fingerprints, 3, 400)
        .agg(F.max(F.size("left")))
        .first()[0]
    )
    assert max_tile_size < 500
    assert simhash.spanning_links(fingerprints).count() == len(values) - 1


def test_path_and_star_components_merge_across_small_batches(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (999, leaf) for leaf in range(500, 800)
    ]
    random.Random(2).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        labels = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(labels) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 80) for seed in "abc")
    rows = [(7, a), (7, a), (9, a.upper()), (None, a), (9, b), (None, c), (None, c)]
    rows += [(4, None), (5, "")]
    docs = with_conflicting_columns(create_df(spark, "documents", rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected_rows = [(7, a), (9, b), (None, c), (4, None)]
    expected = with_conflicting_columns(create_df(spark, "documents", expected_rows))
    assert (deduplicated_df.columns, to_multiset(deduplicated_df)) == (
        expected.columns,
        to_multiset(expected),
    )
    groups = simhash.near_duplicate_groups(docs).drop("fingerprint")
    assert to_multiset(groups) == to_multiset(
        zip([row[0] for row in rows], [7, 7, 7, 7, 9, None, None, 4, 4])
    )


def test_deduplication_shuffles_texts_once(spark, tmp_path):
    docs = read_corpus(spark, write_corpus(tmp_path, documents=[(1, "a")]), "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            simhash.drop_near_duplicates(docs)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_tasks_use_at_most_one_python_worker(spark, monkeypatch):
    python_operator_counts = []

    def materialize_spy(df, label):
        plan = df._jdf.queryExecution().executedPlan().toString()
        python_operator_counts.append(
            plan.count("MapInArrow") + plan.count("ArrowEvalPython")
        )
        return materialize(df, label)

    for module in (simhash, components):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    simhash.near_duplicate_groups(create_df(spark, "documents", [(1, "a"), (2, "b")]))
    assert max(python_operator_counts) == 1

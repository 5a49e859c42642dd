import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from insightmill.llm import decontamination, jobs
from insightmill.llm.decontamination import (
    SeedScheme,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from insightmill.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_overlap(doc_words, item_words):
    """Return the document's first and last overlapping word positions, or None if no overlap.

    Checks every alignment by brute force, counting only windows that meet the match threshold.
    """
    overlap_positions = set()
    for offset in range(-len(item_words), len(doc_words)):
        aligned_positions = range(
            max(offset, 0), min(offset + len(item_words), len(doc_words))
        )
        matches = [
            pos
            for pos in aligned_positions
            if doc_words[pos] == item_words[pos - offset]
        ]
        for start in matches:
            window = [pos for pos in matches if start <= pos < start + 13]
            if len(window) >= min(len(item_words), 11) >= 8:
                overlap_positions.update(window)
    return (
        (min(overlap_positions), max(overlap_positions)) if overlap_positions else None
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_overlaps_match_brute_force(spark, monkeypatch, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", 1)
        monkeypatch.setattr(decontamination, "_SIEVE_ROWS", 2)
    rng = random.Random(4)
    items = [
        rng.choices("abcdef", k=length) for length in (5, 7, 8, 10, 11, 12, 13, 20, 45)
    ]
    items, docs = [*items, items[-1], items[-1][10:]], []
    for _ in range(250):
        substitution_rate, item = rng.choice([0, 0.1, 0.25]), rng.choice(items)
        excerpt = item[rng.choice([0, 0, 3]) :]
        passage = [
            word if rng.random() >= substitution_rate else "z" for word in excerpt
        ]
        prefix, suffix = (
            rng.choices("abcdef", k=rng.choice([0, 2, 15])) for _ in range(2)
        )
        docs.append(prefix + passage + suffix)
    expected = [
        (doc_id, item_id, *span)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (span := reference_overlap(doc, item))
    ]
    assert 50 < len(expected) < 300
    input_dfs = (
        create_df(spark, "documents", enumerate(map(" ".join, docs))),
        create_df(spark, "benchmark", enumerate(map(" ".join, items))),
    )
    assert to_multiset(find_benchmark_overlaps(*input_dfs)) == to_multiset(expected)
    for doc_id, *actual in flag_contamination(*input_dfs).collect():
        if overlaps := [overlap[1:] for overlap in expected if overlap[0] == doc_id]:
            item_ids, starts, ends = zip(*overlaps)
            assert actual == [True, min(item_ids), min(starts), max(ends)]
        else:
            assert actual == [False, None, None, None]


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if pos in positions else item[pos] for pos in range(13))
        for positions in substitutions
    ]
    flags_df = flag_contamination(
        create_df(spark, "documents", enumerate(texts)),
        create_df(spark, "benchmark", [(1, " ".join(item))]),
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert to_multiset(flags_df.select("doc_id", "contaminated")) == to_multiset(
        expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedScheme(masks=("#######",))


def test_flags_only_documents_containing_benchmark_items(
    spark, sample_dir, sample_docs
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    texts = {doc["doc_id"]: doc["text"].lower() for doc in sample_docs}
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item.lower() in text for item in items)
    }
    flags_df = jobs.contaminated_documents(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and to_multiset(flags_df) == to_multiset(
        (doc["doc_id"], doc["doc_id"] in contaminated_ids) for doc in sample_docs
    )


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    item = generate_text(1, 20)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E14)))
    german_text = " ".join(f"{word}\u00df" for word in generate_text(2, 15).split())
    items = [
        (None, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, cjk_text),
        (5, german_text),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(3, 30)),
        (1, "twice"),
        (1, "twice"),
    ]
    contaminated_rows = [
        (None, item),
        (1, f"{EDGE_CASE_TEXTS[-1]} {item.upper().replace(' ', ',\n')}"),
    ]
    contaminated_rows += [(70, f"\u306e{cjk_text}\u3002"), (71, german_text.upper())]
    docs_df = with_conflicting_columns(
        create_df(spark, "documents", clean_rows + contaminated_rows)
    )
    clean_df = drop_contaminated(docs_df, create_df(spark, "benchmark", items))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df) == to_multiset(
        with_conflicting_columns(create_df(spark, "documents", clean_rows))
    )
    assert (
        drop_contaminated(docs_df, create_df(spark, "benchmark", [])).count()
        == docs_df.count()
    )

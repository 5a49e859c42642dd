import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from insightmill.llm import jobs
from insightmill.llm.batches import to_byte_buffer
from insightmill.llm.bpe import Tokenizer
from insightmill.llm.pretoken_cache import PretokenCache
from insightmill.llm.token_counts import LengthTable, count_tokens
from insightmill.llm.tokenization import decode, encode
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    with_edge_case_texts,
    write_corpus,
)
from tests.support import to_multiset

EDGE_CASE_CHARS = [*" \n\t'srtvelmd1!a\u00a0\u2003\u0085\x1c\u00e9\u0663\u088f"]
EDGE_CASE_CHARS += ["<|endoftext|>", "<|end", "  "]
CONTRACTION_TEXTS = st.lists(st.sampled_from(EDGE_CASE_CHARS[:12])).map("".join)
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def reference_bpe(text, merges):
    """Tokenize with naive BPE: repeatedly apply the lowest-ranked merge at its leftmost match."""
    tokens = [bytes([byte]) for byte in text]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(max_examples=1500, deadline=None)
@given(st.lists(TEXTS | CONTRACTION_TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_library(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode_all(pa.array(["skipped", *texts]).slice(1))
    assert ids.to_pylist() == [library_tokenizer.encode(text).ids for text in texts]
    assert tokenizer.decode_all(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens[:12], k=2))
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = [bytes([byte]) for byte in range(256)] + tokens[2:]
    ids = dict(zip(vocab, rng.sample(range(500), len(vocab))))
    tokenizer = Tokenizer(ids, merges, {})
    for _ in range(150):
        text = b"".join(rng.choices(tokens, k=rng.randint(1, 5)))
        assert tokenizer.encode_pretoken(text) == [
            ids[t] for t in reference_bpe(text, merges)
        ]


def test_digests_and_counts_match_library(
    spark, sample_docs, tmp_path, library_tokenizer
):
    rows = with_edge_case_texts(sample_docs) + [(5000, " a" * 512), (5001, " a" * 513)]
    digests, counts = [], []
    for doc_id, text, *_ in rows:
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        hashes = (hashlib.sha256(data).hexdigest() for data in (packed, decoded))
        digests.append((doc_id, len(ids), *hashes))
        counts.append((doc_id, len((text or "").encode()), len(ids), len(ids) > 512))
    folder = write_corpus(tmp_path, documents=rows)
    assert to_multiset(jobs.token_digests(spark, folder)) == to_multiset(digests)
    assert to_multiset(jobs.document_token_counts(spark, folder)) == to_multiset(counts)


def test_encode_decode_round_trip_preserves_text_and_other_columns(spark, tokenizer):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = with_conflicting_columns(create_df(spark, "documents", rows))
    decoded_df = decode(encode(docs, tokenizer), tokenizer).drop("token_ids")
    assert to_multiset(decoded_df) == to_multiset(
        docs.selectExpr("*", "coalesce(text, '')")
    )


def test_decoding_edge_case_ids_matches_library(spark, tokenizer, library_tokenizer):
    rng = random.Random(0)
    id_lists = [rng.choices(range(300), k=12) for _ in range(200)] + [
        [],
        [50256, 99_999, 64],
    ]
    with_nulls = [*id_lists, None, [None, -5, 64]]
    df = spark.createDataFrame([(ids,) for ids in with_nulls], "token_ids array<int>")
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [row.decoded for row in decode(df, tokenizer).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenizer):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT string(x'61FF62') AS text")
    assert (
        decode(encode(docs, tokenizer), tokenizer).select("decoded").first()[0]
        == "a\ufffdb"
    )


def test_counts_are_independent_of_broadcast_lookup_table(spark, tokenizer):
    docs = with_conflicting_columns(
        create_df(spark, "documents", enumerate(EDGE_CASE_TEXTS))
    )
    assert to_multiset(count_tokens(docs, tokenizer, frequent=[])) == to_multiset(
        count_tokens(docs, tokenizer)
    )


def test_length_table_has_no_false_positives():
    table = LengthTable({b"a" * 15: 4, b"b" * 16: 5})
    keys = [
        b"a" * 15,
        b"a" * 16,
        b"a" * 14,
        b"a" * 14 + b"\0",
        b"a" * 271,
        b"b" * 16,
        b"\0",
    ]
    assert table.find(*to_byte_buffer(pa.array(keys))).tolist() == [4, 0, 0, 0, 0, 0, 0]


def test_full_cache_returns_correct_values_and_retains_hot_keys():
    misses = []
    cache = PretokenCache(lambda key: misses.append(key) or len(key), pa.int32(), 300)
    for batch in range(30):
        keys = [
            b"common",
            *(b"%d-%d" % (batch, n) for n in range(9)),
            b"x" * 500,
            b"common",
        ]
        assert cache.get_all(pa.array(keys, pa.large_binary())).to_pylist() == list(
            map(len, keys)
        )
    assert (misses.count(b"common"), misses.count(b"x" * 500)) == (1, 30)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

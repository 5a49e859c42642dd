import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from insightmill.llm import jobs
from insightmill.llm.language_model import score_documents, train_language_model
from insightmill.llm.log_bilinear import LogBilinear
from tests.llm.corpora import (
    create_df,
    with_conflicting_columns,
    with_edge_case_texts,
    split_words,
    write_corpus,
)


def tokenize(text):
    return [*split_words(text, lower=True), None]


def reference_base_score(text, counts):
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokenize(text)]
    base_score = math.fsum(
        math.log10((count + 0.1) / smoothed_total) for count in token_counts
    )
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        pytest.approx(base_score, rel=1e-10, abs=1e-10),
    )


@pytest.fixture(scope="module")
def counting_network():
    """A 300-symbol model and its priors, trained on sequences with deterministic transitions."""
    priors = np.full(300, 1 / 300)
    network = LogBilinear(priors)
    rng = np.random.default_rng(0)
    symbols = (rng.integers(300, size=(30_000, 1)) + 7 * np.arange(20)).ravel() % 300
    network.train([(symbols, np.arange(0, len(symbols) + 1, 20))], rng)
    return network, priors


def test_counts_and_base_scores_match_reference_and_model_outperforms_baseline(
    spark, sample_docs, tmp_path
):
    texts = {doc_id: text for doc_id, text, _ in with_edge_case_texts(sample_docs)}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    corpus_dir = write_corpus(tmp_path, documents=texts.items())
    rows = jobs.document_likelihoods(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference_base_score(
            texts[row.doc_id], counts
        )
        assert -math.inf < row.score < 0
    held_out_rows = [row for row in rows if row.held_out and row.doc_id >= 0]
    gain_per_token = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain_per_token > 0.1


def test_words_outside_broadcast_vocabulary_have_exact_counts(spark, sample_docs):
    texts = [doc["text"] for doc in sample_docs[:60]]
    model = train_language_model(
        create_df(spark, "documents", enumerate(texts[:40])), max_listed=30
    )
    assert 0 < len(model.lexicon.words) <= 30
    counts = Counter(token for text in texts[:40] for token in tokenize(text))
    docs_df = create_df(
        spark, "documents", [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )
    rows = score_documents(with_conflicting_columns(docs_df), model).collect()
    assert len(rows) == 62
    for row in rows:
        expected = reference_base_score(texts[row.doc_id or 0], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == expected


def test_averaged_model_gives_ordered_text_lower_perplexity(spark):
    rng = random.Random(0)
    sequences = [
        [f"w{(start + n) % 50}" for n in range(60)]
        for start in rng.choices(range(50), k=9000)
    ]
    texts = [f"{' '.join(sequence)} {i}" for i, sequence in enumerate(sequences)]
    model = train_language_model(
        create_df(spark, "documents", enumerate(texts)).repartition(4)
    )
    eval_texts = [" ".join(sequences[0]), " ".join(rng.sample(sequences[0], 60))]
    scores_df = score_documents(
        create_df(spark, "documents", enumerate(eval_texts)), model
    )
    ordered, shuffled = sorted(scores_df.collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 10 < 50 < shuffled.perplexity


def test_empty_training_set_gives_perplexity_of_one(spark):
    model = train_language_model(create_df(spark, "documents", []))
    row = score_documents(
        create_df(spark, "documents", [(1, "two words")]), model
    ).first()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, 1))


@pytest.mark.parametrize("context", [[], [5], [299, 0, 128, 17]])
def test_next_symbol_probabilities_sum_to_one(counting_network, context):
    network, priors = counting_network
    sequences = np.array([[*context, symbol] for symbol in range(len(priors))])
    offsets = np.arange(0, sequences.size + 1, sequences.shape[1])
    log_lifts = network.log_lifts(sequences.ravel(), offsets).reshape(sequences.shape)[
        :, -1
    ]
    assert (priors * np.exp(log_lifts)).sum() == pytest.approx(1, abs=1e-5)


def test_contrastive_training_learns_to_predict_next_symbol(counting_network):
    network, priors = counting_network
    sequence = np.arange(0, 7 * 300, 7) % 300
    assert (
        np.median(priors * np.exp(network.log_lifts(sequence, np.array([0, 300]))))
        > 0.3
    )

"""Score documents by their probability under a neural language model trained on the corpus.

Every word in the training documents is counted in a table of unbounded size. The most frequent
words are the symbols of a log-bilinear model. All others share one symbol and split its probability
by smoothed count, so the model is normalised over every seen word plus one unseen word.

Training visits every token once. Each pass uses a different shard of the documents: every task
trains a local copy of the model on its partition of the shard, and the copies are averaged.
"""

import copy
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.llm.batches import (
    as_bytes,
    map_slices,
    get_offsets,
    broadcast_value,
    iter_slices,
    segment_sums,
    sanitize_text,
)
from insightmill.llm.log_bilinear import CLASS_SIZE, LogBilinear
from insightmill.sources import materialize

SMOOTHING = 0.1

# Tokenization lowercases A-Z, so no word can collide with these markers.
_END_TOKEN = "END"
_DIGEST_MARKER = "LONG"
_MAX_WORD_LENGTH = 64
# Words below this count are too rare to learn an embedding for.
_MIN_MODELLED_COUNT = 5
_COUNT_SLICE_BYTES = 1 << 23
_SCORE_SLICE_BYTES = 1 << 22
_AVERAGING_BLOCKS = 64
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_listed long, listed_log_counts double, lift double, unlisted array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent `words`, sorted by `counts`; the first `modelled` get their own symbols."""

    words: pa.Array
    counts: np.ndarray
    modelled: int

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's 1-based frequency rank, or 0 if it is out of vocabulary."""
        return pc.index_in(tokens, self.words).fill_null(-1).to_numpy() + 1

    def symbols(self, ranks: np.ndarray) -> np.ndarray:
        return np.where(ranks <= self.modelled, ranks, 0)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` is a materialized table; the other fields are bounded in size."""

    counts: DataFrame
    train_tokens: int
    smoothed_total: float
    lexicon: Vocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    num_passes: int = 3,
    max_symbols: int = CLASS_SIZE**2,
    max_listed: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train on each full `text`. With no documents, every token has probability 1.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended; null text
    is treated as empty. At most `max_listed` words are broadcast, which does not affect the counts.
    The embeddings depend on `seed` and on how the rows are partitioned.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
    histogram = counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    frequencies = histogram["count"].to_numpy()
    num_words = histogram["words"].to_numpy()
    num_tokens = int(frequencies @ num_words)
    smoothed_total = num_tokens + SMOOTHING * (int(num_words.sum()) + 1)
    count_cutoff = frequencies[num_words.cumsum() > max_listed].max(initial=0)
    vocab = _build_vocabulary(
        counts.filter(F.col("count") > int(count_cutoff)), max_symbols
    )

    smoothed_counts = vocab.counts[: vocab.modelled] + SMOOTHING
    network = LogBilinear(
        np.append(smoothed_total - smoothed_counts.sum(), smoothed_counts)
        / smoothed_total,
        seed,
    )
    for pass_no in range(num_passes):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(num_passes)) == pass_no)
        network.weights += _average_weight_deltas(
            shard, vocab, network, (seed, pass_no)
        )
    return LanguageModel(counts, num_tokens, smoothed_total, vocab, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the full text under the model; `base_score` uses only the
    smoothed unigram counts. `n_known` counts the tokens seen in training. Null or empty text is
    scored as a single end token. Only words too rare to be broadcast are shuffled for the join with
    their counts, so frequent words never become hot keys.
    """
    get_broadcast = broadcast_value(docs.sparkSession, (model.lexicon, model.network))
    scores_col = map_slices(
        sanitize_text("text"),
        lambda texts: _compute_partial_scores(texts, *get_broadcast()),
        _PARTIAL_SCORE_SCHEMA,
        _SCORE_SLICE_BYTES,
    )
    with_row_ids = docs.select("doc_id", scores_col.alias("scored")).select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", "scored.*"
    )
    partial_scores = materialize(with_row_ids, "partial-scores")
    rare_word_stats = (
        partial_scores.select("row_no", F.explode("unlisted").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("logs"),
        )
    )
    num_known = F.col("n_listed") + F.zeroifnull("n")
    base_score = (
        F.col("listed_log_counts")
        + F.zeroifnull("logs")
        + (F.col("n_tokens") - num_known) * F.log10(F.lit(SMOOTHING))
        - F.col("n_tokens") * F.log10(F.lit(model.smoothed_total))
    )
    score = base_score + F.col("lift")
    return partial_scores.join(rare_word_stats, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        num_known.alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _build_vocabulary(word_counts: DataFrame, max_symbols: int) -> Vocabulary:
    ranked = word_counts.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = ranked["count"].to_numpy()
    num_modelled = min(int((counts >= _MIN_MODELLED_COUNT).sum()), max_symbols - 1)
    return Vocabulary(
        ranked["word"].combine_chunks().cast(pa.string()), counts, num_modelled
    )


def _average_weight_deltas(
    texts: DataFrame, vocab: Vocabulary, network: LogBilinear, seed: tuple[int, ...]
) -> np.ndarray:
    """Train on each partition and return the mean weight delta, weighted by token count.

    Deltas are summed block by block on the executors, so the driver collects only one copy.
    """
    get_broadcast = broadcast_value(texts.sparkSession, (vocab, network))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab, base_model = get_broadcast()
        local_model = copy.deepcopy(base_model)
        tokenized = (
            _tokenize(chunk)
            for batch in batches
            for chunk in iter_slices(batch[0], _SCORE_SLICE_BYTES)
        )
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        encoded = (
            (local_vocab.symbols(local_vocab.ranks(tokens)), offsets)
            for tokens, offsets in tokenized
        )
        if num_tokens := local_model.train(encoded, rng):
            blocks = np.array_split(
                num_tokens * (local_model.weights - base_model.weights).ravel(),
                _AVERAGING_BLOCKS,
            )
            yield _blocks_to_batch(
                {block_no: (num_tokens, block) for block_no, block in enumerate(blocks)}
            )

    schema = "block_no long, tokens long, change binary"
    deltas = texts.mapInArrow(train_partition, schema).repartition("block_no")
    sums = deltas.mapInArrow(_sum_blocks, schema).toArrow().sort_by("block_no")
    if not len(sums):
        return np.zeros_like(network.weights)
    total_delta = np.frombuffer(b"".join(sums["change"].to_pylist()), np.float32)
    return total_delta.reshape(network.weights.shape) / sums["tokens"][0].as_py()


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for block_no, num_tokens, delta in zip(*batch.to_pydict().values()):
            total_tokens, total_delta = sums.get(block_no, (0, np.float64(0)))
            sums[block_no] = total_tokens + num_tokens, total_delta + np.frombuffer(
                delta, np.float32
            )
    if sums:
        yield _blocks_to_batch(sums)


def _blocks_to_batch(blocks: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    token_counts, deltas = zip(*blocks.values())
    serialized = [delta.astype(np.float32).tobytes() for delta in deltas]
    return pa.record_batch(
        {"block_no": list(blocks), "tokens": token_counts, "change": serialized}
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch[0], _COUNT_SLICE_BYTES):
            counts = pc.value_counts(_tokenize(texts)[0])
            yield pa.record_batch(counts.flatten(), ["word", "count"])


def _compute_partial_scores(
    texts: pa.Array, vocab: Vocabulary, network: LogBilinear
) -> pa.Array:
    """Compute the per-text score terms that do not need out-of-vocabulary (OOV) word counts."""
    tokens, offsets = _tokenize(texts)
    ranks = vocab.ranks(tokens)
    log_counts = np.append(0.0, np.log10(vocab.counts + SMOOTHING))
    oov_indices = np.flatnonzero(ranks == 0)
    oov_offsets = pa.array(np.searchsorted(oov_indices, offsets), pa.int32())
    lifts = network.log_lifts(vocab.symbols(ranks), offsets)
    columns = {
        "n_tokens": np.diff(offsets),
        "n_listed": segment_sums(ranks > 0, offsets),
        "listed_log_counts": segment_sums(log_counts[ranks], offsets),
        "lift": segment_sums(lifts, offsets) / np.log(10),
        "unlisted": pa.ListArray.from_arrays(oov_offsets, tokens.take(oov_indices)),
    }
    return pa.record_batch(columns).to_struct_array()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets, replacing overlong words with digests."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), _END_TOKEN, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    tokens = token_lists.values
    is_overlong = pc.greater(pc.binary_length(tokens), _MAX_WORD_LENGTH)
    if is_overlong.true_count:
        words = as_bytes(tokens.filter(is_overlong))
        digests = [_DIGEST_MARKER + hashlib.sha256(word).hexdigest() for word in words]
        tokens = pc.replace_with_mask(tokens, is_overlong, pa.array(digests))
    return tokens, get_offsets(token_lists)

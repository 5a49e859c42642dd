"""NumPy implementation of a log-bilinear language model over integer symbols.

The embeddings of the preceding symbols are scaled and summed into a prediction vector. A candidate's
score is its dot product with that vector plus its log prior (Mnih and Teh, 2012). The softmax is
class-factored: it predicts a class of 128 symbols, then a symbol within that class. Scoring
therefore normalises exactly at the cost of two small matrix products. Training needs no normaliser,
because noise-contrastive estimation (NCE) only distinguishes the true class and symbol from samples
drawn from the prior.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CLASS_SIZE = 128

_CONTEXT_SIZE = 3
_EMBEDDING_DIM = 16
_NOISE_SAMPLES = 12
_LEARNING_RATE = 0.25
# Initial sum of squared gradients for Adagrad; keeps a rare symbol's first updates small.
_INITIAL_ACCUMULATOR = 2.0
# Tokens of the same class are grouped to batch the matrix products and share noise samples.
_GROUP_SIZE = 32
_GROUPS_PER_STEP = 192


class _Minibatch(NamedTuple):
    """Token groups, one per row. `places` holds the token positions, with -1 for padding."""

    places: np.ndarray
    targets: np.ndarray
    classes: np.ndarray
    contexts: np.ndarray


class LogBilinear:
    """Log-bilinear model over symbols with the given `priors`, which it predicts until trained.

    All parameters are rows of a single `weights` matrix, so models are easy to average.
    """

    def __init__(self, priors: np.ndarray, seed: int = 0):
        padded = np.pad(priors, (0, -len(priors) % CLASS_SIZE)).reshape(-1, CLASS_SIZE)
        self._class_priors = (padded.sum(axis=1) / padded.sum()).astype(np.float32)
        self._member_priors = (padded / padded.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        # Row layout: context embeddings, the start-of-text embedding, output embeddings for symbols
        # and classes, a scale vector per context position, and the prediction bias.
        self._start = padded.size
        self._symbol_rows = self._start + 1
        self._class_rows = self._symbol_rows + padded.size
        self._scale_rows = self._class_rows + len(padded)
        self.weights = np.zeros(
            (self._scale_rows + _CONTEXT_SIZE + 1, _EMBEDDING_DIM), np.float32
        )
        context_embs = self.weights[: self._symbol_rows]
        context_embs[:] = np.random.default_rng(seed).normal(0, 0.1, context_embs.shape)
        self.weights[self._scale_rows : -1] = 0.5
        self.weights[-1, 0] = 1

    def log_lifts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ln(P(symbol | context) / prior) per token; `offsets` marks the text boundaries."""
        member_embs = self.weights[self._symbol_rows : self._class_rows]
        member_embs = (
            member_embs.reshape(-1, CLASS_SIZE, _EMBEDDING_DIM).swapaxes(1, 2).copy()
        )
        class_embs = self.weights[self._class_rows : self._scale_rows].T.copy()
        lifts = np.zeros(len(symbols) + 1, np.float32)
        for batch in self._minibatches(symbols, offsets, _GROUPS_PER_STEP // 4):
            predicted = self._predict(self.weights.take(batch.contexts, axis=0))
            lifts[batch.places] = _log_lift(
                predicted @ class_embs, self._class_priors[None], batch.classes[:, None]
            ) + _log_lift(
                predicted @ member_embs[batch.classes],
                self._member_priors[batch.classes],
                batch.targets % CLASS_SIZE,
            )
        return lifts[:-1]

    def train(
        self, chunks: Iterator[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator
    ) -> int:
        """Run one Adagrad pass over `(symbols, offsets)` chunks and return the token count."""
        accumulator = np.full(len(self.weights), _INITIAL_ACCUMULATOR, np.float32)
        num_tokens = 0
        for symbols, offsets in chunks:
            num_tokens += len(symbols)
            for batch in self._minibatches(symbols, offsets, _GROUPS_PER_STEP, rng):
                grad = self._gradient(batch, self._draw_noise(batch.classes, rng))
                accumulator += np.einsum("rd,rd->r", grad, grad) / _EMBEDDING_DIM
                grad *= (_LEARNING_RATE / np.sqrt(accumulator))[:, None]
                self.weights += grad
        return num_tokens

    def _minibatches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        groups_per_batch: int,
        rng: np.random.Generator | None = None,
    ) -> Iterator[_Minibatch]:
        """Yield minibatches covering each token once, grouped by class; shuffle if `rng` is set."""
        ngrams = np.stack(
            [np.roll(symbols, lag) for lag in range(_CONTEXT_SIZE + 1)], axis=1
        )
        for depth in range(_CONTEXT_SIZE):
            prefix_positions = offsets[:-1] + depth
            ngrams[prefix_positions[prefix_positions < offsets[1:]], depth + 1 :] = (
                self._start
            )
        order = rng.permutation(len(symbols)) if rng else np.arange(len(symbols))
        groups = _group_by_class(
            order, (symbols[order] // CLASS_SIZE).astype(np.uint16)
        )
        groups = rng.permutation(groups) if rng else groups
        for start in range(0, len(groups), groups_per_batch):
            positions = groups[start : start + groups_per_batch]
            windows = np.moveaxis(ngrams.take(positions, axis=0), 2, 0).astype(
                np.intp, order="C"
            )
            yield _Minibatch(
                positions, windows[0], windows[0, :, 0] // CLASS_SIZE, windows[1:]
            )

    def _predict(self, context_embs: np.ndarray) -> np.ndarray:
        scales = self.weights[self._scale_rows : -1]
        return np.einsum("cgtd,cd->gtd", context_embs, scales) + self.weights[-1]

    def _draw_noise(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each group's noise classes and same-class symbols by prior, as row indices."""
        noise_classes = _sample_from_priors(
            self._class_priors[None], rng.random((len(classes), _NOISE_SAMPLES))
        )
        noise_members = _sample_from_priors(
            self._member_priors[classes], rng.random(noise_classes.shape)
        )
        member_offsets = self._symbol_rows + CLASS_SIZE * classes[:, None]
        return np.hstack(
            [self._class_rows + noise_classes, member_offsets + noise_members]
        )

    def _gradient(self, batch: _Minibatch, noise_rows: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood for classifying data versus noise."""
        valid_mask = (batch.places >= 0).astype(np.float32)[..., None]
        shared_rows = np.hstack([self._class_rows + batch.classes[:, None], noise_rows])
        target_rows = self._symbol_rows + batch.targets
        context_embs, shared_embs, target_embs = (
            self.weights.take(rows, axis=0)
            for rows in (batch.contexts, shared_rows, target_rows)
        )
        predicted = self._predict(context_embs)
        shared_errors = -_nce_data_probability(predicted @ shared_embs.swapaxes(1, 2))
        shared_errors[..., 0] += 1
        shared_errors *= valid_mask
        target_scores = np.einsum("gtd,gtd->gt", predicted, target_embs)
        target_errors = (1 - _nce_data_probability(target_scores))[
            ..., None
        ] * valid_mask
        prediction_grad = shared_errors @ shared_embs + target_errors * target_embs

        grad = np.zeros_like(self.weights)
        _scatter_add_rows(grad, shared_rows, shared_errors.swapaxes(1, 2) @ predicted)
        _scatter_add_rows(grad, target_rows, target_errors * predicted)
        for rows, scale in zip(batch.contexts, self.weights[self._scale_rows : -1]):
            _scatter_add_rows(grad, rows, prediction_grad * scale)
        grad[self._scale_rows : -1] = np.einsum(
            "cgtd,gtd->cd", context_embs, prediction_grad
        )
        grad[-1] = np.einsum("gtd->d", prediction_grad)
        return grad


def _group_by_class(positions: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Group positions by class into rows of `_GROUP_SIZE`, padding a class's last row with -1."""
    sizes = np.bincount(classes)
    ordered = positions[np.argsort(classes, kind="stable")]
    return np.insert(
        ordered, np.repeat(sizes.cumsum(), -sizes % _GROUP_SIZE), -1
    ).reshape(-1, _GROUP_SIZE)


def _log_lift(
    scores: np.ndarray, priors: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the target scores minus the log of the normaliser, sum(prior * exp(score))."""
    scores -= scores.max(axis=2, keepdims=True)
    target_scores = np.take_along_axis(scores, targets[..., None], axis=2)
    return (target_scores - np.log(np.exp(scores, out=scores) @ priors[..., None]))[
        ..., 0
    ]


def _sample_from_priors(priors: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    cdf = priors.cumsum(axis=1)[:, None]
    return (uniform.astype(np.float32)[..., None] * cdf[..., -1:] <= cdf).argmax(axis=2)


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return exp(score) / (exp(score) + k) for k noise samples.

    The prior cancels because it is also the noise distribution.
    """
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(_NOISE_SAMPLES))))


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply `matrix[rows] += values`, accumulating over duplicate row indices.

    Uses flat complex64 views because NumPy is fastest on flat pairs of floats.
    """
    pairs_per_row = _EMBEDDING_DIM // 2
    flat_indices = (
        rows.reshape(-1, 1) * pairs_per_row + np.arange(pairs_per_row)
    ).ravel()
    np.add.at(
        matrix.view(np.complex64).ravel(),
        flat_indices,
        values.view(np.complex64).ravel(),
    )

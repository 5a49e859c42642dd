"""URL filtering with explicit allow and block rules, falling back to a trained classifier."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.llm.batches import (
    to_byte_buffer,
    map_slices,
    broadcast_value,
    iter_slices,
    sanitize_text,
)

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_BUCKET_BITS = 18
# An odd constant for multiplicative hashing, which mixes the input into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 18


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Logistic regression on the hashed character n-grams of a URL's host and path."""

    weights: np.ndarray
    intercept: float

    def block_probabilities(self, addresses: pa.Array) -> pa.Array:
        predictions = [
            _Grams.of(batch).predict(self)
            for batch in iter_slices(addresses, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate(predictions))


def url_host(url: Column | str) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host is the text after the first `://`, up to the next `/`, `?` or `#`.
    """
    host = F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 5_000,
    steps: int = 100,
    l2_penalty: float = 1e-4,
) -> UrlModel:
    """Fit a classifier on a DataFrame with `url` and boolean `blocked` columns.

    Samples up to `max_examples` distinct rows by hash and collects them to the driver. Rows with a
    null label are ignored, and class weights are balanced. With only one class, the model predicts
    it for every URL; with no rows, it blocks nothing. `l2_penalty` is the regularization strength.
    """
    examples = (
        labelled_urls.select(_delimited_host_path().alias("address"), "blocked")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("address"), "blocked")
        .limit(max_examples)
        .toArrow()
    )
    params = lookahead = np.zeros((1 << _BUCKET_BITS) + 1)
    if len(examples):
        features = _Grams.of(examples["address"].combine_chunks())
        labels = examples["blocked"].to_numpy().astype(np.int64)
        sample_weights = 0.5 / np.bincount(labels)[labels]
        # Nesterov accelerated gradient. Feature rows have unit norm, so this step size is safe.
        for step in range(steps):
            errors = sample_weights * (
                features.predict(UrlModel(lookahead[:-1], lookahead[-1])) - labels
            )
            gradient = np.append(
                features.by_bucket(errors) + l2_penalty * lookahead[:-1], errors.sum()
            )
            params, prev_params = lookahead - 2 * gradient, params
            lookahead = params + step / (step + 3) * (params - prev_params)
    return UrlModel(params[:-1].astype(np.float32), float(params[-1]))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` for each row's `url`.

    The longest matching rule applies; ties go to the longer host, then to block rules. If no rule
    matches, `rule` is null and the URL is blocked when the model's probability exceeds `threshold`.
    A URL that is null or has no `://` is classified with an empty host and path. Existing columns
    with these names are replaced. No shuffle is required.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    get_model = broadcast_value(pages.sparkSession, model)
    probability = map_slices(
        _delimited_host_path(), lambda x: get_model().block_probabilities(x), "double"
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    matched_rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    return pages.withColumns(
        {
            "host": url_host("url"),
            "path": url_path("url"),
            "block_probability": probability,
        }
    ).withColumns(
        {"rule": matched_rule[0], "verdict": F.coalesce(matched_rule[1], model_verdict)}
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return `[rule text, verdict]` for the longest matching rule, or null if none matches."""
    case = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for rule in sorted(
        rules, key=lambda r: (len(str(r)), len(r.host), r.verdict), reverse=True
    ):
        host_matches = F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
        case = case.when(
            host_matches & path.startswith(rule.path), F.lit([str(rule), rule.verdict])
        )
    return case


def _delimited_host_path() -> Column:
    """Format the URL as `#host#?path?` so that n-grams capture host and path boundaries.

    Neither delimiter can occur inside a host or path.
    """
    return F.format_string("#%s#?%s?", url_host("url"), F.lower(url_path("url")))


class _Grams(NamedTuple):
    """A sparse feature matrix with one row per address, one entry per n-gram and per-row scales."""

    rows: np.ndarray
    buckets: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, addresses: pa.Array) -> "_Grams":
        text = to_byte_buffer(addresses)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        is_delimiter = (code_points == ord("#")) | (code_points == ord("?"))
        # Hosts get even segment ids and paths odd, so the same n-gram hashes differently in each.
        segment_ids = (np.cumsum(is_delimiter) - 1) // 2
        hashes = (1 + segment_ids % 2).astype(np.uint64) * _HASH_MULTIPLIER
        rows, buckets = [], []
        for size in range(1, max(_NGRAM_SIZES) + 1):
            last_chars = code_points[size - 1 :]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * _HASH_MULTIPLIER
            if size in _NGRAM_SIZES:
                valid_starts = np.flatnonzero(
                    segment_ids[: len(last_chars)] == segment_ids[size - 1 :]
                )
                rows.append(segment_ids[valid_starts] // 2)
                buckets.append(
                    (hashes[valid_starts] >> np.uint64(64 - _BUCKET_BITS)).view(
                        np.int64
                    )
                )
        rows = np.concatenate(rows)
        ngram_counts = np.bincount(rows, minlength=len(addresses))
        return cls(
            rows, np.concatenate(buckets), 1 / np.sqrt(np.maximum(ngram_counts, 1))
        )

    def predict(self, model: UrlModel) -> np.ndarray:
        sums = np.bincount(self.rows, model.weights[self.buckets], len(self.scales))
        return 0.5 + 0.5 * np.tanh((model.intercept + sums * self.scales) / 2)

    def by_bucket(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.buckets, (row_values * self.scales)[self.rows], 1 << _BUCKET_BITS
        )

"""Identify a text's language by finding the language dictionary that compresses it best."""

from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.llm.batches import as_bytes, map_slices, broadcast_value, sanitize_text

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_LETTER_PATTERN = r"\p{L}"
_COMPRESSION_LEVEL = 5
# Compress in frames of this size; otherwise a long text would act as its own dictionary.
_FRAME_BYTES = 2048
# Maps ASCII digits, punctuation and control characters to spaces.
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def learn_dictionaries(
    docs: DataFrame,
    excerpts: int = 256,
    excerpt_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each non-null `lang` with a `text` containing a letter.

    A dictionary is a sample of at most `excerpts` passages of `excerpt_chars` characters, each from
    the middle of a document. Sampling aggregates over passage hashes, so it is independent of row
    order, deduplicates passages and avoids skew from common languages.

    Only the `max_languages` labels with the most documents are sampled, with ties broken by name,
    so noisy labels cannot inflate the data that is collected and broadcast.
    """
    text = sanitize_text("text")
    excerpt_start = (
        F.greatest((F.length(text) - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
    )
    excerpt = F.substring(text, excerpt_start, excerpt_chars)
    fallback_excerpt = F.substring(
        text, F.regexp_instr(text, F.lit(_LETTER_PATTERN)), excerpt_chars
    )
    excerpt_hash = F.xxhash64("excerpt")
    sampled_excerpts = (
        docs.filter(F.col("lang").isNotNull() & text.rlike(_LETTER_PATTERN))
        .select(
            "lang",
            F.when(excerpt.rlike(_LETTER_PATTERN), excerpt).otherwise(fallback_excerpt),
        )
        .toDF("lang", "excerpt")
        .groupBy("lang", F.pmod(excerpt_hash, F.lit(excerpts)).alias("slot"))
        .agg(
            F.min_by("excerpt", excerpt_hash).alias("excerpt"),
            F.count("*").alias("documents"),
        )
    )
    sorted_excerpts = F.sort_array(F.collect_list(F.struct("slot", "excerpt")))[
        "excerpt"
    ]
    samples = (
        sampled_excerpts.groupBy("lang")
        .agg(sorted_excerpts.alias("passages"), F.sum("documents").alias("documents"))
        .orderBy(F.desc("documents"), "lang")
        .limit(max_languages)
        .toArrow()
        .sort_by("lang")
    )
    contents = (
        b" ".join(_normalize_texts(passages.values)) for passages in samples["passages"]
    )
    return dict(zip(samples["lang"].to_pylist(), contents))


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `kept` for each row, based only on its full text.

    `lang_pred` is the language whose dictionary compresses the text best, with ties broken by name.
    `score` is the relative size reduction over the runner-up, or 1 if there is only one language.
    `kept` is false if that margin is below `min_margin`. If the text is null or has no letters, or
    `dictionaries` is empty, the prediction is `und` with score 0 and `kept` is false.
    """
    prediction = F.col("verdict")
    classified = docs.select(
        "doc_id", _predict_language(docs.sparkSession, dictionaries).alias("verdict")
    )
    return classified.select(
        "doc_id", "verdict.*", _is_confident(prediction, min_margin).alias("kept")
    )


def filter_identified_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows `identify_language` flags as `kept`, with all columns and no shuffle."""
    return docs.filter(
        _is_confident(_predict_language(docs.sparkSession, dictionaries), min_margin)
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._dictionaries = dict(dictionaries)

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            lang: _build_compressor(content)
            for lang, content in self._dictionaries.items()
        }

    def classify_all(self, texts: pa.Array) -> pa.Array:
        has_letter_mask = pc.match_substring_regex(texts, _LETTER_PATTERN).to_pylist()
        predictions = [
            (
                self._classify(text)
                if has_letter and self._dictionaries
                else (UNDETERMINED, 0.0)
            )
            for text, has_letter in zip(_normalize_texts(texts), has_letter_mask)
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    def _classify(self, text: bytes) -> tuple[str, float]:
        frames = [
            text[start : start + _FRAME_BYTES]
            for start in range(0, len(text), _FRAME_BYTES)
        ]
        (best_size, best_lang), *runners_up = sorted(
            (sum(len(compressor.compress(frame)) for frame in frames), lang)
            for lang, compressor in self._compressors.items()
        )
        return best_lang, 1 - best_size / runners_up[0][0] if runners_up else 1.0


def _predict_language(spark: SparkSession, dictionaries: Mapping[str, bytes]) -> Column:
    get_classifier = broadcast_value(spark, _LanguageClassifier(dictionaries))
    return map_slices(
        sanitize_text("text"),
        lambda texts: get_classifier().classify_all(texts),
        "lang_pred string, score double",
    )


def _is_confident(prediction: Column, min_margin: float) -> Column:
    return (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_margin
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with `content` as its dictionary and minimal per-frame overhead."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_FRAME_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize texts to lowercase words separated by single spaces.

    Case, numbers and markup carry little signal about the language.
    """
    lower_texts = as_bytes(pc.utf8_lower(texts))
    return [
        b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split())
        for text in lower_texts
    ]

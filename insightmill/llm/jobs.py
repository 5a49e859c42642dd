"""Jobs that run each corpus operator on a full source table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.llm.bpe import Tokenizer
from insightmill.llm.capture_index import build_index, find_captures
from insightmill.llm.corpus import is_held_out, read_corpus
from insightmill.llm.decontamination import flag_contamination
from insightmill.llm.language_id import identify_language, learn_dictionaries
from insightmill.llm.language_model import score_documents, train_language_model
from insightmill.llm.main_text import extract_main_text
from insightmill.llm.quality import evaluate_quality, learn_quality_rules
from insightmill.llm.simhash import near_duplicate_groups
from insightmill.llm.token_counts import count_tokens
from insightmill.llm.tokenization import round_trip
from insightmill.llm.warc import read_records, write_warc
from insightmill.sources.scratch import scratch_path


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them to every document."""
    docs = read_corpus(spark, source, "documents")
    rules = learn_quality_rules(docs, read_corpus(spark, source, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_corpus(spark, source, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def archived_pages(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """Archive and index every page, then look up each URL and return its record metadata.

    The archive is written to `folder`, or by default to a new folder in the session's checkpoint
    directory.
    """
    pages = read_corpus(spark, source, "pages")
    folder = folder or scratch_path(spark, "archive")
    build_index(write_warc(pages, folder), folder)
    records = read_records(find_captures(pages, folder), folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs, benchmark = (
        read_corpus(spark, source, table) for table in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def document_likelihoods(
    spark: SparkSession, source: str, *, folds: int = 10
) -> DataFrame:
    """Train a language model on all folds but one, and score every document with it."""
    docs = read_corpus(spark, source, "documents")
    model = train_language_model(docs.filter(~is_held_out(folds)))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out(folds).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_digests(
    spark: SparkSession, source: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, hashing both results to audit a tokenized corpus."""
    docs = read_corpus(spark, source, "documents")
    return round_trip(docs, Tokenizer.from_file(tokenizer_file)).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession,
    source: str,
    *,
    tokenizer_file: str | None = None,
    limit: int = 512
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length `limit`."""
    docs = read_corpus(spark, source, "documents")
    return count_tokens(docs, Tokenizer.from_file(tokenizer_file)).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_languages(
    spark: SparkSession, source: str, *, folds: int = 5
) -> DataFrame:
    """Train language dictionaries on all folds but one, and predict each document's language."""
    docs = read_corpus(spark, source, "documents")
    dictionaries = learn_dictionaries(docs.filter(~is_held_out(folds)))
    return identify_language(docs, dictionaries).select(
        "doc_id", is_held_out(folds).alias("held_out"), "lang_pred", "score", "kept"
    )

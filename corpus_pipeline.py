"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage but the last only filters rows of `docs`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.llm.bpe import Tokenizer
from insightmill.llm.corpus import read_corpus
from insightmill.llm.decontamination import drop_contaminated
from insightmill.llm.language_id import filter_identified_language, learn_dictionaries
from insightmill.llm.quality import drop_low_quality, learn_quality_rules
from insightmill.llm.simhash import drop_near_duplicates
from insightmill.llm.tokenization import encode
from insightmill.session import build_session
from insightmill.sources import files, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or rejected by rules learned from `labels`."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts confidently identified as one of the languages labeled in the `lang` column.

    A document's `lang` may be null. If all are null, no language is learned and no rows are kept.
    """
    return filter_identified_language(docs, learn_dictionaries(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null or empty text yields no tokens."""
    encoded = encode(docs, Tokenizer.from_file()).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("target", help="new folder for the token ids, as Parquet")
    options = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        if files.exists(spark, options.target):
            parser.error(f"{options.target} exists already")
        run(spark, options.source).write.parquet(options.target)


if __name__ == "__main__":
    main()

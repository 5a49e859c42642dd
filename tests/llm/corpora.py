"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key key_ fingerprint first statistics kept rule verdict score words position seed context"
    " item_id host path payload content page n_tokens row_no word count url_"
).split()


def generate_text(seed, num_words):
    """Generate text from random words, so that different seeds give virtually no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "one TWO",
    "  one\ttwo \r\n three  ",
    "\u00c9t\u00e9 \u00e9t\u00e9 \u0130stanbul stra\u00dfe \u212a e\u0301",
    "no\u00a0break\u2003here\u0085nor\x1chere but here",
    "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0 \U0001f600\U0001f600 \x00 \ufffd",
    "it's  they'll   I'D <|endoftext|> <|endoftext|>x\n\n\n 12345 '' 's",
    "same line\nsame line\n\n \n \nsame line\r\nEND end",
    "1 2 3 #*$%&|<> 1 2 3",
    "a " * 70_000,
    "z" * 100_000 + " " + "z" * 100_000 + " " + "z" * 99_999,
    generate_text("long", 60_000),
]


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def table(name, rows):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    schema = pa.schema(_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, name, rows):
    return spark.createDataFrame(table(name, rows))


def write_corpus(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(
            table(name, rows), folder / f"{name}.parquet", row_group_size=200
        )
    return str(folder)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def with_edge_case_texts(sample_docs):
    """Return (doc_id, text, lang) tuples for the sample documents and all edge-case texts."""
    edge_case_rows = [(-1 - i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        (doc["doc_id"], doc["text"], doc["lang"]) for doc in sample_docs
    ] + edge_case_rows

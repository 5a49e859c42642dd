"""Encode documents as token ids and decode them, without a shuffle.

Each function adds its output columns to every row, replacing existing columns of the same name and
preserving the rest. The ids match the `tokenizers` library with no special tokens added. A special
token that appears in the text, such as `<|endoftext|>`, is encoded as its single id.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.llm.batches import (
    from_byte_buffer,
    map_slices,
    get_offsets,
    broadcast_value,
    sanitize_text,
)
from insightmill.llm.bpe import Tokenizer


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids` for the full `text`. A null or empty text produces an empty array."""
    get_tokenizer = broadcast_value(docs.sparkSession, tokenizer)
    ids = map_slices(
        sanitize_text("text"),
        lambda texts: get_tokenizer().encode_all(texts),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    A null array decodes to an empty string. Null and unknown ids are skipped, and incomplete UTF-8
    sequences decode to U+FFFD.
    """
    get_tokenizer = broadcast_value(df.sparkSession, tokenizer)
    ids = F.coalesce(F.col("token_ids").try_cast("array<int>"), F.array())
    return df.withColumn(
        "decoded", map_slices(ids, lambda x: get_tokenizer().decode_all(x), "string")
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in a single Python UDF, adding `packed_ids` and `decoded`.

    `packed_ids` holds the ids as little-endian unsigned 32-bit integers, as training files do.
    """
    get_tokenizer = broadcast_value(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_tokenizer().encode_all(texts)
        packed = from_byte_buffer(
            ids.values.to_numpy().astype("<u4"), 4 * get_offsets(ids)
        )
        columns = [packed.cast(pa.binary()), get_tokenizer().decode_all(ids)]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    result = map_slices(
        sanitize_text("text"), encode_and_decode, "packed_ids binary, decoded string"
    )
    return docs.withColumns(
        {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}
    )

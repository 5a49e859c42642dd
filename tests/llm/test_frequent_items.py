import random
from collections import Counter

import pyarrow.compute as pc
import pytest

from insightmill.llm.frequent_items import find_frequent_items
from insightmill.llm.token_counts import frequent_pretokens
from tests.llm.corpora import create_df


def frequent_words(spark, texts, most, partitions=1):
    df = spark.createDataFrame([(text,) for text in texts], "text string").repartition(
        partitions
    )
    return find_frequent_items(
        df, lambda batch: pc.ascii_split_whitespace(batch).values, most, 8
    )


@pytest.mark.parametrize("partitions", [1, 24])
def test_finds_all_items_above_frequency_threshold(spark, partitions):
    rng = random.Random(0)
    texts = [
        " ".join(str(int(rng.paretovariate(0.6))) for _ in range(90))
        for _ in range(200)
    ]
    counts = Counter(" ".join(texts).encode().split())
    expected = {word for word, count in counts.items() if count > counts.total() / 21}
    actual = frequent_words(spark, texts, 20, partitions)
    assert len(expected) > 2 and expected <= set(actual)
    assert len(actual) <= 20 and actual[0] == b"1"


def test_breaks_ties_by_byte_order_and_ignores_long_items(spark):
    assert frequent_words(spark, ["b a c c overlengthy"] * 2, 5) == [b"c", b"a", b"b"]
    assert frequent_words(spark, [], 5) == []


def test_counts_pretokens_at_end_of_last_document(spark, tokenizer):
    rows = [(doc_id, " early") for doc_id in range(3000)] + [(None, None), (None, "")]
    rows.append((3000, " opening" * 1000 + " late" * 5000))
    docs_df = create_df(spark, "documents", rows)
    assert frequent_pretokens(docs_df, tokenizer) == [b" late", b" early", b" opening"]

"""Select few-shot examples by text similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.functions.text import ascii_lower, trigrams
from insightmill.operators.joins import join_dimension
from insightmill.operators.relational import aggregate, top_n_per_group
from insightmill.operators.replies import with_column_no_pushdown
from insightmill.session import estimate_partition_count

# Estimated memory per (review, example) pair during aggregation and ranking.
_PAIR_BYTES = 200


def nearest_examples(reviews: DataFrame, examples: DataFrame, k: int) -> DataFrame:
    """Return the top `k` examples for each review by Jaccard similarity of their trigram sets.

    Returns review_id, slot, shot_id and similarity; ties go to the lower shot_id. Reviews are
    joined to an inverted trigram index, which skips pairs with no overlap. Those pairs tie at zero,
    so only the `k` lowest ids can be selected. These fallback examples are also indexed under an
    empty sentinel trigram, which matches every review but does not count towards similarity.
    """
    example_trigrams = _with_trigrams(examples, "example_input").selectExpr(
        "shot_id", "trigrams", "size(trigrams) AS example_size"
    )
    postings = example_trigrams.selectExpr(
        "shot_id", "example_size", "explode(trigrams) AS trigram"
    )
    fallbacks = (
        example_trigrams.orderBy("shot_id")
        .limit(k)
        .selectExpr("shot_id", "example_size", "''")
    )
    inverted_index = postings.union(fallbacks)

    # Input size underestimates the join's fan-out, so size partitions by the number of pairs.
    num_partitions = estimate_partition_count(
        reviews.sparkSession, reviews.count() * examples.count() * _PAIR_BYTES
    )
    repartitioned = reviews.repartition(num_partitions, "review_id")
    review_trigrams = _with_trigrams(repartitioned, "review").selectExpr(
        "review_id",
        "size(trigrams) AS review_size",
        "explode(array_append(trigrams, '')) AS trigram",
    )
    matches = join_dimension(
        review_trigrams, inverted_index, ["trigram"], spread_by=["review_id"]
    )
    # This shuffles only if the index was too large to broadcast and the join repartitioned the rows.
    overlaps = aggregate(
        matches.repartition(num_partitions, "review_id"),
        ["review_id", "shot_id"],
        "count_if(trigram != '') AS shared",
        "max(review_size + example_size) AS sizes",
    )
    scored = overlaps.selectExpr(
        "review_id",
        "shot_id",
        "coalesce(try_divide(shared, sizes - shared), 0) AS similarity",
    )
    top_k = top_n_per_group(
        scored, ["review_id"], [F.desc("similarity"), "shot_id"], k, "slot"
    )
    return top_k.select("review_id", "slot", "shot_id", "similarity")


def _with_trigrams(df: DataFrame, text_col: str) -> DataFrame:
    return with_column_no_pushdown(df, "trigrams", trigrams(ascii_lower(text_col)))

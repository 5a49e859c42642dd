"""Cluster free-text improvement hints into themes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.text import trigrams
from insightmill.operators.relational import aggregate
from insightmill.operators.replies import with_hint
from insightmill.sources import Source, materialize, read_table

_NUM_FEATURES = 1 << 12
_MAX_ITERATIONS = 10


def cluster_improvement_hints(
    spark: SparkSession, source: Source, *, themes: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster distinct hints by text similarity and label each cluster with its most frequent hint.

    Uses k-means on character trigrams with cosine distance. This needs no word boundaries, so it
    handles English and Japanese the same way.
    """
    mentions = with_hint(
        read_table(spark, source, "review_insights", "insight")
    ).dropna()
    hints = materialize(
        aggregate(mentions, ["hint"], "count(*) AS mentions").sort("hint"), "hints"
    )
    clustered = _with_cluster(hints, themes, seed)
    labels = aggregate(
        clustered, ["cluster_id"], "min_by(hint, (-mentions, hint)) AS theme"
    )
    return clustered.join(F.broadcast(labels), "cluster_id").select(
        *clustered.columns, "theme"
    )


def _with_cluster(hints: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if hints.isEmpty():
        return hints.withColumn("cluster_id", F.lit(0))
    # Pad so even a one-character hint yields a trigram; cosine distance needs a non-zero vector.
    padded = hints.withColumn("trigrams", trigrams(F.expr("concat(' ', hint, ' ')")))
    vectors = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="trigrams", outputCol="features"
    ).transform(padded)
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        distanceMeasure="cosine",
        predictionCol="cluster_id",
    )
    return kmeans.fit(vectors).transform(vectors).select(*hints.columns, "cluster_id")

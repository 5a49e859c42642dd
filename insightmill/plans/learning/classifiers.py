"""Lightweight classifiers distilled from stored replies, used as a baseline for the LLM."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import is_known_sentiment
from insightmill.operators import naive_bayes
from insightmill.operators.relational import expand_variants
from insightmill.operators.replies import with_sentiment, with_topics
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import SENTIMENTS, TOPICS


def sentiment_classifier(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Train a sentiment classifier on stored replies and score the golden set.

    Overwrites `sentiment_model`, which `predict_sentiment` can apply to other reviews.
    """
    output = output or Warehouse.scratch(spark)
    golden = _read_golden(spark, source)
    replies = with_sentiment(_read_replies(spark, source))
    classes = {name: F.col("sentiment") == name for name in SENTIMENTS}
    trained = _train(
        replies.filter(is_known_sentiment("sentiment")), classes, held_out=golden
    )
    model = output.table("sentiment_model").replace(trained)
    return predict_sentiment(golden, model, ["example_id", "expected_sentiment"])


def topic_classifier(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Train a binary classifier per topic on stored replies and score the golden set.

    Overwrites `topic_model`, which `predict_topics` can apply to other reviews.
    """
    output = output or Warehouse.scratch(spark)
    golden = _read_golden(spark, source)
    replies = with_topics(_read_replies(spark, source))
    classes = {}
    for topic in TOPICS:
        classes[topic] = F.array_contains("topics", topic).eqNullSafe(True)
        classes[f"no_{topic}"] = ~classes[topic]
    trained = _train(replies.filter("topics IS NOT NULL"), classes, held_out=golden)
    model = output.table("topic_model").replace(trained)
    return predict_topics(golden, model, ["example_id", "expected_topics"]).selectExpr(
        "example_id",
        "topic",
        """if(size(expected_topics) > 0, array_contains(expected_topics, topic) IS TRUE, NULL)
           AS expected""",
        "predicted",
        "score",
    )


def predict_sentiment(
    reviews: DataFrame, model: DataFrame, key: list[str]
) -> DataFrame:
    """Return the top sentiment (`predicted`) and its probability (`confidence`) per `key`."""
    probabilities = [
        F.struct(
            naive_bayes.class_probability(name, SENTIMENTS).alias("confidence"),
            F.lit(name).alias("predicted"),
        )
        for name in SENTIMENTS
    ]
    scored = naive_bayes.score(reviews, "review", model, key)
    predictions = scored.withColumn("best", F.greatest(*probabilities))
    return predictions.select(*key, "best.predicted", "best.confidence")


def predict_topics(reviews: DataFrame, model: DataFrame, key: list[str]) -> DataFrame:
    """Return a probability (`score`) and a boolean label (`predicted`) per `key` and topic."""
    probabilities = [
        {
            "topic": topic,
            "score": naive_bayes.class_probability(topic, [topic, f"no_{topic}"]),
        }
        for topic in TOPICS
    ]
    scored = expand_variants(
        naive_bayes.score(reviews, "review", model, key), probabilities
    )
    return scored.selectExpr(*key, "topic", "score >= 0.5 AS predicted", "score")


def _read_golden(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "golden_reviews").filter("review IS NOT NULL")


def _read_replies(spark: SparkSession, source: Source) -> DataFrame:
    stored = read_table(spark, source, "review_insights", "review", "insight")
    return stored.filter("review IS NOT NULL")


def _train(
    replies: DataFrame, classes: Mapping[str, Column], held_out: DataFrame
) -> DataFrame:
    """Fit naive Bayes on texts not in `held_out`, deduplicated so boilerplate cannot dominate."""
    labeled_texts = replies.groupBy("review").agg(
        *(F.avg(in_class.cast("int")).alias(name) for name, in_class in classes.items())
    )
    training_set = labeled_texts.join(
        held_out.select("review").distinct(), "review", "left_anti"
    )
    return naive_bayes.fit(training_set, "review", list(classes))

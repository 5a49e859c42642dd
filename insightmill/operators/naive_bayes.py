"""A Naive Bayes text classifier, trained with one aggregation and applied with one join.

Training takes a single pass regardless of the number of classes, whereas an iterative learner needs
dozens. The probabilities are good for ranking but poorly calibrated, tending towards 0 and 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.functions.text import words
from insightmill.operators.relational import aggregate
from insightmill.operators.replies import with_column_no_pushdown

# Terms are hashed into this many features, which bounds the model size regardless of data volume.
NUM_FEATURES = 1 << 18

# A bias feature that occurs once per document. Its weight is the class prior.
_PRIOR_FEATURE_ID = -1


def fit(
    training_df: DataFrame,
    text_col: str,
    classes: Sequence[str],
    smoothing: float = 0.1,
) -> DataFrame:
    """Train a model and return it as a table of `feature` and one log weight per class.

    `training_df` has a column per class holding a soft label from 0 to 1. Classes may overlap, so
    several independent classifiers can be trained together.
    """
    counts = aggregate(
        _with_features(training_df, text_col),
        ["feature"],
        *(f"sum({name}) AS {name}" for name in classes),
    )
    totals = counts.agg(
        F.struct(
            *(
                F.expr(
                    f"sum({name} + {smoothing}) FILTER (WHERE feature != {_PRIOR_FEATURE_ID}) AS {name}"
                )
                for name in classes
            )
        )
    )
    # Decimal sums are order-independent, so identical texts get identical scores.
    return counts.withColumn("total", totals.scalar()).selectExpr(
        "feature",
        *(
            f"CAST(ln(({name} + {smoothing}) / if(feature = {_PRIOR_FEATURE_ID}, 1, total.{name}))"
            f" AS DECIMAL(8, 6)) AS {name}"
            for name in classes
        ),
    )


def score(
    df: DataFrame, text_col: str, model: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the log score of each class per `key`, which must uniquely identify a row.

    Features not seen during training are ignored.
    """
    classes = [name for name in model.columns if name != "feature"]
    weighted = _with_features(df, text_col).join(F.broadcast(model), "feature", "left")
    return aggregate(
        weighted, key, *(f"double(zeroifnull(sum({c}))) AS {c}" for c in classes)
    )


def class_probability(class_name: str, classes: Sequence[str]) -> Column:
    """Return the softmax probability of `class_name` among `classes`, from the output of `score`."""
    denominator = " + ".join(f"exp({other} - {class_name})" for other in classes)
    return F.expr(f"1 / ({denominator})")


def _with_features(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each text into one row per hashed unigram and bigram, plus one for the prior.

    Exploding before hashing avoids higher-order array functions, which do not support codegen.
    """
    # The trailing null token is a sentinel for the prior feature.
    tokenized = with_column_no_pushdown(
        df, "_words", F.array_append(words(text_col), F.lit(None).cast("string"))
    )
    bigrams_sql = (
        "inline(arrays_zip(_words, slice(_words, 2, size(_words)))) AS (_word, _next)"
    )
    features_sql = f"""
        if(_word IS NULL,
           array({_PRIOR_FEATURE_ID}),
           array(pmod(hash(_word), {NUM_FEATURES}), pmod(hash(_word, _next), {NUM_FEATURES})))"""
    bigrams = tokenized.selectExpr(*df.columns, bigrams_sql)
    return bigrams.selectExpr(*df.columns, f"explode({features_sql}) AS feature")

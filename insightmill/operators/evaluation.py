"""Build evaluation records and evaluate prompts against them."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.models import Model
from insightmill.operators.extraction import run_prompts
from insightmill.operators.joins import join_dimension
from insightmill.operators.judges import (
    STANDARD_JUDGES,
    Judge,
    ModelPanel,
    apply_judges,
)
from insightmill.operators.prompts import Prompt
from insightmill.sources.schemas import conform_to_schema
from insightmill.sources.scratch import materialize

PREDICTION_KEY = ("run_name", "prompt_version", "example_id")


class Evaluation(NamedTuple):
    """The model's predictions for each run and the judges' verdicts on them."""

    predictions: DataFrame
    verdicts: DataFrame


def validate_golden_dataset(labelled_df: DataFrame) -> DataFrame:
    """Check that the example id and the three labelled columns are present and select only them."""
    return conform_to_schema(labelled_df, "golden_reviews")


def build_eval_records(labelled_df: DataFrame) -> DataFrame:
    """Nest the labelled columns into predictor `inputs` and judge-only `expectations`."""
    return labelled_df.selectExpr(
        "* EXCEPT (review, expected_sentiment, expected_topics)",
        "struct(review) AS inputs",
        "struct(expected_sentiment AS sentiment, expected_topics AS topics) AS expectations",
    )


def with_record_count(records: DataFrame) -> DataFrame:
    """Add `total_records`, the dataset's row count, to every record."""
    return records.withColumn("total_records", records.agg(F.count("*")).scalar())


def prepare_stored_predictions(
    outputs: DataFrame, golden_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Build evaluation records from stored outputs; labels are null if the example was removed."""
    labels = golden_df.drop("review")
    return build_eval_records(
        join_dimension(outputs, labels, ["example_id"], ["output_id"], how)
    )


def predict(records: DataFrame, runs: Mapping[str, Prompt], model: Model) -> DataFrame:
    """Run inference on each record once per named run. Expectations are never sent to the model."""
    reviews = records.withColumn("review", F.col("inputs.review"))
    return run_prompts(reviews, runs, model, label="run_name")


def evaluate(
    records: DataFrame,
    predictor: Callable[[DataFrame], DataFrame],
    judges: Sequence[Judge] = STANDARD_JUDGES,
    key: Sequence[str] = PREDICTION_KEY,
    store: Callable[[DataFrame], DataFrame] = partial(materialize, label="predictions"),
) -> Evaluation:
    """Run a predictor over the records and score each of its predictions with every judge.

    Args:
        predictor: A transform that adds a raw `reply` column, such as `predict` with `runs` bound.
        key: The columns of a stored prediction that are copied to its verdicts.
        store: Writes the predictions and reads them back, so that all judges see the same reply
            and none triggers a second model call.
    """
    judge_names = [judge.name for judge in judges if not isinstance(judge, ModelPanel)]
    if not judges or len(set(judge_names)) < len(judge_names):
        raise ValueError("give at least one judge, each with a name of its own")
    predictions = store(predictor(records))
    return Evaluation(predictions, apply_judges(predictions, judges, key))

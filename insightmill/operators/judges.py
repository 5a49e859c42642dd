"""Evaluate predictions with rule-based or LLM judges.

A prediction is a row with `inputs` and `expectations` structs and a raw `reply`. A null reply means
the model call failed and is left unscored. An unparseable reply is scored as a failure.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import first_schema_error
from insightmill.functions.json_text import to_json_with_nulls
from insightmill.functions.templates import fill_template, prepare_template
from insightmill.models import Model
from insightmill.operators.inference import complete
from insightmill.operators.relational import expand_variants, create_literal_df
from insightmill.operators.replies import with_strict_insight
from insightmill.vocabulary import (
    FAIL,
    PASS,
    SCHEMA_JUDGE,
    SENTIMENT_JUDGE,
    TOPICS_JUDGE,
)


@dataclass(frozen=True)
class RuleJudge:
    """A judge defined by a column expression over the strictly parsed reply and expectations."""

    name: str
    passes: Callable[[Column, Column], Column]

    def verdict(self) -> Column:
        """Return pass, fail or null. Requires the `parsed` column from `with_strict_insight`."""
        passed = self.passes(F.col("parsed"), F.col("expectations"))
        return F.when(F.isnotnull("reply"), F.when(passed, PASS).otherwise(FAIL))


@dataclass(frozen=True)
class ModelJudge:
    """An LLM judge whose prompt template uses {{ inputs }}, {{ outputs }} and {{ expectations }}."""

    name: str
    instructions: str
    model: Model
    verdicts: tuple[str, ...] = (PASS, FAIL)


@dataclass(frozen=True)
class ModelPanel:
    """A set of LLM judges, one per row of a DataFrame with `judge` and `instructions` columns."""

    judges: DataFrame
    model: Model


Judge = RuleJudge | ModelJudge | ModelPanel


def sentiment_correctness() -> RuleJudge:
    """Build a judge that requires an exact match with the expected sentiment."""
    return RuleJudge(
        SENTIMENT_JUDGE,
        lambda insight, expected: insight["sentiment"] == expected["sentiment"],
    )


def schema_compliance() -> RuleJudge:
    """Build a judge that validates the reply's required fields and their JSON types."""
    return RuleJudge(
        SCHEMA_JUDGE, lambda insight, expected: first_schema_error(insight).isNull()
    )


def topics_relevance(max_extra: int = 0) -> RuleJudge:
    """Build a judge that requires an expected topic and at most `max_extra` unexpected ones."""

    def has_relevant_topics(insight: Column, expected: Column) -> Column:
        matched_count, extra_count = topic_overlap(insight, expected)
        return (matched_count >= 1) & (extra_count <= max_extra)

    return RuleJudge(TOPICS_JUDGE, has_relevant_topics)


STANDARD_JUDGES = (sentiment_correctness(), schema_compliance(), topics_relevance())


def topic_overlap(insight: Column, expected: Column) -> tuple[Column, Column]:
    """Return the counts of distinct predicted topics that are expected and unexpected."""
    empty_array = F.expr("CAST(array() AS array<string>)")
    predicted_topics = F.coalesce(F.array_compact(insight["topics"]), empty_array)
    expected_topics = F.coalesce(expected["topics"], empty_array)
    return F.size(F.array_intersect(predicted_topics, expected_topics)), F.size(
        F.array_except(predicted_topics, expected_topics)
    )


def judge_with_model(
    predictions: DataFrame, judges: DataFrame, model: Model, key: Sequence[str]
) -> DataFrame:
    """Call `model` once per prediction and row of `judges` (judge, instructions).

    Returns `key`, judge, verdict and error_code. The model is instructed to answer exactly pass or
    fail, or one of the judge's `verdicts` if that column exists. Without such an answer, the
    verdict is null and error_code is no_output, call_failed or bad_verdict.
    """
    template_vars = {
        name: F.col(name) for name in ("inputs", "outputs", "expectations")
    }
    if "verdicts" not in judges.columns:
        judges = judges.withColumn("verdicts", F.lit([PASS, FAIL]))
    template = prepare_template("instructions", template_vars).alias("template")
    judge_templates = judges.select("judge", "verdicts", template)
    judge_inputs = predictions.select(
        *key,
        to_json_with_nulls("inputs").alias("inputs"),
        to_json_with_nulls("expectations").alias("expectations"),
        F.col("reply").alias("outputs"),
    )
    prompt = F.when(
        F.isnotnull("outputs"), fill_template(F.col("template"), **template_vars)
    )
    is_valid_verdict = F.array_contains("verdicts", F.col("reply"))
    error_code = (
        F.when(F.isnull("outputs"), "no_output")
        .when(F.isnull("reply"), "call_failed")
        .when(~is_valid_verdict, "bad_verdict")
    )
    return complete(
        judge_inputs, prompt, model, F.col("verdicts"), variants=judge_templates
    ).select(
        *key,
        "judge",
        F.when(is_valid_verdict, F.col("reply")).alias("verdict"),
        error_code.alias("error_code"),
    )


def get_judge_names(spark: SparkSession, judges: Sequence[Judge]) -> DataFrame:
    """Return the name of each judge in a `judge` column."""
    name_dfs = [
        judge.judges.select("judge")
        for judge in judges
        if isinstance(judge, ModelPanel)
    ]
    if standalone_judges := [
        {"judge": judge.name} for judge in judges if not isinstance(judge, ModelPanel)
    ]:
        name_dfs.append(create_literal_df(spark, standalone_judges))
    return reduce(DataFrame.union, name_dfs)


def apply_judges(
    predictions: DataFrame, judges: Sequence[Judge], key: Sequence[str]
) -> DataFrame:
    """Return one row of `key`, judge, verdict, error_code and model_name per prediction and judge.

    The reply is parsed once for all rule judges. Judges that use the same model run in one
    inference stage, so they share that model's concurrency limit.
    """
    rules, specs_by_model = [], defaultdict(list)
    for judge in judges:
        if isinstance(judge, RuleJudge):
            rules.append({"judge": judge.name, "verdict": judge.verdict()})
        elif isinstance(judge, ModelJudge):
            spec = {"judge": judge.name, "instructions": judge.instructions}
            specs_by_model[judge.model].append(
                {**spec, "verdicts": list(judge.verdicts)}
            )
    spark = predictions.sparkSession
    panels = [judge for judge in judges if isinstance(judge, ModelPanel)]
    panels += [
        ModelPanel(create_literal_df(spark, specs), model)
        for model, specs in specs_by_model.items()
    ]
    verdict_dfs = []
    for panel in panels:
        model_verdicts = judge_with_model(predictions, panel.judges, panel.model, key)
        verdict_dfs.append(
            model_verdicts.withColumn("model_name", F.lit(panel.model.name))
        )
    if rules:
        error_code = F.expr("if(reply IS NULL, 'no_output', NULL) AS error_code")
        rule_verdicts = expand_variants(with_strict_insight(predictions), rules)
        model_name = F.lit("rule").alias("model_name")
        verdict_dfs.append(
            rule_verdicts.select(*key, "judge", "verdict", error_code, model_name)
        )
    return reduce(DataFrame.unionByName, verdict_dfs)

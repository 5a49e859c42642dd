"""A baseline prompt and default LLM judges for bootstrapping a new project."""

from insightmill.models import Model
from insightmill.operators.judges import ModelJudge
from insightmill.operators.prompts import FEW_SHOT_ANCHOR
from insightmill.vocabulary import (
    SCHEMA_JUDGE,
    SENTIMENT_JUDGE,
    SENTIMENTS,
    TOPICS,
    TOPICS_JUDGE,
)

_FIELD_DESCRIPTIONS = f"""\
- "sentiment": one of {", ".join(SENTIMENTS)}
- "topics": a list of strings
- "actionable_feedback": an object with a boolean "has_feedback" and a string "summary"
"""

BASELINE_TEMPLATE = f"""\
Describe the customer review below as one JSON object, and write nothing else. Its keys are:
{_FIELD_DESCRIPTIONS}
Pick every topic that applies, and at least one, from {", ".join(TOPICS)}.
If the shop could do something better, say what in a few words; otherwise leave the summary empty.

{FEW_SHOT_ANCHOR}
"""

_JUDGE_CONTEXT_TEMPLATE = (
    "Review: {{ inputs }}\nAnswer: {{ outputs }}\nLabels: {{ expectations }}\n"
)
_VERDICT_INSTRUCTION = "Reply with one lower-case word, pass or fail."

JUDGE_INSTRUCTIONS = {
    SENTIMENT_JUDGE: f"{_JUDGE_CONTEXT_TEMPLATE}The answer passes if its sentiment is the labelled one. {_VERDICT_INSTRUCTION}",
    SCHEMA_JUDGE: "Answer: {{ outputs }}\nIt passes if it is JSON with:\n"
    + _FIELD_DESCRIPTIONS
    + _VERDICT_INSTRUCTION,
    TOPICS_JUDGE: (
        f"{_JUDGE_CONTEXT_TEMPLATE}The labelled topics are only a guide. The answer passes unless it names a topic"
        f" that the review is plainly not about, or none that it is about. {_VERDICT_INSTRUCTION}"
    ),
}


def model_judges(model: Model) -> list[ModelJudge]:
    """Build the three default judges using `model`, which should not be in JSON output mode."""
    return [
        ModelJudge(name, template, model)
        for name, template in JUDGE_INSTRUCTIONS.items()
    ]

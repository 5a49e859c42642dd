"""Parse, validate and serialize the insights returned by the model.

Reports use lenient parsing to recover as much of a reply as possible (`parse_insight`). Judges and
validators use strict parsing (`parse_insight_strict`). Both return a struct of sentiment, topics,
has_feedback and summary, or null if the reply cannot be parsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from insightmill.functions.binding import let
from insightmill.functions.json_text import (
    json_boolean,
    json_members,
    json_string,
    json_strings,
    extract_last_values,
    starts_with_json_object,
    parse_json_members,
    to_json_with_nulls,
)
from insightmill.functions.text import ascii_lower
from insightmill.vocabulary import SENTIMENTS, UNUSABLE

# The reply schema requested by the prompts.
INSIGHT_SCHEMA = (
    "sentiment string, topics array<string>, "
    "actionable_feedback struct<has_feedback: boolean, summary: string>"
)
INSIGHT_FIELDS = ("sentiment", "topics", "has_feedback", "summary")

_CORRUPT_RECORD_COLUMN = "_flaw"
_PERMISSIVE_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}

# Matches the exact requested format, without escapes. Each space expands to optional whitespace.
_CANONICAL_REPLY_PATTERN = (
    r'\A \{ "sentiment" : "\w*+" , "topics" : \[ (?:"\w++" (?:, "\w++" ){0,15}+)?+\] ,'
    r' "actionable_feedback" : \{ "has_feedback" : (?:true|false) ,'
    r' "summary" : "[^"\\\x00-\x1f]*+" \} \} \z'
).replace(" ", r"[ \n]*+")


def parse_insight(reply: Column | str, skip_mistyped: bool = False) -> Column:
    """Leniently parse the JSON object at the start of a reply.

    Single quotes and trailing text are accepted. Non-string values in string fields are coerced to
    JSON text, and other type mismatches become null. Duplicate keys resolve to the last value or,
    with `skip_mistyped`, the last value of a compatible type. Spark marks both type mismatches and
    syntax errors as corrupt and may return partial results, so only corrupt records are reparsed.
    """
    parsed = F.from_json(
        reply,
        f"{INSIGHT_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string",
        _PERMISSIVE_JSON_OPTIONS,
    )
    is_well_formed = F.from_json(
        reply, f"{_CORRUPT_RECORD_COLUMN} string", _PERMISSIVE_JSON_OPTIONS
    )[_CORRUPT_RECORD_COLUMN].isNull()

    def extract_fields(insight: Column) -> Column:
        feedback = insight["actionable_feedback"]
        flattened = _build_insight_struct(
            insight["sentiment"],
            insight["topics"],
            feedback["has_feedback"],
            feedback["summary"],
        )
        repaired = (
            flattened if skip_mistyped else _drop_overridden_fields(flattened, reply)
        )
        return F.when(insight[_CORRUPT_RECORD_COLUMN].isNull(), flattened).when(
            is_well_formed, repaired
        )

    return F.when(starts_with_json_object(reply), let(parsed, extract_fields))


def parse_sentiment(reply: Column | str) -> Column:
    """Return the same sentiment as `parse_insight`, in one parse as any value coerces to string."""
    parsed = F.from_json(reply, "sentiment string", _PERMISSIVE_JSON_OPTIONS)
    return F.when(starts_with_json_object(reply), parsed["sentiment"])


def parse_topics(reply: Column | str) -> Column:
    """Return the same topics as `parse_insight`, at half the cost."""
    parsed = F.from_json(
        reply,
        f"topics array<string>, {_CORRUPT_RECORD_COLUMN} string",
        _PERMISSIVE_JSON_OPTIONS,
    )
    last_is_array = extract_last_values(reply, ["topics"])["topics"].startswith("[")
    topics = let(
        parsed,
        lambda record: F.when(
            record[_CORRUPT_RECORD_COLUMN].isNull() | last_is_array, record["topics"]
        ),
    )
    return F.when(starts_with_json_object(reply), topics)


def parse_insight_strict(reply: Column | str) -> Column:
    """Parse a reply that is exactly one standard JSON object, without type coercion.

    Duplicate keys resolve to the last value. Fields of the wrong JSON type and non-string topics
    become null. These checks take several parses, so replies in the canonical format (the common
    case) use a fast path that splits on quotes.
    """

    def extract_fields(insight: Column) -> Column:
        values = let(
            json_members(insight["actionable_feedback"], ["has_feedback", "summary"]),
            lambda feedback: _build_insight_struct(
                json_string(insight["sentiment"]),
                json_strings(insight["topics"]),
                json_boolean(feedback["has_feedback"]),
                json_string(feedback["summary"]),
            ),
        )
        return F.when(insight.isNotNull(), values)

    validated = let(
        parse_json_members(reply, ["sentiment", "topics", "actionable_feedback"]),
        extract_fields,
    )
    is_canonical = F.regexp_like(reply, F.lit(_CANONICAL_REPLY_PATTERN))
    return F.when(is_canonical, _parse_canonical_reply(reply)).otherwise(validated)


def first_schema_error(insight: Column) -> Column:
    """Return the first schema error in a strictly parsed insight, or null if it is valid.

    This is less strict than the prompt: empty, duplicate and unknown topics are allowed.
    """
    topics = insight["topics"]
    return (
        F.when(insight.isNull(), "not_json")
        .when(~is_known_sentiment(insight["sentiment"]), "bad_sentiment")
        .when(topics.isNull() | F.exists(topics, F.isnull), "bad_topics")
        .when(
            insight["has_feedback"].isNull() | insight["summary"].isNull(),
            "bad_feedback",
        )
    )


def is_known_sentiment(sentiment: Column | str) -> Column:
    """Return whether a sentiment exactly matches an allowed value; false for null."""
    return F.coalesce(sentiment, F.lit("")).isin(*SENTIMENTS)


def sanitize_sentiment(sentiment_col: str) -> Column:
    """Replace null and unknown sentiments in `sentiment_col` with "unusable"."""
    return F.when(is_known_sentiment(sentiment_col), F.col(sentiment_col)).otherwise(
        UNUSABLE
    )


def improvement_hint(has_feedback: Column, summary: Column) -> Column:
    """Normalize the summary for aggregation, or return null if the insight has no hint."""
    trimmed = F.trim(summary)
    return F.when(has_feedback & (trimmed != ""), ascii_lower(trimmed))


def nested_insight(insight: Column) -> Column:
    """Convert a parsed insight to the nested structure of `INSIGHT_SCHEMA`."""
    feedback = F.struct(
        *(insight[name].alias(name) for name in ("has_feedback", "summary"))
    )
    return F.struct(
        insight["sentiment"].alias("sentiment"),
        insight["topics"].alias("topics"),
        feedback.alias("actionable_feedback"),
    )


def insight_to_json(insight: Column, pretty: bool = False) -> Column:
    """Serialize a parsed insight to JSON, always with the same keys in the same order."""
    return to_json_with_nulls(nested_insight(insight), pretty)


def _drop_overridden_fields(insight: Column, reply: Column | str) -> Column:
    """Null out fields overridden by a later duplicate key whose value has the wrong type."""

    def extract_fields(last_values: Column) -> Column:
        feedback = last_values["actionable_feedback"]
        return _build_insight_struct(
            insight["sentiment"],
            F.when(last_values["topics"].startswith("["), insight["topics"]),
            json_boolean(json_members(feedback, ["has_feedback"])["has_feedback"]),
            F.when(starts_with_json_object(feedback), insight["summary"]),
        )

    return let(
        extract_last_values(reply, ["topics", "actionable_feedback"]), extract_fields
    )


def _parse_canonical_reply(reply: Column | str) -> Column:
    """Parse a reply matching `_CANONICAL_REPLY_PATTERN` by counting quotes from either end."""

    def get_segment(position: int) -> Column:
        prefix_or_suffix = F.substring_index(reply, '"', position)
        return F.substring_index(prefix_or_suffix, '"', -1 if position > 0 else 1)

    topic_list = F.substring_index(F.substring_index(reply, "]", 1), "[", -1)
    return _build_insight_struct(
        get_segment(4),
        F.regexp_extract_all(topic_list, F.lit(r"\w+"), 0),
        get_segment(-5).contains("true"),
        get_segment(-2),
    )


def _build_insight_struct(*values: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in zip(INSIGHT_FIELDS, values)))

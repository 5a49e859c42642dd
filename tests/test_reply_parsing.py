"""Tests for reply parsing. All replies are synthetic, and most are intentionally malformed."""

import json
import random
from functools import partial

import pytest
from pyspark.errors import PySparkException

from insightmill import jobs
from insightmill.functions.insights import (
    insight_to_json,
    parse_insight,
    parse_insight_strict,
    parse_sentiment,
    parse_topics,
    first_schema_error,
)
from insightmill.functions.json_text import is_json, parse_json_strict
from tests.odd_tables import REPLIES, START, reply
from tests.support import assert_matches_sql, write_tables

VALID_FIELDS = ("positive", ["service"], True, "Open earlier")
JSON_TYPE_SAMPLES = [
    '"x"',
    '"true"',
    '"[]"',
    '"{}"',
    "3",
    "1e999",
    "false",
    "null",
    "[]",
    '["y", [1]]',
]
JSON_TYPE_SAMPLES += [
    "{}",
    '{"a": 1, "a": 2}',
    '{"summary": "z"}',
    '[{"summary": "z"}]',
]
DUPLICATE_KEY_REPLIES = [
    text
    for key, depth in [
        ("sentiment", 1),
        ("topics", 1),
        ("actionable_feedback", 1),
        ("has_feedback", 2),
        ("summary", 2),
    ]
    for value in JSON_TYPE_SAMPLES
    for text in (
        f'{reply()[:-depth]}, "{key}": {value}' + "}" * depth,
        reply().replace(f'"{key}"', f'"{key}": {value}, "{key}"'),
    )
]


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn("text")).collect()]


def python_accepts(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return False
    return True


def python_reads(text):
    def get_typed_field(obj, key, expected_type):
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if isinstance(value, expected_type) else None

    insight = json.loads(text) if python_accepts(text) else None
    if not isinstance(insight, dict):
        return None
    topics = get_typed_field(insight, "topics", list)
    feedback = insight.get("actionable_feedback")
    return (
        get_typed_field(insight, "sentiment", str),
        topics and [topic if isinstance(topic, str) else None for topic in topics],
        get_typed_field(feedback, "has_feedback", bool),
        get_typed_field(feedback, "summary", str),
    )


@pytest.fixture(scope="module")
def damaged():
    """Return edge cases plus replies with one random mutation each; about half are valid JSON."""
    rng = random.Random(1)
    seed_replies = [
        reply(),
        reply("", [], False, "[true] {x}, y: z"),
        reply(topics=["price", "service"] * 4),
        reply(1.5e3, [None, {}], False, "\\é\n"),
    ]
    texts = [
        *REPLIES,
        "NaN",
        "[Infinity]",
        "01",
        "1.",
        "+1",
        "1,2",
        "1]",
        '"a\nb"',
        "/**/1",
    ]
    texts += ['"\\x"', reply(topics=["price"] * 5000, summary="long " * 20_000)]
    texts += DUPLICATE_KEY_REPLIES
    for text in rng.choices(seed_replies, k=8000):
        pos = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"{}[],:'\"\\ \n\t0e-x😀"])
        texts.append(text[:pos] + inserted + text[pos + rng.randrange(3) :])
    return texts


@pytest.mark.parametrize(
    ("in_spark", "in_python"),
    [(is_json, python_accepts), (parse_insight_strict, python_reads)],
)
def test_strict_parsing_matches_standard_library(spark, damaged, in_spark, in_python):
    results = apply(spark, in_spark, damaged)
    assert [
        text for text, result in zip(damaged, results) if result != in_python(text)
    ] == []


@pytest.mark.parametrize(
    ("parse_field", "name"), [(parse_sentiment, "sentiment"), (parse_topics, "topics")]
)
def test_single_field_parser_matches_full_parser(spark, damaged, parse_field, name):
    def fields_match(text):
        return parse_field(text).eqNullSafe(parse_insight(text)[name])

    assert [
        text
        for text, is_match in zip(damaged, apply(spark, fields_match, damaged))
        if not is_match
    ] == []


def test_lenient_parsing_recovers_usable_fields(spark):
    cases = {
        reply() + " Hope that helps.": VALID_FIELDS,
        reply().replace('"', "'"): VALID_FIELDS,
        reply().replace("{", '{"sentiment": "negative", ', 1): VALID_FIELDS,
        reply(7, [1, None], "yes", 2): ("7", ["1", None], None, "2"),
        reply(topics="service"): ("positive", None, True, "Open earlier"),
        "{}": (None, None, None, None),
    }
    assert [tuple(row) for row in apply(spark, parse_insight, cases)] == list(
        cases.values()
    )


def test_mistyped_duplicate_key_nulls_field_unless_skip_mistyped(spark):
    cases = {
        reply()[:-1] + ', "topics": "x"}': ("positive", None, True, "Open earlier"),
        reply()[:-2]
        + ', "has_feedback": "no"}}': ("positive", ["service"], None, "Open earlier"),
        reply()[:-1]
        + ', "actionable_feedback": 3}': ("positive", ["service"], None, None),
    }
    assert apply(spark, parse_insight_strict, cases) == list(cases.values())
    assert apply(spark, parse_insight, cases) == list(cases.values())
    assert (
        apply(spark, partial(parse_insight, skip_mistyped=True), cases)
        == [VALID_FIELDS] * 3
    )
    nonstandard_json = [
        text.replace('"', "'").replace("{", """{'"': "'", """, 1) + " It's"
        for text in cases
    ]
    assert apply(spark, parse_insight, nonstandard_json) == list(cases.values())
    nested_json = reply().replace('"service"', '"service", {"a":1,"a":2}')
    assert apply(spark, parse_insight_strict, [nested_json])[0].topics == [
        "service",
        None,
    ]


@pytest.mark.parametrize(
    "job", [jobs.parse_insights, jobs.export_insights_json, jobs.topic_distribution]
)
def test_lenient_parsing_of_duplicate_keys_matches_sql(spark, tmp_path, job):
    texts = [text for text in DUPLICATE_KEY_REPLIES if "1e999" not in text]
    rows = [
        (review_id, 1, None, "", text, 1, START) for review_id, text in enumerate(texts)
    ]
    folder = write_tables(tmp_path, review_insights=rows)
    assert_matches_sql(job(spark, folder), job, folder)


def test_lenient_parsing_returns_null_for_malformed_objects(spark):
    malformed = [
        reply()[:-2] + ",}}",
        reply()[:-1],
        f"[{reply()}]",
        f"Sure! {reply()}",
        "",
        None,
    ]
    assert apply(spark, parse_insight, malformed) == [None] * len(malformed)


def test_schema_validation_reports_first_error(spark):
    cases = {
        reply(): None,
        reply(topics=[]): None,
        reply(topics=["queue", "queue"], summary=""): None,
        reply().replace('"summary"', '"summary": 1, "summary"'): None,
        reply() + " Hope that helps.": "not_json",
        reply("Positive", 3): "bad_sentiment",
        reply(topics=[1], has_feedback=None): "bad_topics",
        reply(topics=[None]): "bad_topics",
        reply(has_feedback="true"): "bad_feedback",
        reply(summary=None): "bad_feedback",
    }
    errors = apply(
        spark, lambda text: first_schema_error(parse_insight_strict(text)), cases
    )
    assert errors == list(cases.values())


def test_strict_parsing_raises_with_fail_on_error(spark):
    def parse(text):
        return parse_json_strict(text, "n int", fail_on_error=True)["n"]

    assert apply(spark, parse, ['{"n": 1}', None]) == [1, None]
    with pytest.raises(PySparkException, match="not a JSON object"):
        apply(spark, parse, ['{"n": 1} and more'])


@pytest.mark.parametrize("pretty", [False, True])
def test_insight_to_json_preserves_nulls_and_non_ascii_text(spark, pretty):
    original = reply("neutral", None, None, '焼き😀 "x"\n')
    (text,) = apply(
        spark, lambda raw: insight_to_json(parse_insight(raw), pretty), [original]
    )
    assert json.loads(text) == json.loads(original)
    assert "焼き😀" in text
    assert ("\n" in text) == pretty

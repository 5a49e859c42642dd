"""Small input tables that consist mostly of edge cases.

All reviews, replies and prompts are synthetic test data, and many are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta

CONFIG_TABLES = ("prompt_log", "alias_log", "few_shot_examples", "judges", "eval_runs")

# Two minutes before midnight, the day before a DST transition in the test session's time zone.
START = datetime(2025, 3, 8, 23, 58)
SECONDS_PER_DAY = 86_400


def reply(
    sentiment="positive", topics=("service",), has_feedback=True, summary="Open earlier"
):
    feedback = {"has_feedback": has_feedback, "summary": summary}
    return json.dumps(
        {"sentiment": sentiment, "topics": topics, "actionable_feedback": feedback}
    )


TEXTS = [
    None,
    "",
    " \t\r\n",
    "ok",
    "fresh",
    "FRESH",
    "fresh ",
    "stale but fresh",
    "a rude cashier",
    "café",
    "café",
    "焼きたて😀😀😀でした",
    'it\'s "$1" \\n 100%s {{review}} {{ outputs }} positive',
    *("fresh " * 200 + "x" * extra for extra in (760, 900, 1760, 2000)),
]
REPLIES = [
    reply(),
    reply("negative", ["price", "price", "atmosphere"], summary="  open EARLIER "),
    reply("neutral", ["product_quality"], False, ""),
    reply("negative", [], summary='É "quoted" \\ \n\t 日本語 😀 /'),
    reply("neutral", ["queue", "Service"], summary="a"),
    reply("Positive"),
    reply("mixed", None),
    reply(None),
    reply(7, [1, None, "price", True]),
    reply(topics=[None]),
    reply(topics="service"),
    reply(has_feedback="true"),
    reply(summary=3),
    reply(summary=None),
    f"\n {reply('negative')}\t",
    reply() + " Anything else?",
    reply() + reply("negative"),
    reply().replace('"', "'"),
    reply().replace("{", '{"sentiment": "negative", ', 1),
    reply().replace('"summary"', '"has_feedback": false, "summary"'),
    reply()[:-1] + ', "topics": "x"}',
    reply()[:-2] + ', "has_feedback": "no"}}',
    reply()[:-1] + ', "actionable_feedback": 3}',
    reply().replace('"service"', '"service", {"a":1,"a":2}'),
    reply()[:-1],
    reply()[:45],
    reply()[:-1] + ",}",
    reply()[:-2] + ",}}",
    reply().replace("]", ",]"),
    f"```json\n{reply()}\n```",
    f"Here it is: {reply()}",
    f"[{reply()}]",
    '{"sentiment": "positive", "topics": [], "actionable_feedback": "{\\"has_feedback\\": true}"}',
    '{"Sentiment": "positive"}',
    "{}",
    "null",
    "12",
    '"positive"',
    " ",
    "",
    None,
]
DATES = [
    None,
    date(1969, 12, 31),
    date(2026, 3, 1),
    *(date(2025, 3, d) for d in (2, 3, 9, 10, 24)),
]
SHOPS = [None, 1, 1, 1, 2, -3]
VERSIONS = [None, 1, 2, 2, 3, 9]
VERDICTS = ["pass", "pass", "pass", "fail", "fail", "PASS", "", None]
JUDGES = ["sentiment_correctness", "schema_compliance", "topics_relevance"]

# Offsets at and near minute boundaries, day boundaries and the two-day deadline.
OFFSETS = [
    timedelta(seconds=seconds, microseconds=micros)
    for seconds in (
        -9 * SECONDS_PER_DAY,
        0,
        1,
        60,
        120,
        180,
        420,
        9000,
        2 * SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY + 60,
        20 * SECONDS_PER_DAY,
    )
    for micros in (0, 1, 999_999)
]

PROMPT_LOG = [
    (40, "insight_extractor", "# Example\nReview:\n{{review}}", None, START),
    (3, "insight_extractor", 'Say {"a": 1}.\nReview:\n{{review}}', "first", START),
    (
        20,
        "insight_extractor",
        "It's $1 \\n 5%.\nReview:\n{{review}}\n",
        "second",
        START,
    ),
    (41, "insight_extractor", "{{review}} and again {{review}}", "twice", START),
    (42, "insight_extractor", "No placeholder, but fresh.", "none", START),
    (5, "Insight_Extractor", "{{Review}} {review}", "other case", START),
    (
        6,
        "digest",
        "{{ franchiseid }}%1$s{{{review}}}{{review_date  }}{{other}}",
        "",
        START,
    ),
    (7, "twice", "Review:\n{{review}} Review:\n{{review}}", "", START),
    (8, "bare", "Review:\n{{review}}", "", START),
    (9, "blank", "", "", START),
]
ALIAS_LOG = [
    (1, "insight_extractor", "production", 1, START),
    (2, "insight_extractor", "production", 3, START + timedelta(seconds=60)),
    (3, "insight_extractor", "production", 1, START + timedelta(seconds=60)),
    (4, "insight_extractor", "production", 1, START + timedelta(seconds=120)),
    (5, "insight_extractor", "production", 3, START + timedelta(days=9)),
    (6, "insight_extractor", "production", 2, START + timedelta(days=2)),
    (7, "insight_extractor", "staging", 3, START + timedelta(seconds=1)),
    (8, "Insight_Extractor", "Production", 1, START),
    (9, "digest", "production", 1, START),
    (10, "digest", "staging", 0, START),
    (11, "twice", "production", 1, START),
    (12, "bare", "production", 1, START),
    (13, "blank", "production", 1, START),
    (14, "unregistered", "production", 1, START),
]
FEW_SHOT_EXAMPLES = [
    (9, "insight_extractor", 2, "Fresh buns for $1 \\7 %s", "{}"),
    (4, "insight_extractor", None, "", "{}"),
    (5, "insight_extractor", 2, "焼きたて😀😀😀", "{}"),
    (6, "insight_extractor", -1, "A rude word", "{}"),
    (1, "insight_extractor", 1, None, "{}"),
    (2, "twice", 1, "in", "out"),
    (3, "bare", 1, "in", None),
    (7, "unregistered", 1, "in", "out"),
]
JUDGE_INSTRUCTIONS = [
    (
        "sentiment_correctness",
        "{{ inputs }} {{outputs}} {{ expectations}} 100% {{ unknown }}",
    ),
    ("schema_compliance", "{{ outputs }} must say positive, negative or neutral"),
    ("topics_relevance", "{{inputs}} {{ outputs }} {{expectations}}"),
    ("never_used", "Say pass."),
]
EVAL_RUNS = [
    (1, None, "eval_v1", 1, START),
    (2, 1, "eval_v2", 2, START),
    (3, 1, "eval_v2", 3, START),
    (4, 2, "eval_v2", 2, START),
    (5, 99, "lost baseline", 3, START),
    (6, 1, "no outputs", 4, START),
    (7, 7, "its own baseline", 1, START),
]


def build_edge_case_tables(seed=0):
    """Return rows for every input table, as tuples in schema column order."""
    rng = random.Random(seed)
    return {
        "reviews": _generate_reviews(rng),
        "review_insights": _generate_insights(rng),
        "trace_spans": _generate_spans(rng),
        "golden_reviews": _generate_golden_reviews(rng),
        "eval_outputs": _generate_outputs(rng),
        "verdicts": _generate_verdicts(rng),
        "result_exports": _generate_exports(rng),
        "eval_runs": EVAL_RUNS,
        "judges": JUDGE_INSTRUCTIONS,
        "prompt_log": PROMPT_LOG,
        "alias_log": ALIAS_LOG,
        "few_shot_examples": FEW_SHOT_EXAMPLES,
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_timestamps(rng, review_id):
    """Return one to three distinct timestamps, or one per offset for review 30."""
    count = len(OFFSETS) if review_id == 30 else rng.randint(1, 3)
    return [START + offset for offset in rng.sample(OFFSETS, count)]


def _generate_review_text(rng, review_id):
    """Return the review's default text, or occasionally a random one to simulate an edit."""
    return rng.choice(TEXTS) if rng.random() < 0.2 else TEXTS[review_id % len(TEXTS)]


def _generate_reviews(rng):
    rows = [
        (
            review_id,
            rng.choice(SHOPS),
            rng.choice(DATES),
            _generate_review_text(rng, review_id),
            timestamp,
        )
        for review_id in [*range(-2, 60), 2**63 - 1]
        for timestamp in _generate_timestamps(rng, review_id)
    ]
    unprocessed_texts = [f"{text}!" for text in TEXTS[1:]] * 2
    rows += [
        (200 + index, 2, None, text, START)
        for index, text in enumerate(unprocessed_texts)
    ]
    return _with_duplicates(rng, rows)


def _generate_insights(rng):
    rows = []
    for review_id in range(20, 100):
        for timestamp in _generate_timestamps(rng, review_id):
            shop_and_date = (rng.choice(SHOPS), rng.choice(DATES))
            insight = REPLIES[
                len(rows) // 2 % len(REPLIES) if len(rows) % 2 else rng.randrange(3)
            ]
            text = _generate_review_text(rng, review_id)
            rows.append(
                (
                    review_id,
                    *shop_and_date,
                    text,
                    insight,
                    rng.choice(VERSIONS),
                    timestamp,
                )
            )
    # Ensure every reply variant is also the latest insight for at least one review.
    rows += [
        (300 + i, 2, DATES[3], f"text {i}", raw, 2, START)
        for i, raw in enumerate(REPLIES)
    ]
    return _with_duplicates(rng, rows)


def _generate_spans(rng):
    # Trace 0 has a long chain and a separate cycle; other traces get random, possibly invalid parents.
    edges = [(0, span_id, span_id - 1 or None) for span_id in range(1, 140)]
    edges += [(0, 150, 151), (0, 151, 150), (0, 152, 150), (0, 153, 999)]
    for span_id in range(200, 400):
        parent_ids = [
            None,
            None,
            span_id - 1,
            span_id - 1,
            span_id - 2,
            span_id + 1,
            span_id,
        ]
        edges.append((span_id // 5, span_id, rng.choice(parent_ids)))
    rows = [
        (
            span_id,
            trace_id,
            parent_id,
            rng.choice(["predict", "retry", "chat", ""]),
            rng.choice(["llm", "llm", "llm", "chain", "tool"]),
            rng.choice([None, "large", "large", "Large"]),
            rng.choice([None, "production", "production", "staging", "canary"]),
            rng.choice(VERSIONS),
            START + rng.choice(OFFSETS),
            rng.choice([None, -5, 0, 1, 1000, 1000, 60_000, 3 * 86_400_000]),
            rng.choice(TEXTS),
            rng.choice(REPLIES),
            rng.choice([None, 0, 10, 700]),
            rng.choice([None, 0, 30]),
            rng.choice(
                [None, None, None, "rate_limited", "rate_limited", "timeout", ""]
            ),
        )
        for trace_id, span_id, parent_id in edges
    ]
    return _with_duplicates(rng, rows)


def _generate_golden_reviews(rng):
    sentiments = [
        None,
        "positive",
        "positive",
        "negative",
        "neutral",
        "Neutral",
        " positive",
    ]
    topics = [
        None,
        [],
        [None],
        ["service"],
        ["price", "price"],
        ["product_quality", None, "odd"],
    ]
    texts = [text for index, text in enumerate(TEXTS) if index % 4 != 3]
    return [
        (
            example_id,
            texts[example_id % len(texts)],
            rng.choice(sentiments),
            rng.choice(topics),
        )
        for example_id in range(22)
    ]


def _generate_outputs(rng):
    rows = []
    for output_id in range(240):
        run_id = rng.choice([1, 1, 2, 3, 4, 5, 7, 99])
        example_id = rng.randrange(25)
        response = REPLIES[
            output_id // 2 % len(REPLIES) if output_id % 2 else rng.randrange(3)
        ]
        rows.append(
            (
                output_id,
                run_id,
                example_id,
                _generate_review_text(rng, example_id % 9),
                response,
                None,
            )
        )
    return rows


def _generate_verdicts(rng):
    return [
        (
            verdict_id,
            rng.randrange(250),
            rng.choice([*JUDGES, *JUDGES, "Sentiment_Correctness"]),
            rng.choice(["large", "large", "small", "tiny"]),
            rng.choice(VERDICTS),
            None,
            START + rng.choice(OFFSETS),
        )
        for verdict_id in rng.sample(range(5000), 1500)
    ]


def _generate_exports(rng):
    names = [
        template.format(judge)
        for judge in JUDGES
        for template in ("{}", "{}/value", "feedback/{}")
    ]
    values = [
        "pass",
        "pass",
        "fail",
        "PASS",
        "true",
        "null",
        True,
        False,
        None,
        1,
        ["pass"],
        {},
    ]
    rows = []
    for run in range(12):
        columns = [*rng.sample(names, run % 6), "Schema_Compliance"]
        for _ in range(8):
            record = {
                name: rng.choice(values) for name in columns if rng.random() < 0.7
            }
            payload = json.dumps(record)
            malformed = [
                None,
                payload[:-1],
                payload + "!",
                f"[{payload}]",
                payload.replace('"', "'"),
            ]
            rows.append(
                (len(rows), f"run {run}", rng.choice([payload] * 12 + malformed))
            )
    rows.append(
        (
            len(rows),
            "only nulls",
            '{"topics_relevance": null, "topics_relevance/value": true}',
        )
    )
    rows.append(
        (
            len(rows),
            "repeated",
            '{"topics_relevance": "fail", "topics_relevance": "pass"}',
        )
    )
    rows.append((len(rows), "unreadable", None))
    return rows

"""Deterministic model stubs for dry-running a job without an endpoint.

They use the same call path and failure modes as a hosted model, so they exercise the data flow.
Their responses are keyword-based and do not reflect real prompt quality.
"""

import re

from insightmill.models.chat import TOO_LONG, ChatReply, ChatRequest, Model, ModelError
from insightmill.vocabulary import FAIL, PASS, TOPICS

# Prompt lengths, in code points, above which the extractor fails or truncates its reply.
_FAILURE_THRESHOLD = 3000
_TRUNCATION_THRESHOLD = 2000
_TRUNCATION_LENGTH = 20

_INSIGHT_TEMPLATE = (
    '{"sentiment":"%s","topics":["product_quality"],'
    '"actionable_feedback":{"has_feedback":true,"summary":"%d"}}'
)
_TOPIC_LIST_PATTERN = re.compile(r'"topics":\s*(\[[^\]]*\]|null)')
_CHARACTERS_PER_TOKEN = 4


def _build_reply(prompt: str, text: str) -> ChatReply:
    return ChatReply(
        [text],
        1 + len(prompt) // _CHARACTERS_PER_TOKEN,
        1 + len(text) // _CHARACTERS_PER_TOKEN,
    )


def extract(request: ChatRequest) -> ChatReply:
    """Infer sentiment from keywords; the summary holds the prompt length to verify the input."""
    prompt = request.prompt
    if len(prompt) > _FAILURE_THRESHOLD:
        raise ModelError(TOO_LONG)
    if "stale" in prompt or ("# Example" in prompt and "rude" in prompt):
        sentiment = "negative"
    else:
        sentiment = "positive" if "fresh" in prompt else "neutral"
    text = _INSIGHT_TEMPLATE % (sentiment, len(prompt))
    return _build_reply(
        prompt,
        text[:_TRUNCATION_LENGTH] if len(prompt) > _TRUNCATION_THRESHOLD else text,
    )


def extract_under_load(request: ChatRequest) -> ChatReply:
    """Like `extract`, but rate-limit about one in seven first attempts."""
    if request.attempt == 1 and len(request.prompt) % 7 == 0:
        raise ModelError("rate_limited")
    return extract(request)


def judge(request: ChatRequest) -> ChatReply:
    """Pass if "positive" occurs an even number of times; a code fence yields an invalid verdict."""
    prompt = request.prompt
    if "```" in prompt:
        return _build_reply(prompt, "unsure")
    return _build_reply(prompt, FAIL if prompt.count("positive") % 2 else PASS)


def judge_topics(request: ChatRequest) -> ChatReply:
    """Pass if topics were predicted and each appears in the labels or the preceding review."""
    review, *segments = _TOPIC_LIST_PATTERN.split(request.prompt)
    prediction, labels = segments[-4::2] if len(segments) >= 4 else ("", "")
    predicted_topics = [topic for topic in TOPICS if topic in prediction]
    is_grounded = predicted_topics and all(
        topic in labels or topic in review for topic in predicted_topics
    )
    return _build_reply(request.prompt, PASS if is_grounded else FAIL)


EXTRACTOR = Model("dry-run", lambda: extract)
BUSY_EXTRACTOR = Model(
    "dry-run-busy", lambda: extract_under_load, max_attempts=3, retry_wait=0.01
)
JUDGE = Model("dry-run-judge", lambda: judge, response_format=None)
TOPICS_JUDGE = Model("dry-run-topics-judge", lambda: judge_topics, response_format=None)

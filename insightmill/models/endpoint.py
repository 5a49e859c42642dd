"""A client for HTTP endpoints that implement the widely used chat-completions JSON protocol."""

import json
import os
from collections.abc import Sequence
from functools import partial
from typing import Any
from urllib import request as http
from urllib.error import HTTPError, URLError

from insightmill.models.chat import TOO_LONG, ChatReply, ChatRequest, Model, ModelError

# HTTP statuses that map to a dedicated error code in traces.
_STATUS_CODES = {408: "timeout", 413: TOO_LONG, 429: "rate_limited", 504: "timeout"}
_NETWORK_DEFAULTS = {"max_attempts": 3}


def hosted_model(
    name: str,
    url: str,
    token_variable: str | None = None,
    timeout: float = 60.0,
    **settings: Any,
) -> Model:
    """Configure the model `name` served at `url`; `settings` are additional `Model` fields.

    `token_variable` names an environment variable that holds the bearer token on the executors.
    It is read there, so the token never appears in a query plan or a serialised task.
    """
    client_factory = partial(EndpointClient, url, token_variable, timeout)
    return Model(name, client_factory, **{**_NETWORK_DEFAULTS, **settings})


class EndpointClient:
    """A stateless, thread-safe client that sends one POST request per call."""

    def __init__(self, url: str, token_variable: str | None, timeout: float):
        self._url = url
        self._timeout = timeout
        self._token = os.environ[token_variable] if token_variable else None

    def __call__(self, request: ChatRequest) -> ChatReply:
        body = {
            "model": request.model,
            "messages": request.messages,
            "temperature": request.temperature,
        }
        if request.allowed:
            body["response_format"] = _build_enum_response_format(request.allowed)
        elif request.response_format:
            body["response_format"] = {"type": request.response_format}
        response = self._post(body)
        usage = response.get("usage") or {}
        choices = [choice["message"]["content"] for choice in response["choices"]]
        if request.allowed:
            choices = list(map(_unwrap_answer, choices))
        return ChatReply(
            choices, usage.get("prompt_tokens"), usage.get("completion_tokens")
        )

    def _post(self, body: dict) -> dict:
        headers = {"Content-Type": "application/json"}
        http_request = http.Request(self._url, json.dumps(body).encode(), headers)
        if self._token:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self._token}"
            )
        try:
            with http.urlopen(http_request, timeout=self._timeout) as response:
                return json.load(response)
        except HTTPError as error:
            fallback_code = "server_error" if error.code >= 500 else "rejected"
            raise ModelError(
                _STATUS_CODES.get(error.code, fallback_code), str(error)
            ) from error
        except (URLError, TimeoutError) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            raise ModelError(
                "timeout" if timed_out else "unreachable", str(error)
            ) from error


def _build_enum_response_format(allowed: Sequence[str]) -> dict:
    """Build a response format restricted to `allowed`. The protocol requires a wrapper object."""
    schema = {
        "type": "object",
        "properties": {"answer": {"type": "string", "enum": list(allowed)}},
        "required": ["answer"],
        "additionalProperties": False,
    }
    schema_spec = {"name": "answer", "strict": True, "schema": schema}
    return {"type": "json_schema", "json_schema": schema_spec}


def _unwrap_answer(content: str) -> str:
    """Return the `answer` field, or the raw text if the endpoint ignored the response format."""
    try:
        return str(json.loads(content)["answer"])
    except (ValueError, KeyError, TypeError):
        return content

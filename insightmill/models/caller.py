"""Send one Spark task's prompts to a model, recording latency and retrying failures."""

import time
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import repeat, zip_longest
from typing import NamedTuple

from insightmill.models.chat import TOO_LONG, ChatRequest, Model, OutageError

# Number of prompts sent per thread before the failed ones are retried.
_PROMPTS_PER_PASS = 256

# A prompt and its allowed answers.
PromptRequest = tuple[str | None, Sequence[str] | None]


class Attempt(NamedTuple):
    """Metrics for one request; `started_at` is in microseconds since the epoch."""

    started_at: int
    latency_ms: int
    input_tokens: int | None
    output_tokens: int | None
    error_code: str | None
    error_message: str | None


class CallResult(NamedTuple):
    """The result for one prompt. `reply` is None if nothing was sent or every attempt failed."""

    reply: str | None
    attempts: tuple[Attempt, ...]


class ModelCaller:
    """Sends batches of prompts to one model, with at most `n_threads` concurrent requests."""

    def __init__(self, model: Model, n_threads: int):
        self._model = model
        self._threads = n_threads
        self._client = model.connect()
        self._failed_in_a_row = 0

    def call_all(
        self,
        prompts: Sequence[str | None],
        allowed_answers: Sequence[Sequence[str] | None] = (),
    ) -> list[CallResult]:
        """Send every non-None prompt, optionally constrained by its entry in `allowed_answers`."""
        requests = list(zip_longest(prompts, allowed_answers))
        results = []
        batch_size = _PROMPTS_PER_PASS * self._threads
        for start in range(0, len(requests), batch_size):
            results += self._call_with_retries(requests[start : start + batch_size])
            if self._model.give_up_after:
                self._watch_for_outage(results[start:])
        return results

    def _call_with_retries(self, requests: Sequence[PromptRequest]) -> list[CallResult]:
        """Send requests, retrying failures after a shared backoff so the endpoint can recover."""
        results = [CallResult(None, ())] * len(requests)
        pending = [
            index for index, (prompt, _) in enumerate(requests) if prompt is not None
        ]
        for attempt_no in range(1, self._model.max_attempts + 1):
            if not pending:
                break
            if attempt_no > 1:
                time.sleep(self._model.retry_wait * 2 ** (attempt_no - 2))
            responses = self._send_all(
                [requests[index] for index in pending], attempt_no
            )
            for index, (reply, attempt) in zip(pending, responses):
                results[index] = CallResult(reply, (*results[index].attempts, attempt))
            pending = [index for index in pending if results[index].reply is None]
        return results

    def _watch_for_outage(self, results: Sequence[CallResult]) -> None:
        for reply, attempts in results:
            if reply is not None:
                self._failed_in_a_row = 0
            elif attempts and attempts[-1].error_code != TOO_LONG:
                self._failed_in_a_row += 1
                if self._failed_in_a_row >= self._model.give_up_after:
                    raise OutageError(
                        f"{self._model.name} failed on {self._failed_in_a_row} prompts in a row,"
                        f" the last with {attempts[-1].error_message}"
                    )

    def _send_all(
        self, requests: list[PromptRequest], attempt_no: int
    ) -> Iterable[tuple[str | None, Attempt]]:
        if self._threads == 1:
            return map(self._send, requests, repeat(attempt_no))
        with ThreadPoolExecutor(self._threads) as pool:
            return list(pool.map(self._send, requests, repeat(attempt_no)))

    def _send(
        self, prompt_request: PromptRequest, attempt_no: int
    ) -> tuple[str | None, Attempt]:
        """Make one attempt. Errors are recorded, not raised, so one row cannot fail the job."""
        model, (prompt, allowed_answers) = self._model, prompt_request
        messages = [{"role": "user", "content": prompt}]
        request = ChatRequest(
            model.name,
            messages,
            model.temperature,
            model.response_format,
            attempt_no,
            allowed_answers,
        )
        started_at = time.time_ns() // 1000
        timer_start = time.perf_counter()
        try:
            response = self._client(request)
            # A truncated reply can contain a lone surrogate, which cannot be encoded as UTF-8.
            reply = response.choices[0].encode(errors="replace").decode()
            outcome = (
                _to_token_count(response.input_tokens),
                _to_token_count(response.output_tokens),
                None,
                None,
            )
        except Exception as error:
            reply = None
            outcome = (
                None,
                None,
                str(getattr(error, "code", None) or "client_error"),
                repr(error),
            )
        return reply, Attempt(
            started_at, round(1000 * (time.perf_counter() - timer_start)), *outcome
        )


def _to_token_count(tokens: int | None) -> int | None:
    return None if tokens is None else int(tokens)

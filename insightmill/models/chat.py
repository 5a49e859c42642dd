"""The interface between the jobs and a caller-supplied model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Error code for a prompt that exceeds the model's input limit. It does not indicate an outage.
TOO_LONG = "too_long"


class ChatRequest(NamedTuple):
    """A single chat completion request; `attempt` is 1-based.

    `allowed` lists the valid responses, or is None if the response is unconstrained.
    """

    model: str
    messages: Sequence[dict[str, str]]
    temperature: float
    response_format: str | None
    attempt: int
    allowed: Sequence[str] | None = None

    @property
    def prompt(self) -> str:
        return self.messages[-1]["content"]


class ChatReply(NamedTuple):
    """A model's completions, ordered best first, and the billed token counts."""

    choices: Sequence[str]
    input_tokens: int | None = None
    output_tokens: int | None = None


class ModelError(Exception):
    """A failed attempt. `code`, such as rate_limited or timeout, is recorded in the trace."""

    def __init__(self, code: str, message: str = ""):
        super().__init__(message or code)
        self.code = code


class OutageError(RuntimeError):
    """Raised when enough consecutive prompts fail to indicate a model outage."""


ChatClient = Callable[[ChatRequest], ChatReply]


class Journal(NamedTuple):
    """A run's checkpoint directory and the batches it completed before an interruption."""

    folder: str
    earlier_waves: tuple[str, ...] = ()


@dataclass(frozen=True)
class Model:
    """A model and its inference settings.

    Evaluation and deployment take the same object, so the deployed settings match those evaluated.

    Attributes:
        name: Model identifier used by the endpoint, SQL statements and traces.
        connect: Client factory, called once per task. The task's threads share the client.
        temperature: Sampling temperature.
        response_format: "json_object" to request JSON, or None for free text.
        max_in_flight: Maximum concurrent calls across all tasks. None means one per task slot.
        max_attempts: Maximum attempts per prompt, including the first.
        retry_wait: Initial backoff in seconds; it doubles with each subsequent retry.
        give_up_after: Fail the job after this many consecutive failed prompts in a task, so that an
            outage is not written as a table of null replies. None disables the check.
        rows_per_wave: Prompts per checkpointed batch, which bounds the work lost to an
            interruption. None derives the batch size from `max_in_flight`.
        journal: Checkpoint state, set by a job so that it can be resumed.
    """

    name: str
    connect: Callable[[], ChatClient]
    temperature: float = 0.0
    response_format: str | None = "json_object"
    max_in_flight: int | None = None
    max_attempts: int = 1
    retry_wait: float = 1.0
    give_up_after: int | None = None
    rows_per_wave: int | None = None
    journal: Journal | None = None

    def __post_init__(self) -> None:
        for setting in (
            "max_in_flight",
            "max_attempts",
            "give_up_after",
            "rows_per_wave",
        ):
            if getattr(self, setting) is not None and getattr(self, setting) < 1:
                raise ValueError(f"{setting} must be at least 1")
        if self.retry_wait < 0:
            raise ValueError("retry_wait must not be negative")

"""Language model configuration, endpoints and chat clients."""

from insightmill.models.chat import (
    ChatClient,
    ChatReply,
    ChatRequest,
    Journal,
    Model,
    ModelError,
)
from insightmill.models.endpoint import hosted_model

__all__ = [
    "ChatClient",
    "ChatReply",
    "ChatRequest",
    "Journal",
    "Model",
    "ModelError",
    "hosted_model",
]

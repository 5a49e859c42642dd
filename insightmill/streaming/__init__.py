"""Streaming jobs. Each takes `(spark, source)`, streams its input files and returns its table.

The jobs do not use watermarks, because rows can arrive weeks late and must still be processed.
Each job checkpoints to its warehouse, so a run with the same `output` resumes where the last one
stopped. Writes are keyed by micro-batch, which makes replays idempotent.
"""

from insightmill.streaming.runner import Pace

__all__ = ["Pace"]

"""Input readers and output storage."""

from insightmill.sources.readers import Inputs, Source, read_stream, read_table
from insightmill.sources.schemas import SchemaError
from insightmill.sources.scratch import materialize
from insightmill.sources.warehouse import Warehouse

__all__ = [
    "Inputs",
    "SchemaError",
    "Source",
    "Warehouse",
    "materialize",
    "read_stream",
    "read_table",
]

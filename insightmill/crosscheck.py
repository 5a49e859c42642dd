"""Load the independent reference SQL used to cross-check job results against DuckDB.

A job's query is stored in `<job name>.sql` next to its module. Queries may reference shared
relations, each defined in `plans/shared_sql/<relation name>.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "shared_sql"


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference SQL file for its exact result."""
    return _get_sql_path(job).exists()


def load_job_sql(job: Callable) -> str:
    """Load the job's reference SQL as a self-contained query."""
    return with_shared_relations(_get_sql_path(job).read_text(encoding="utf-8"))


def with_shared_relations(query: str) -> str:
    """Prepend the shared relations that a query depends on as CTEs."""
    relations = _resolve_shared_relations(query)
    if not relations:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")


def _resolve_shared_relations(query: str) -> dict[str, str]:
    """Recursively collect the shared relations that a query references, in dependency order."""
    relations = {}
    for file in sorted(_SHARED_SQL_DIR.glob("*.sql")):
        if re.search(rf"\b{file.stem}\b", query):
            body = file.read_text(encoding="utf-8")
            relations |= {**_resolve_shared_relations(body), file.stem: body}
    return relations

"""Reference SQL queries for the deterministic jobs.

Each query is named after its job and stored in the ``sql`` directory next to the job's module. The
queries run in DuckDB over views named after the input tables, and favour clarity over scalability.
The tests check each job's output against its query.
"""

from collections.abc import Callable
from importlib.resources import files


def sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL query, or None if its result is randomised or approximate."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

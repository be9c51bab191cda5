"""DuckDB statements of what some jobs return, one file per job.

Each file computes a job's documented result directly over the given tables, registered as
views under their own names.  The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """{job name: SQL text} for every statement shipped with the package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out

"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job whose result it states, over the service's
tables registered as views under their own names. The test suite runs them
in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text stating job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

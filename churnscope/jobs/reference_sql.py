"""Reference SQL of the jobs, as plain DuckDB-dialect text.

Each ``sql/<job>.sql`` file states what the job of that name returns over
the raw tables (``activity_log``, ``log_lines``, ``model_runs``,
``model_scores``, ``importance_scores``) registered as views. The test
suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("churnscope.jobs") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """Reference SQL text of job ``name``."""
    return (resources.files("churnscope.jobs") / "sql" / f"{name}.sql").read_text()

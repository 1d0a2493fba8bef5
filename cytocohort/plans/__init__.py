"""Runnable jobs: each function takes a session and a study folder and
returns a DataFrame (jobs that write also return what they wrote).

Reference SQL for a job, where one can state its result, sits beside its
code as ``<name>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of the job ``name`` (DuckDB dialect)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )

"""Reference SQL for the jobs whose results SQL can state exactly.

Each ``sql/<job>.sql`` is written for DuckDB over the same tables, registered as
views under their table names. Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference SQL text for ``job``."""
    return resources.files("sales_engine.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def reference_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("sales_engine.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))

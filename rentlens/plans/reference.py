"""Reference SQL for the jobs whose results SQL can state exactly.

Each ``sql/<job>.sql`` file states a job's result over the input tables,
registered as views under their table names.  The test suite runs these
with an embedded SQL engine and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

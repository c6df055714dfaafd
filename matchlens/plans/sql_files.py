"""Reference SQL statements kept beside the jobs they describe.

Each file in ``sql/`` states, in plain SQL over the raw tables (registered as
views under their table names), what one deterministic job returns. The test
suite runs them with DuckDB and compares the rows with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_text(name: str) -> str:
    """The reference statement of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()

"""The jobs: facts, refreshes, customer history, dimensions and reports.

Each job that has a fixed, SQL-expressible result ships that result's
definition as ``<name>.sql`` beside its code: plain SQL over the raw tables
(registered as views under their table names) that states what the job returns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL definition of job ``name``'s result."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

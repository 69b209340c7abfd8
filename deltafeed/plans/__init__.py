"""Feeds, audits and jobs over the case-report tables.

Reference SQL for a query lives beside its module as ``<query>.sql``: DuckDB
SQL over the landed tables, registered as views under their table names,
that states what the query returns. ``reference_sql`` reads it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""Jobs over the warehouse tables: each takes a session and the warehouse folder and returns a DataFrame.

Some jobs also have a plain SQL statement of their result in ``sql/<job>.sql``
(DuckDB dialect, tables as views under their own names), used to test the
Spark plans against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

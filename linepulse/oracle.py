"""SQL statements of query results, for checking the Spark plans against DuckDB.

Each statement is a `.sql` file in `plans/sql`, named after the query it states. It reads the
input tables as views named after them and returns the query's columns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()

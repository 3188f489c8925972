"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, over the project tables registered
as views under their own names, exactly what the query of the same name
returns.  The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

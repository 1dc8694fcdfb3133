"""DuckDB SQL that states what some queries return, kept beside the library.

Each ``.sql`` file next to an operator module is named after the query it
checks.  The SQL runs over the store's tables registered as views under
their own names and is used to check the Spark jobs' results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has one."""
    if not SQL_DIR.exists():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

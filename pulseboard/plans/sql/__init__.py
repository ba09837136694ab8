"""DuckDB SQL that states what each report returns, over the raw tables as views.

One file per report, named after it. The SQL is a test of the Spark code:
the tests run both on the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_sql() -> dict[str, str]:
    """Report name -> SQL text, for every .sql file here."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

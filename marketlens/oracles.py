"""Reference SQL (DuckDB dialect) stating what some queries return, for testing.

Each statement sits in a .sql file named after its query, beside the code of that query,
and reads the landed tables as views under their own names. Only queries whose result SQL
can state exactly have one; the rest are tested against folds, round trips or laws.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_PACKAGE.rglob("*.sql"))}

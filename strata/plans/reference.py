"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<name>.sql`` file is the body of one report, run after the shared
``sql/prelude.sql`` definitions over views named after the raw tables.  The
test suite runs them on the same data as the Spark jobs and compares results.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != "prelude")


def prelude_sql() -> str:
    """The shared definitions (feed, bronze, valid, winners, silver, gold) as a WITH list."""
    return (_SQL_DIR / "prelude.sql").read_text()


def reference_sql(name: str) -> str | None:
    """Full DuckDB statement for report ``name``, or None when there is none."""
    body = _SQL_DIR / f"{name}.sql"
    if not body.exists():
        return None
    return prelude_sql() + "\n" + body.read_text()

"""Reference SQL that states what some jobs return, for cross-checking them.

Each ``sql/<job>.sql`` file is a DuckDB query over the tables registered as
views under their own names (``trade_index``, ``trade_topic``). They are
written independently of the Spark plans and used by the test suite.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()

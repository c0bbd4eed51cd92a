"""Plain SQL statements of what some jobs return, for checking them.

Each ``sql/<name>.sql`` file states a job's result over the input tables
(registered as views under their table names) in portable SQL, without any
attention to layout or scale.  Tests run them on a second engine and
compare the rows with the job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

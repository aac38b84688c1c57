"""Plain-SQL statements of query results, used to test the Spark jobs.

Each ``sql/<name>.sql`` file states, over one view per landed table, what
the job of the same name returns with its default parameters.  They are
written independently of the DataFrame code (window functions and
``QUALIFY`` instead of aggregates of structs, and so on) so that agreement
means something.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()

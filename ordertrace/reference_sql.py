"""DuckDB reference SQL for queries whose result SQL can state.

Each query's SQL body lives in ``operators/sql/<query>.sql`` beside the
operator code.  ``conformed_tables.sql`` holds the shared common table
expressions: the raw tables (registered as views under their own names) read
with the same rules as the jobs (blank strings and NaN as NULL), and the
correlation, rollup, journey and line tables built on them.  A query's full
statement is that block followed by its body.  Tests compare each query's
Spark result with its SQL result.
"""

from __future__ import annotations

from importlib import resources

SHARED = "conformed_tables"


def _folder():
    return resources.files("ordertrace.operators").joinpath("sql")


def _read(name: str) -> str:
    return _folder().joinpath(f"{name}.sql").read_text(encoding="utf-8")


def compose(body: str) -> str:
    """A full DuckDB statement: the shared table expressions, then ``body``."""
    body = body.strip().rstrip(";")
    return f"WITH {_read(SHARED).strip()},\n__query AS (\n{body}\n)\nSELECT * FROM __query"


def reference_sql(name: str) -> str:
    """The full DuckDB statement of one query."""
    return compose(_read(name))


def available() -> list[str]:
    names = (p.name[: -len(".sql")] for p in _folder().iterdir() if p.name.endswith(".sql"))
    return sorted(n for n in names if n != SHARED)


REFERENCE_SQL: dict[str, str] = {name: reference_sql(name) for name in available()}

"""DuckDB reference SQL for the jobs whose result is fully determined.

Each ``<job>.sql`` file states, over views named ``customer_master``,
``product_master`` and ``transaction_lines``, what that job returns.  A body
either starts with ``SELECT`` or adds CTEs with a leading comma; it is
appended to ``star_from_sources.sql``, which derives sales and the star
schema.  The test suite runs these statements in DuckDB and compares them
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = "star_from_sources"


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one job."""
    prelude = (_HERE / f"{PRELUDE}.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return prelude.rstrip() + "\n" + body

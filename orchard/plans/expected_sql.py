"""SQL that states, in plain SQL over the raw tables, what some jobs return.

The files in ``orchard/plans/sql`` are written for DuckDB with each raw table registered as
a view under its own name. They are used by the test suite to check the Spark jobs against
an independent engine; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib.resources import files


def expected_sql(name: str) -> str:
    """Text of ``orchard/plans/sql/<name>.sql``."""
    return files("orchard.plans").joinpath("sql", f"{name}.sql").read_text()

"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each ``tidelog/plans/sql/<query>.sql`` computes the expected result of the query of
that name over the tables registered as views under their own names; the tests
compare every such query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Query name -> its expected-result SQL."""
    folder = resources.files("tidelog.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}

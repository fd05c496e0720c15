"""DuckDB SQL that states what a query returns, kept beside the queries as ``.sql`` files.

The SQL is an independent statement of each result over the same tables, registered as views
under their table names; the test suite compares the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources


def expected_result_sql(name: str) -> str:
    """The SQL stating query ``name``'s result."""
    return (resources.files("streamfold.plans") / "sql" / f"{name}.sql").read_text("utf-8")


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    folder = resources.files("streamfold.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

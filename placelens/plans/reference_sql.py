"""Reference SQL for queries whose result plain SQL can state, kept as ``sql/<query>.sql``.

The statements run in DuckDB over the raw tables registered as views under their own names; the
test suite compares each query's result with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("placelens.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("placelens.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}

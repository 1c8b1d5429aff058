"""Relational operators: warehouse, rules, analytics, health, features, model, quality.

``sql/`` holds, per query, DuckDB SQL over the exported tables that states
what the query returns; the test suite compares each query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what the named query returns."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))

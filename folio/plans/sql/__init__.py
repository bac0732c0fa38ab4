"""Expected-result SQL (DuckDB dialect) stating what some jobs return with
their default parameters, over views named after the tables. Used to test the
Spark plans against an independent engine."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )

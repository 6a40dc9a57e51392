"""Reference SQL for the queries, in DuckDB's dialect, over the raw tables as views.

Each ``sql/<query>.sql`` file states, independently of the Spark code, what
one query returns; tests run it in DuckDB over the same Parquet tables and
compare. Reading a file is all this module does.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files("smogline.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    folder = resources.files("smogline.plans").joinpath("sql")
    return {p.name[: -len(".sql")]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}

"""The crash domain: star schema, marts, analytics, profiles and pipelines.

SQL (DuckDB dialect) stating the expected result of queries where SQL can state it
lives beside this code as ``<query>.sql``; ``result_sql`` loads it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The result SQL stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))

"""The jobs of the package, as functions from DataFrames to DataFrames.

Some jobs have a reference SQL text beside their code (``<job>.sql``): the same
result stated as plain SQL over the tables, with the jobs' default
parameters. Tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job `name`."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL text."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

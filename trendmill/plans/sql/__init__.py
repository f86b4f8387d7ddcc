"""Reference SQL (DuckDB dialect) stating what the jobs return.

One file per job, named after it.  Tables are views named as in the data
folder; parameters take the jobs' defaults.  The tests run each file with
DuckDB over the same tables and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each file is named for the job it restates and reads the same tables,
registered as views under their names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

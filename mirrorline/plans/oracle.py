"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over the input tables registered as
views under their own names.  The test suite runs it next to the Spark job and
compares the rows.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    return resources.files("mirrorline.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("mirrorline.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))

"""Reference SQL kept beside the plans that it states.

Each ``<name>.sql`` file in ``registrar.plans`` is a DuckDB query over views
named like the tables.  The test suite runs it and compares its rows with the
Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("registrar.plans").joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files("registrar.plans").iterdir()
        if entry.name.endswith(".sql")
    )

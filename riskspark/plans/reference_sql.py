"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file computes the same result as the job of that name
over views named after the stored tables. The tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    root = resources.files("riskspark.plans") / "sql"
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("riskspark.plans") / "sql" / f"{name}.sql").read_text()

"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file reads the raw tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    folder = resources.files("stayflow.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

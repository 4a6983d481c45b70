"""DuckDB SQL reference queries for the plans, over views named after the input tables.

The queries favor clarity, using simple windows and joins, and the tests compare plan output
against them. ``<plan>.sql`` may reference the CTEs defined in ``terms/`` as tables.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return the complete SQL statement for each plan that has one, keyed by plan name."""
    return {name: prepend_ctes(sql) for name, sql in _read(".").items()}


def prepend_ctes(statement: str) -> str:
    """Prepend the CTEs that the statement references, directly or transitively."""
    ctes = _read("terms")

    def resolve_deps(sql: str) -> list[str]:
        referenced = [
            name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in ctes
        ]
        return [dep for name in referenced for dep in (*resolve_deps(ctes[name]), name)]

    definitions = [
        f"{name} AS (\n{ctes[name]})" for name in dict.fromkeys(resolve_deps(statement))
    ]
    if not definitions:
        return statement
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{statement})"


@cache
def _read(folder: str) -> dict[str, str]:
    entries = sorted(
        files(__name__).joinpath(folder).iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }

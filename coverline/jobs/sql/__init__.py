"""DuckDB SQL reference implementations of the jobs with exact results, run on the input tables.

These statements favour readability over scale, assume the default settings, and share no logic
with the Spark plans. A ``-- uses: a, b`` line declares a file's dependencies on other files.
A ``${name}`` placeholder inlines another file's full query, which can then reference the tables
defined in the enclosing scope.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements in this package."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_statement(name: str, instead: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query for ``name``, with all of its dependencies as CTEs.

    ``instead`` maps dependency names to the names of the statements that override them.
    """
    ctes = {cte: build_statement(override) for cte, override in (instead or {}).items()}

    def add_cte(cte: str) -> None:
        if cte not in ctes:
            sql = files(__name__).joinpath(f"{cte}.sql").read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte] = re.sub(
                r"\$\{(\w+)\}", lambda match: build_statement(match[1]), sql
            )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"

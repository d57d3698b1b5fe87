"""Reference SQL queries for validating job results on a single machine.

Each ``<name>.sql`` file next to a job contains one query in DuckDB's dialect. It reads the source
tables by name, along with the results of the dependencies listed on its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = re.findall(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = [dep for line in uses_lines for dep in line.split(", ")]
    return [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ] + [name]


def has_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _load_sql_files()


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

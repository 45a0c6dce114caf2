"""Load the reference SQL definitions stored alongside the jobs.

Each ``.sql`` file defines one table in DuckDB's dialect, written for clarity rather than scale.
Tests validate the Spark jobs against these definitions. A file declares its dependencies in a
``-- uses:`` line.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def defined_tables() -> dict[str, Path]:
    """Map table names to their SQL definition files."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_table_sql(name: str) -> str:
    """Build a self-contained query that computes the table ``name`` from the raw sources."""
    return prepend_dependencies(_text(name))


def prepend_dependencies(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})" for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _text(name: str) -> str:
    return defined_tables()[name].read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_text(name)), name)
        )
    )

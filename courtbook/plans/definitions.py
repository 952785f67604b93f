"""Reference definitions of job outputs, written in DuckDB SQL over the raw tables.

Each definition is stored in the ``sql`` folder next to its job. It prioritizes clarity over speed,
and the tests compare the Spark job's output against it. Definitions may select from one another.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].glob("*/sql/*.sql")}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single statement that depends only on the raw tables."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend a CTE for each definition that ``sql`` references, directly or transitively."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _RELATION_PATTERN.findall(query):
            if name in _SQL_FILES and name not in dependencies:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"

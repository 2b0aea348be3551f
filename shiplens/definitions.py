"""Reference definitions of the job outputs in DuckDB SQL.

Each package's ``sql/NAME.sql`` files define the expected results and are not optimised for scale.
The tests validate the Spark jobs against them, and analysts can run them on a small copy of the
tables. A file declares its dependencies with a ``-- uses: NAME, NAME`` line.
"""

import re
from pathlib import Path
from textwrap import indent

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

DEFINITION_NAMES = frozenset(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Build a single query that computes ``name`` from the input tables, with one CTE per file."""
    ctes = [
        f"{cte_name} AS (\n{indent(sql, '    ')})"
        for cte_name, sql in _load_with_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for ``name`` and its transitive dependencies, with dependencies first."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependencies |= _load_with_dependencies(dependency)
    return dependencies | {name: sql}

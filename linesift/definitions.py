"""Reference SQL definitions of the queries.

Each `sql/<name>.sql` next to a query's code is a DuckDB reference implementation, written for
simplicity rather than scale. The tests compare the Spark jobs' results against them. A statement
may reference the input tables and any other statement by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including helpers used only as dependencies."""
    return sorted(_SQL_FILES)


def resolve_dependencies(statement: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(statement)
    ctes["result"] = statement
    cte_sql = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def get_sql(name: str) -> str:
    """Return the named statement with dependencies resolved, ready to run on the input tables."""
    return resolve_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))

"""Reference SQL for validating the Spark query results against DuckDB.

Each package keeps its statements in its ``sql`` folder, one file per result. They favor clarity
over speed and share no logic with the Spark code. A file may declare dependencies with a leading
line such as ``-- uses: linked_facts, blacklist``; those statements are then included as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Build a self-contained DuckDB query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            if dependency:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

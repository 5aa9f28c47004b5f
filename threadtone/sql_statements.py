"""Load the DuckDB reference SQL that is stored next to the queries and defines their results independently of Spark.

Each ``.sql`` file contains one SELECT. A ``-- uses: a, b`` line declares other files that it references as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in [*_resolve_dependencies(dep), dep]
        )
    )


def statement_names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_statements())


def statement(name: str) -> str:
    """Return the named statement with its dependencies as CTEs. It expects views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

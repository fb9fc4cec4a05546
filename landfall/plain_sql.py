"""Reference queries in plain DuckDB SQL, used to document and test each job's output.

Queries live in the `sql` directory next to each job's code and reference the raw tables by name.
A query declares its dependencies on other queries with a `-- uses: first, second` line.
"""

import re
from functools import cache
from pathlib import Path


def has_plain_sql(name: str) -> bool:
    """Return whether a job has a reference query."""
    return name in _load_statements()


def get_plain_sql(name: str) -> str:
    """Return a job's reference query with all its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text("utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    dependencies = (
        [cte for dep in match[1].split(", ") for cte in _resolve_dependencies(dep)]
        if match
        else []
    )
    return list(dict.fromkeys([*dependencies, name]))

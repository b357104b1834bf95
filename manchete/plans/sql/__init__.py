"""DuckDB reference queries that define each job's expected output. They are not designed to scale.

The tests compare each job with the query of the same name. A query reads the tables in a data directory
as views, and can declare dependencies on other queries in a `-- uses:` line.
"""

import re
from importlib import resources


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the query and its transitive dependencies in topological order, dependencies first."""
    match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    deps = (
        [
            dep
            for direct_dep in match.group(1).split(", ")
            for dep in _resolve_dependencies(direct_dep)
        ]
        if match
        else []
    )
    return list(dict.fromkeys([*deps, name]))


def build_query(name: str) -> str:
    """Build a self-contained version of the named query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

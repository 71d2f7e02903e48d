"""Independent DuckDB reference queries that define the expected results.

Each `sql/<name>.sql` file in this package is a single SELECT over the input tables. A `-- uses: a, b` line declares
dependencies on other files, which become CTEs of the same name. Tests compare the Spark jobs against these queries.
"""

import re
from functools import cache
from pathlib import Path


@cache
def stated_results() -> dict[str, str]:
    """Return the SQL of every reference query, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    lines = re.findall(r"^-- uses: (.+)$", stated_results()[name], re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            upstream
            for dep in direct_deps
            for upstream in (*_resolve_dependencies(dep), dep)
        )
    )


def build_expected_sql(name: str) -> str:
    """Build a self-contained statement for the named reference query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{stated_results()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

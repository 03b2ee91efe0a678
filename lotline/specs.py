"""Reference SQL that specifies each job's output, for documentation and tests.

A job's query is stored next to its code, in `sql/<job name>.sql`, in DuckDB's dialect. It is
written to be obviously correct, not to scale. A `-- uses: a, b` line declares dependencies on
other spec files, from any package, whose results it reads as tables.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(job: Callable) -> bool:
    return job.__name__ in _load_statements()


def build_spec_sql(job: Callable) -> str:
    """Build the job's reference query over a dataset's tables, with dependencies inlined as CTEs."""
    *dependencies, name = _resolve_dependencies(job.__name__)
    statements = _load_statements()
    if not dependencies:
        return statements[name]
    ctes = ",\n".join(f"{dep} AS (\n{statements[dep]})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text("utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    transitive_deps = [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*transitive_deps, name]))

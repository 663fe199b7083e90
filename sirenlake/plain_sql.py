"""Reference implementations of the results in plain DuckDB SQL over the input tables.

Each statement lives in the `sql` folder next to the code it describes. The statements use simple,
brute-force logic, so they serve as both a precise specification and an independent check. A
statement declares its dependencies in a comment line: `-- uses: one, other`.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_statement(name: str) -> bool:
    """Return whether a result has reference SQL; estimates and models have no exact answer."""
    return name in _load_sql_files()


def build_statement(name: str, **overrides: str) -> str:
    """Build a self-contained SELECT for the named result. `overrides` add or replace statements."""
    statements = _load_sql_files() | overrides
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in _resolve_dependency_order(name, statements)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str, statements: dict[str, str]) -> list[str]:
    directives = [
        line
        for line in statements[name].splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    direct_deps = [
        dep.strip()
        for line in directives
        for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ordered_deps = [
        cte_name
        for dep in direct_deps
        for cte_name in _resolve_dependency_order(dep, statements)
    ]
    return [*dict.fromkeys(ordered_deps), name]

"""Reference SQL definitions of each query's expected result.

Each package keeps these in its ``sql`` folder, in the DuckDB dialect. They favor readability over
performance, and the tests compare the Spark jobs against them. A file can declare dependencies on
other definitions in a comment: ``-- uses: rank_history, kpi_daily_view AS kpi_export``.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load ``*/sql/<name>.sql`` from the package or ``extra_roots``, with dependencies as CTEs."""
    files = [
        f
        for root in (_PACKAGE_DIR, *extra_roots)
        for f in root.glob(f"*/sql/{name}.sql")
    ]
    if len(files) != 1:
        raise KeyError(
            f"expected one SQL definition called {name!r}, found {len(files)}"
        )
    statement = files[0].read_text(encoding="utf-8")

    ctes = []
    for line in statement.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                dep_name, _, alias = dependency.strip().partition(" AS ")
                ctes.append(
                    f"{alias or dep_name} AS (\n{load_sql_definition(dep_name, *extra_roots)}\n)"
                )
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )

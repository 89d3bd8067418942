"""Reference SQL for the queries (DuckDB dialect), used as documentation and for independent validation.

Each package has one file per result in its ``sql`` directory. A file declares its dependencies in a
``-- uses:`` line and references them as tables. The name ``A_of_B`` denotes query ``A`` evaluated with
``B`` substituted for ``play_by_play``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _build_cte_query(name: str, files: dict[str, Path], ctes: dict[str, str]) -> str:
    """Build a query that selects from ``name``, appending it and its transitive dependencies to the given CTEs."""

    def add_cte(cte_name: str) -> None:
        query_name, _, source_name = cte_name.partition("_of_")
        if source_name:
            add_cte(source_name)
            sql = _build_cte_query(
                query_name, files, {"play_by_play": f"SELECT * FROM {source_name}"}
            )
        else:
            sql = files[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Map result names to SQL files in this package and in any extra roots with the same layout."""
    return {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }


def build_sql_definition(name: str, *extra_roots: Path) -> str:
    """Build a self-contained SQL statement for ``name`` that reads only the source tables."""
    return _build_cte_query(name, find_sql_files(*extra_roots), {})

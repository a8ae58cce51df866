"""Reference queries in plain DuckDB SQL, used to independently verify the Spark results."""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


def expected_sql(name: str) -> str:
    """Return a query's reference SQL as a single statement over the input tables."""
    return with_shared_views((SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_views(sql: str) -> str:
    """Prepend CTEs for the ``sql/shared`` views that ``sql`` uses, directly or transitively."""
    view_paths = {path.stem: path for path in (SQL_FOLDER / "shared").glob("*.sql")}
    views: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if name in view_paths and name not in views:
                view = view_paths[name].read_text(encoding="utf-8")
                collect_dependencies(view)
                views[name] = view

    collect_dependencies(sql)
    if not views:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{view})" for name, view in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"

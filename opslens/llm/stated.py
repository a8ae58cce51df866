"""Reference implementations of the corpus queries in DuckDB SQL, for independent validation."""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_query_sql(query_name: str) -> str:
    return (SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")

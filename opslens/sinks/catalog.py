"""Helpers for registering results in the session catalog so that other jobs can find them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted qualified name that is safe to use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def database_of(table: str) -> str:
    database, _, _ = table.rpartition(".")
    if not database:
        raise ValueError(f"name the table as database.table, not {table!r}")
    return database


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist. ``name`` may be catalog-qualified."""
    database = quote_identifier(*name.split("."))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(location)}"
    )


def create_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Create an external Parquet table at ``location`` if the table does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(*name.split('.'))} ({schema.toNullable().toDDL()})"
        f" USING parquet LOCATION {_sql_string_literal(location)}"
    )


def create_placeholder_view(
    spark: SparkSession, name: str, schema: StructType, comment: str, error_message: str
) -> None:
    """Create a metadata-only view if it does not exist. Reads fail with ``error_message``."""
    error_expr = f"raise_error({_sql_string_literal(error_message)})"
    columns = (
        f"{error_expr}::{field.dataType.simpleString()} AS {quote_identifier(field.name)}"
        for field in schema
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {quote_identifier(*name.split('.'))}"
        f" COMMENT {_sql_string_literal(comment)} AS SELECT {', '.join(columns)}"
    )


def list_tables(spark: SparkSession, databases: Iterable[str]) -> list[tuple[str, str]]:
    """Return ``(database, table)`` for each non-temporary table in ``databases``."""
    return [
        (database, row.tableName)
        for database in databases
        for row in spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
        if not row.isTemporary
    ]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

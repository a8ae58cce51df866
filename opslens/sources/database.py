"""JDBC access to relational databases."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from opslens.functions.evaluation import compute_once


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a plain, optionally qualified identifier, safe to embed in SQL."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


class Transaction:
    """Runs individual statements on one connection. Bulk data transfer is left to Spark."""

    def __init__(self, connection: JavaObject):
        self._connection = connection

    def execute(self, sql: str, *params: str) -> None:
        with self._prepared(sql, *params) as statement:
            statement.executeUpdate()

    def number(self, sql: str, *params: str) -> int | None:
        """Run a query and return its scalar integer result."""
        return self.numbers(sql, *params)[0]

    def numbers(self, sql: str, *params: str) -> list[int | None]:
        """Run a query and return its single row of integers."""
        with self._prepared(sql, *params) as statement:
            result = statement.executeQuery()
            result.next()
            values = (
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            )
            return [None if result.wasNull() else value for value in values]

    def column(self, table: str, name: str) -> str:
        """Resolve a column name to a quoted identifier with the database's casing."""
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        with self._prepared(f"SELECT * FROM {table} WHERE 1 = 0") as statement:
            metadata = statement.executeQuery().getMetaData()
            for position in range(1, metadata.getColumnCount() + 1):
                if (
                    column_name := metadata.getColumnName(position)
                ).lower() == name.lower():
                    return f"{quote}{column_name}{quote}"
        raise ValueError(f"{table} has no column {name}")

    @contextmanager
    def _prepared(self, sql: str, *params: str) -> Iterator[JavaObject]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for position, value in enumerate(params, 1):
                statement.setString(position, value)
            yield statement


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, credentials and limit on concurrent Spark connections."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    compares_text: bool = True
    """Whether to push down string predicates. Disable if the database's collation is inexact."""

    def login(self) -> dict[str, str]:
        """Return the JDBC connection properties."""
        properties = {**self.properties, "user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value is not None}

    def options(self, table: str) -> dict[str, str]:
        """Return Spark's JDBC source and sink options for ``table``."""
        return {**self._connection_options(), "dbtable": validate_table_name(table)}

    def _connection_options(self) -> dict[str, str]:
        return {
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.login(),
            "url": self.url,
            "numPartitions": str(self.connections),
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.login())
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Check whether the table exists by querying it, the only check that is fully portable."""
        try:
            with self.transaction(spark) as txn:
                txn.number(
                    f"SELECT COUNT(*) FROM {validate_table_name(table)} WHERE 1 = 0"
                )
        except Py4JJavaError:
            return False
        return True

    def read(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``split_by``.

        The outer ranges are unbounded and the first includes nulls, so every row is read once.
        """
        return self._read(spark, validate_table_name(table), split_by)

    def read_result(
        self, spark: SparkSession, sql: str, split_by: str | None
    ) -> DataFrame:
        """Run a query in the database, using its native SQL dialect, and return the result.

        If ``split_by`` names an integer column of the result, each connection reads one range of
        it. The query is not sanitized, so it must come from a trusted caller.
        """
        return self._read(
            spark, f"({sql.strip().rstrip(';')}\n) query_result", split_by
        )

    def _read(self, spark: SparkSession, table: str, split_by: str | None) -> DataFrame:
        reader = spark.read.format("jdbc").options(
            **self._connection_options(), dbtable=table
        )
        if split_by is not None:
            with self.transaction(spark) as txn:
                column = txn.column(table, split_by)
                low, high = txn.numbers(
                    f"SELECT MIN({column}), MAX({column}) FROM {table}"
                )
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by, lowerBound=low, upperBound=high
                )
        df = reader.load()
        string_columns = {
            name: col(name) for name, dtype in df.dtypes if dtype == "string"
        }
        if string_columns and not self.compares_text:
            return compute_once(df, **string_columns).select(*df.columns)
        return df

    def query(
        self,
        spark: SparkSession,
        table: str,
        sql: str,
        params: Mapping[str, object],
        *,
        split_by: str,
    ) -> DataFrame:
        """Run Spark SQL with ``{table}`` bound to the table and ``:name`` markers to ``params``.

        Parameters are never interpolated into the SQL text. Spark pushes filters and column
        pruning down to the database.
        """
        return spark.sql(
            sql, args=dict(params), table=self.read(spark, table, split_by)
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A relational table reloaded on every read, range-partitioned on its first declared column."""

    database: Database
    name: str

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        return self.database.read(spark, self.name, struct_type.names[0]).to(
            struct_type
        )


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    return df.select(*(df[i].cast("string") for i in range(len(df.columns))))

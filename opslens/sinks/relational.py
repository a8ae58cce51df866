"""Atomic, idempotent loads into a relational table.

Spark's JDBC sink commits once per task, so a failure leaves a partial load and a retried task
writes duplicate rows. Instead, the executors write to a staging table in parallel. A single
database transaction then copies it to the target and records the load in a ledger table.
"""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opslens.sinks.declared import validate_schema
from opslens.sources.database import Database, validate_table_name
from opslens.storage import cached, empty_dataframe

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3


class RelationalTable:
    """A database table and its load ledger ``<name>_loads``, both created if missing.

    String columns use the database's unbounded text type unless listed in ``column_types``. If
    ``key`` is set, loads upsert on that column, which must have a type that the database can
    compare.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: str,
        *,
        split_by: str,
        column_types: str | None = None,
        key: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.name = validate_table_name(name)
        self.ledger = f"{name}_loads"
        self.schema = StructType.fromDDL(schema)
        self.split_by = split_by
        self.column_types = column_types
        self.key = key
        if not database.has_table(spark, self.name):
            self._create(self.name)
        if not database.has_table(spark, self.ledger):
            self._execute(
                f"CREATE TABLE {self.ledger} (load_id VARCHAR(255) NOT NULL PRIMARY KEY)"
            )

    def load(self, df: DataFrame, load_id: str) -> None:
        """Load ``df`` in one transaction, unless ``load_id`` has already been committed.

        A load that the database rejects or aborts is retried once.
        """
        df = validate_schema(df, self.schema)
        try:
            self._load(df, load_id)
        except (Py4JJavaError, PySparkException):
            log.warning("loading %s failed; trying once more", self.name)
            self._load(df, load_id)

    def _load(self, df: DataFrame, load_id: str) -> None:
        if self.has(load_id):
            return
        with cached(df):
            row_count = df.count()
            for _ in range(STAGING_ATTEMPTS):
                if self._stage_and_commit(df, row_count, load_id):
                    return
                log.warning(
                    "a retried task doubled staged rows of %s; staging again", self.name
                )
        raise RuntimeError(f"could not stage exactly {row_count} rows for {self.name}")

    def has(self, load_id: str) -> bool:
        with self.database.transaction(self.spark) as txn:
            sql = f"SELECT COUNT(*) FROM {self.ledger} WHERE load_id = ?"
            return txn.number(sql, load_id) > 0

    def read(self) -> DataFrame:
        """Read the committed rows in parallel, range-partitioned on ``split_by``."""
        return self.database.read(self.spark, self.name, self.split_by).select(
            *self.schema.names
        )

    def _stage_and_commit(self, df: DataFrame, row_count: int, load_id: str) -> bool:
        staging = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self._create(staging)
        try:
            self._write(df, staging)
            with self.database.transaction(self.spark) as txn:
                if txn.number(f"SELECT COUNT(*) FROM {staging}") != row_count:
                    return False
                columns = ", ".join(
                    txn.column(self.name, name) for name in self.schema.names
                )
                txn.execute(f"INSERT INTO {self.ledger} VALUES (?)", load_id)
                if self.key:
                    target_key, staging_key = (
                        txn.column(table, self.key) for table in (self.name, staging)
                    )
                    delete_condition = (
                        f"{target_key} IN (SELECT {staging_key} FROM {staging})"
                    )
                    txn.execute(f"DELETE FROM {self.name} WHERE {delete_condition}")
                txn.execute(
                    f"INSERT INTO {self.name} ({columns}) SELECT * FROM {staging}"
                )
            return True
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _create(self, table: str) -> None:
        """Create the table by appending an empty DataFrame, so Spark picks the native types."""
        self._write(empty_dataframe(self.spark, self.schema), table)
        if self.key:
            with self.database.transaction(self.spark) as txn:
                index = f"key_{uuid.uuid4().hex[:16]}"
                column = txn.column(table, self.key)
                txn.execute(f"CREATE INDEX {index} ON {table} ({column})")

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.format("jdbc").options(**self.database.options(table))
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.mode("append").save()

    def _execute(self, sql: str) -> None:
        with self.database.transaction(self.spark) as txn:
            txn.execute(sql)

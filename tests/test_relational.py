"""Tests for JDBC loads and extracts against an embedded Derby database in the test JVM."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from opslens.plans.data import generate_unique_name, session_database
from opslens.sinks.relational import RelationalTable
from opslens.sources.database import Database, Transaction
from opslens.sources.schemas import MESSAGES
from tests.support import at, create_df, collect_sorted

ID_NAME_SCHEMA = "id bigint, name string"
ROWS = [
    (None, "no id"),
    (-(2**62), ""),
    (1, None),
    (2, "a"),
    (3, "A"),
    (4, "a "),
    (2**62, "é'😀"),
]


@pytest.fixture(scope="module")
def database(spark):
    return session_database(spark)


@pytest.fixture
def table(spark, database):
    return RelationalTable(
        spark, database, generate_unique_name("pairs"), ID_NAME_SCHEMA, split_by="id"
    )


def test_load_is_idempotent_and_round_trips_all_rows(spark, table):
    table.load(create_df(spark, ID_NAME_SCHEMA, ROWS), "first")
    table.load(create_df(spark, ID_NAME_SCHEMA, ROWS), "first")
    assert collect_sorted(table.read()) == ROWS


def test_constraint_violation_rolls_back_load_into_existing_table(spark, database):
    table_name = generate_unique_name("strict")
    with database.transaction(spark) as transaction:
        transaction.execute(
            f"CREATE TABLE {table_name} (added DATE, name CLOB, id BIGINT NOT NULL)"
        )
    table = RelationalTable(spark, database, table_name, ID_NAME_SCHEMA, split_by="id")
    with pytest.raises(Py4JJavaError, match="NULL"):
        table.load(create_df(spark, ID_NAME_SCHEMA, reversed(ROWS)), "first")
    assert collect_sorted(table.read()) == []
    table.load(create_df(spark, ID_NAME_SCHEMA, ROWS[1:]), "first")
    assert collect_sorted(table.read()) == ROWS[1:]


def test_rows_staged_twice_by_task_retry_are_loaded_once(spark, table, monkeypatch):
    df = create_df(spark, ID_NAME_SCHEMA, ROWS)
    original_write = RelationalTable._write
    pending_retries = ["one retry"]

    def write_with_retry(self, staged_df, name):
        original_write(self, staged_df, name)
        if pending_retries and not staged_df.isEmpty():
            original_write(self, staged_df, name)
            pending_retries.clear()

    monkeypatch.setattr(RelationalTable, "_write", write_with_retry)
    table.load(df, "first")
    assert not pending_retries
    assert collect_sorted(table.read()) == ROWS


def test_failed_insert_is_retried_once(spark, table, monkeypatch):
    original_execute = Transaction.execute
    pending_faults = ["not valid SQL"]

    def fail_once(self, sql, *values):
        original_execute(
            self,
            pending_faults.pop() if pending_faults and "SELECT" in sql else sql,
            *values,
        )

    monkeypatch.setattr(Transaction, "execute", fail_once)
    table.load(create_df(spark, ID_NAME_SCHEMA, ROWS), "first")
    assert not pending_faults
    assert collect_sorted(table.read()) == ROWS


def test_database_validates_table_names_and_hides_password_in_repr():
    # Dummy credentials for this test.
    database = Database("jdbc:example:nowhere", "someone", "not-a-real-password")
    assert "not-a-real-password" not in repr(database)
    assert database.options("app.users")["password"] == "not-a-real-password"
    with pytest.raises(ValueError, match="plain table name"):
        database.options("users; DROP TABLE users")

"""Tests for stream declarations in the catalog, using synthetic records and credentials."""

from __future__ import annotations

import pytest

from opslens.functions.clock import HOUR
from opslens.jobs.calls import call_stream, declare_calls
from opslens.jobs.streams import query_declared_stream, report_stream_progress
from opslens.plans.data import generate_unique_name
from opslens.sources.broker import BrokerSource
from opslens.sources.positions import StartPosition
from opslens.sources.schemas import MESSAGES
from opslens.sources.topics import FolderSource
from opslens.streaming.catalog import load_stream_definition
from opslens.streaming.job import JobSettings
from tests.support import add_parquet_file, at, collect_sorted


@pytest.fixture
def name():
    return f"{generate_unique_name('streams')}.calls"


def test_declaration_is_not_overwritten_and_excludes_secrets(spark, tmp_path, name):
    credentials = {"sasl.password": "not-a-real-password"}
    source = BrokerSource(
        "broker.example:9092", "it's", credentials, StartPosition.at([(0, 42)])
    )
    declare_calls(spark, source, name, str(tmp_path), lateness=HOUR)
    declare_calls(spark, FolderSource("elsewhere"), name, str(tmp_path))
    assert load_stream_definition(spark.newSession(), name, credentials) == call_stream(
        source, HOUR
    )
    assert "password" not in spark.catalog.getTable(name).description
    with pytest.raises(Exception, match="as a stream"):
        spark.table(name).collect()


def test_new_session_reads_new_records_by_table_name(spark, tmp_path, settings, name):
    input_dir = tmp_path / "in"
    declare_calls(
        spark,
        FolderSource(add_parquet_file(input_dir, MESSAGES, [])),
        name,
        str(tmp_path),
    )
    for second, body in (
        (0, "{}"),
        (3600, f'{{"ts": "{at(30)}", "m": "get"}}'),
        (7200, "{}"),
    ):
        add_parquet_file(
            input_dir,
            MESSAGES,
            [(second, at(second), body), (-second - 1, at(second), "junk")],
        )
        progress_df = report_stream_progress(spark.newSession(), [name], settings)
    assert collect_sorted(progress_df) == [
        ("calls", at(0), 1, 1, None),
        ("calls", at(3600), 1, 0, at(20)),
        ("calls", at(7200), 1, 1, at(20)),
    ]
    sql = "SELECT m FROM calls WHERE m > ''"
    query_settings = JobSettings(str(tmp_path / "sql"))
    report = query_declared_stream(spark.newSession(), name, query_settings, sql)
    assert collect_sorted(report.read()) == [("get",)]

"""Tests that file sinks preserve text, commit increments atomically and are idempotent on replay."""

from __future__ import annotations

import shutil
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opslens.operators.per_key import fold_per_key
from opslens.sinks.declared import SinkDeclaration, SinkMismatchError
from opslens.sinks.files import CSV, write_files
from opslens.sinks.partitioning import with_partition, write_partitions
from opslens.sinks.parts import DatePartitioning
from opslens.sinks.tables import AppendTable, KeyedTable
from opslens.sinks.topics import TopicFolders
from opslens.sources.schemas import API_RECORDS, MESSAGES, TOPIC_MESSAGES
from opslens.storage import Location
from tests.awkward_tables import NAMES
from tests.support import at, create_df, collect_sorted

COUNTS_SCHEMA = "key string, n bigint"
SUM_PER_KEY = partial(fold_per_key, keys=["key"], folds={"n": F.sum})


def test_append_table_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    failing_df = spark.range(2, 6, numPartitions=4).filter(
        "assert_true(id < 5, 'lost') IS NULL"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, 1)
    assert collect_sorted(table.read()) == [(0,), (1,)]
    table.append(spark.range(2, 4), 1)
    assert collect_sorted(spark.read.parquet(str(tmp_path)).select("id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_keyed_table_merge_is_idempotent_across_compactions(spark, tmp_path):
    for increment in range(5):
        table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, SUM_PER_KEY, fan_out=2)
        df = create_df(
            spark, COUNTS_SCHEMA, [(None, 1), (None, 1), (f"k{increment}", 5)]
        )
        table.merge(df, increment)
        table.merge(df, increment)
        table.merge(df, 0)
        non_null_key_rows = [(f"k{n}", 5) for n in range(increment + 1)]
        assert collect_sorted(table.read()) == [
            (None, 2 * increment + 2),
            *non_null_key_rows,
        ]
    assert [part.level for part in table.parts()] == [2, 0]


def test_keyed_table_does_not_rewrite_or_list_history(spark, tmp_path, monkeypatch):
    schema = "key timestamp_ntz, n bigint"
    listings = []
    original_names = Location.names

    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            schema,
            SUM_PER_KEY,
            DatePartitioning("key"),
            fan_out=6,
        )

    def create_day_df(day: int):
        return spark.sql(f"SELECT TIMESTAMP_NTZ '{at(86_400 * day)}' AS key, 1L AS n")

    monkeypatch.setattr(
        Location,
        "names",
        lambda location: listings.append(original_names(location)) or listings[-1],
    )
    table = open_table()
    table.merge(create_day_df(0), 0)
    [first_part] = table.parts()
    for increment in range(1, 41):
        table.merge(create_day_df(1), increment)

    table = open_table()
    assert table.parts()[0] == first_part and table.last_increment() == 40
    assert [part.level for part in table.parts()[1:]] == [2, 0, 0, 0, 0]
    assert max(map(len, listings)) == 1
    assert len(table.superseded()) == 36 + 6
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert collect_sorted(table.read()) == [(at(0), 1), (at(86_400), 40)]
    assert collect_sorted(table.read(keys=create_day_df(0).select("key"))) == [
        (at(0), 1)
    ]


def test_backfill_writes_one_file_per_date_partition_regardless_of_task_count(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    schema = "key timestamp_ntz, n bigint"
    table = KeyedTable(
        session, str(tmp_path), schema, SUM_PER_KEY, DatePartitioning("key")
    )
    hour_expr = "timestampadd(HOUR, id, TIMESTAMP_NTZ '2024-02-01')"
    table.merge(session.range(5 * 24).selectExpr(f"{hour_expr} AS key", "1L AS n"), 0)
    assert len(table.read().inputFiles()) == 5 and table.read().count() == 5 * 24


def test_keyed_table_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(SinkMismatchError):
        KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, SUM_PER_KEY).merge(
            spark.range(1), 0
        )


def test_topic_folders_resume_interrupted_publish(spark, tmp_path, monkeypatch):
    topic_names = ["plain", "../up", "a b=é", "t" * 300]
    rows = [(n, name, at(n), f"body {n}") for n, name in enumerate(topic_names)]
    messages = create_df(spark, TOPIC_MESSAGES, rows)
    topics = TopicFolders(spark, str(tmp_path))
    original_rename = Location.rename
    remaining_renames = iter(range(3))

    def rename_until_crash(self, target):
        if next(remaining_renames, None) is None:
            raise OSError("crash")
        original_rename(self, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Location, "rename", rename_until_crash)
        topics.publish(messages, "first")
    assert topics.read().count() == 2
    topics.publish(messages, "first")
    topics.publish(messages, "first")
    assert collect_sorted(topics.read()) == rows
    assert collect_sorted(topics.source("a b=é").read(spark, MESSAGES)) == [
        (2, at(2), "body 2")
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *NAMES,
        '"',
        '""',
        '\\"',
        "\\",
        " ",
        "\x00",
        "﻿mark",
        "a\r\nb\n\rc",
        "x" * 100_000,
    ]
    rows = [(text, text, n / 7, at(n + 0.000001)) for n, text in enumerate(texts)]
    df = create_df(
        spark, "first string, last string, mean double, time timestamp_ntz", rows
    )
    assert collect_sorted(
        write_files(df, str(tmp_path / "csv"), CSV).read()
    ) == collect_sorted(df)


def test_write_files_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_files(spark.range(1), str(tmp_path))


@pytest.mark.parametrize(
    "declaration",
    [
        SinkDeclaration("n bigint, key string"),
        SinkDeclaration("key string, n int"),
        SinkDeclaration("Key string, n bigint"),
        SinkDeclaration("key string"),
        SinkDeclaration(COUNTS_SCHEMA, time_attributes=["n"]),
        SinkDeclaration(COUNTS_SCHEMA, computed={"n": "1"}),
        SinkDeclaration(COUNTS_SCHEMA, renamed={"n": "count"}),
    ],
)
def test_sink_rejects_incompatible_declaration(spark, declaration):
    df = create_df(spark, COUNTS_SCHEMA, [])
    SinkDeclaration(COUNTS_SCHEMA, renamed={"n": "n"}).check(df)
    with pytest.raises(SinkMismatchError):
        declaration.check(df)


@pytest.fixture(scope="module")
def sharded(spark):
    shard_positions = [
        (-1, 5),
        (-1, 9),
        (6, 0),
        (6, 2),
        (6, 2),
        (6, 3),
        (6, 70),
        (6, 71),
    ]
    rows = [
        (n, *shard_position, [None, "a"][n % 2], at(0), None)
        for n, shard_position in enumerate(shard_positions)
    ]
    return create_df(spark, API_RECORDS, rows)


def test_partition_rules(sharded):
    def get_partition_ids(rule):
        return [row[-1] for row in collect_sorted(with_partition(sharded, rule, 4))]

    assert get_partition_ids("fixed") == [3, 3, 2, 2, 2, 2, 2, 2]
    assert get_partition_ids("round-robin") == [0, 1, 0, 1, 1, 3, 0, 1]
    assert get_partition_ids("keyed") == get_partition_ids("keyed")[:2] * 4
    assert get_partition_ids(-col("record_id")) == [0, 3, 2, 1, 0, 3, 2, 1]
    with pytest.raises(ValueError, match="unknown partitioning rule"):
        get_partition_ids("sticky")


def test_write_partitions_creates_one_directory_per_partition(sharded, tmp_path):
    output = write_partitions(sharded, str(tmp_path / "out"), col("record_id"), 4)
    assert Location(output.spark, output.path).names() == [
        f"partition={n}" for n in range(4)
    ]
    assert collect_sorted(output.read().drop("partition")) == collect_sorted(sharded)

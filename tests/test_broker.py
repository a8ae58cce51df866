"""Tests for Kafka connector options and row conversion. No broker is required."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import lit
from opslens.jobs.readers import write_start_settings
from opslens.sinks.topics import BrokerSink, to_kafka_rows
from opslens.sources.broker import (
    BrokerSource,
    parse_kafka_records,
    find_malformed_messages,
    assign_topic_numbers,
)
from opslens.sources.positions import StartPosition, parse_offsets
from opslens.sources.schemas import (
    API_RECORDS,
    OFFSET_COMMITS,
    PROFILE_CHANGES,
    TOPIC_MESSAGES,
)
from tests.support import api_source, at, create_df, collect_sorted

SERVERS = "broker.example:9092"


def test_source_subscribes_to_comma_separated_topics_and_forwards_properties():
    assert BrokerSource(SERVERS, "web, mobile", [("fetch.min.bytes", 5)]).options() == {
        "kafka.bootstrap.servers": SERVERS,
        "kafka.fetch.min.bytes": "5",
        "subscribe": "web,mobile",
        "startingOffsets": "earliest",
    }


@pytest.mark.parametrize(
    ("start", "option"),
    [
        (StartPosition("earliest"), "earliest"),
        (StartPosition("latest"), "latest"),
        (StartPosition.at([(0, 42), (1, 300)]), '{"log": {"0": 42, "1": 300}}'),
    ],
)
def test_start_positions_map_to_starting_offsets(start, option):
    assert (
        BrokerSource(SERVERS, "log", start=start).options()["startingOffsets"] == option
    )


def test_start_position_accepts_string_or_list_and_defaults_to_group_offsets():
    assert parse_offsets("partition:0,offset:42; partition:1,offset:300") == {
        0: 42,
        1: 300,
    }
    assert StartPosition.at([(0, 42)]) == StartPosition.at("partition:0,offset:42")
    assert StartPosition().mode == "group-offsets"


@pytest.mark.parametrize(
    "build",
    [
        lambda: StartPosition("yesterday"),
        lambda: StartPosition("specific-offsets"),
        lambda: StartPosition("latest", {0: 1}),
        lambda: StartPosition.at("0:42"),
        lambda: BrokerSource(SERVERS, " ,").options(),
    ],
)
def test_invalid_source_config_is_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_sink_sets_acks_all_and_retries():
    assert BrokerSink(SERVERS, {"linger.ms": "1"}).options() == {
        "kafka.bootstrap.servers": SERVERS,
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.linger.ms": "1",
    }


@pytest.fixture(scope="module")
def fetched(spark):
    """Return sample rows with the schema of Spark's Kafka source."""
    return spark.sql("""
        SELECT binary(key) AS key, binary(value) AS value, topic, partition, offset,
               timestamp_seconds(0) AS timestamp
        FROM VALUES ('host', '{"is_add": true, "userid": "é", "age": 3}', 'a', 0, 7L),
                    (NULL, NULL, 'a', 1, 7L),
                    (NULL, 'junk', 'b', 0, 7L) AS fetched(key, value, topic, partition, offset)
        """)


def test_kafka_records_get_unique_ids_independent_of_other_topics(fetched):
    records = collect_sorted(
        parse_kafka_records(fetched, assign_topic_numbers(["a", "b"]), API_RECORDS)
    )
    assert len({record[0] for record in records}) == 3
    assert (0, 7, None, datetime(1970, 1, 1, 8), "junk") in [
        record[1:] for record in records
    ]
    assert (
        collect_sorted(
            parse_kafka_records(
                fetched, assign_topic_numbers(["c", "b", "a"]), API_RECORDS
            )
        )
        == records
    )
    with pytest.raises(ValueError, match="share a number"):
        assign_topic_numbers(["a", "b"], {"a": 5, "b": 5})


def test_typed_topics_parse_json_and_reject_malformed_messages(fetched):
    invalid_payloads = [
        '{"is_add": true, "age": "old"}',
        '{"userid": "u"}',
        '{"is_add": true} x',
        "[{}]",
    ]
    messages_df = fetched
    for payload in invalid_payloads:
        messages_df = messages_df.union(
            fetched.limit(1).withColumn("value", lit(payload.encode()))
        )
    changes_df = parse_kafka_records(
        messages_df, assign_topic_numbers(["a", "b"]), PROFILE_CHANGES
    )
    assert [row[2:] for row in collect_sorted(changes_df)] == [
        (True, "é", None, 3, None)
    ]
    rejected_df = find_malformed_messages(messages_df, PROFILE_CHANGES).selectExpr(
        "string(value)"
    )
    assert collect_sorted(rejected_df) == [
        (payload,) for payload in (None, *sorted([*invalid_payloads, "junk"]))
    ]


def test_consumer_group_commits_map_to_starting_offsets(spark, tmp_path):
    commits_df = create_df(
        spark, OFFSET_COMMITS, [(1, "ops", 0, 3, at(0)), (2, "new", 7, 1, at(0))]
    )
    source = api_source(tmp_path, list("abcd"), first_id=2)
    written_df = write_start_settings(
        spark, source, commits_df, "log", str(tmp_path)
    ).read()
    offsets_by_group = dict(
        collect_sorted(written_df.select("consumer_group", "starting_offsets"))
    )
    for group, offsets in (("ops", '{"log": {"0": 3}}'), ("new", '{"log": {"0": 2}}')):
        reader = BrokerSource(
            SERVERS, "log", start=StartPosition.at(offsets_by_group[group])
        )
        assert reader.options()["startingOffsets"] == offsets


def test_messages_are_keyed_by_record_id_and_preserve_topic(spark):
    messages_df = create_df(spark, TOPIC_MESSAGES, [(7, "out", at(0), "text")])
    kafka_row = to_kafka_rows(messages_df).first()
    assert (kafka_row.key, kafka_row.value, kafka_row.topic) == ("7", "text", "out")
    assert kafka_row.headers == [("record_id", b"7")]


def test_invalid_topic_name_is_sanitized(spark):
    messages_df = create_df(spark, TOPIC_MESSAGES, [(7, "a/b é", at(0), "text")])
    assert to_kafka_rows(messages_df).first().topic.startswith("x-a_b__-")


@pytest.fixture
def parquet_connector(spark, fetched, tmp_path, monkeypatch):
    """Return a session and source with the Kafka connector stubbed by a Parquet directory."""
    for module in ("opslens.sources.broker", "opslens.sinks.topics"):
        monkeypatch.setattr(f"{module}.CONNECTOR", "parquet")
        monkeypatch.setattr(
            f"{module}.connection_options", lambda path, _: {"path": path}
        )
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.schemaInference", True)
    fetched.write.parquet(str(tmp_path / "in"))
    return session, BrokerSource(str(tmp_path / "in"), "a,b")

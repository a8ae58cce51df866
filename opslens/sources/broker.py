"""Kafka source. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    from_json,
    isnotnull,
    isnull,
    lit,
    raise_error,
    shiftleft,
    when,
)
from pyspark.sql.types import StructType

from opslens.functions.clock import UTC_OFFSET, to_local
from opslens.functions.json_body import is_object, with_json_columns
from opslens.sources.positions import GROUP_OFFSETS, StartPosition
from opslens.sources.schemas import REQUIRED_JSON_FIELDS, TOPIC_MESSAGES
from opslens.sources.topics import Source, parse_topic_names

CONNECTOR = "kafka"

Properties = Mapping[str, str] | Iterable[tuple[str, str]]
"""Kafka client properties, as a mapping or as (name, value) pairs."""

MAX_RECORDS_PER_BATCH = 1_000_000

# A record ID bit-packs the topic number, partition and offset.
_TOPIC_BITS = 11
_PARTITION_BITS = 12
_OFFSET_BITS = 41
_MESSAGE_COLUMNS = (
    "record_id topic shard shard_pos sender message_key arrived_at line body".split()
)


def connection_options(servers: str, properties: Properties = ()) -> dict[str, str]:
    """Build Spark's Kafka options from the bootstrap servers and client properties."""
    merged = {**dict(properties), "bootstrap.servers": servers}
    return {f"kafka.{name}": str(value) for name, value in merged.items()}


@dataclass(frozen=True)
class BrokerSource(Source):
    """A single source over a comma-separated list of Kafka topics.

    ``start`` applies to a stream's first run; later runs resume from the checkpoint. Spark stores
    offsets in the checkpoint rather than in Kafka, so ``group-offsets`` initially starts from the
    earliest record. To migrate an existing consumer group, start from the specific offsets that
    :func:`opslens.jobs.readers.write_start_settings` generates from its commits.
    """

    servers: str
    topics: str
    properties: Properties = field(default=(), repr=False)
    start: StartPosition = GROUP_OFFSETS
    records_per_increment: int | None = None
    """Maximum records per micro-batch. By default, one batch reads all available records."""
    utc_offset: timedelta = UTC_OFFSET
    topic_numbers: Mapping[str, int] = field(default_factory=dict)
    """Overrides for rare hash collisions between topic names; see :func:`assign_topic_numbers`."""

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        names = parse_topic_names(self.topics)
        if self.start.offsets:
            starting_offsets = json.dumps(
                {name: dict(self.start.offsets) for name in names}
            )
        else:
            starting_offsets = "latest" if self.start.mode == "latest" else "earliest"
        return {
            **connection_options(self.servers, self.properties),
            "subscribe": ",".join(names),
            "startingOffsets": starting_offsets,
        }

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        batch_options = {**self.options(), "startingOffsets": "earliest"}
        messages = spark.read.format(CONNECTOR).options(**batch_options).load()
        return self._records(messages, schema)

    def stream(self, spark: SparkSession, schema: str, group: str) -> DataFrame:
        return self._records(self._messages(spark, group), schema)

    def unreadable(
        self, spark: SparkSession, schema: str, group: str
    ) -> DataFrame | None:
        if not _payload_schema(schema):
            return None
        return self._records(
            find_malformed_messages(self._messages(spark, group), schema),
            TOPIC_MESSAGES,
        )

    @property
    def is_portioned(self) -> bool:
        return bool(self.records_per_increment)

    def portioned(self) -> BrokerSource:
        return replace(
            self,
            records_per_increment=self.records_per_increment or MAX_RECORDS_PER_BATCH,
        )

    def _messages(self, spark: SparkSession, group: str) -> DataFrame:
        reader = spark.readStream.format(CONNECTOR).options(
            groupIdPrefix=group, **self.options()
        )
        if self.records_per_increment:
            reader = reader.option("maxOffsetsPerTrigger", self.records_per_increment)
        return reader.load()

    def _records(self, messages: DataFrame, schema: str) -> DataFrame:
        topic_numbers = assign_topic_numbers(
            parse_topic_names(self.topics), self.topic_numbers
        )
        return parse_kafka_records(messages, topic_numbers, schema, self.utc_offset)


def assign_topic_numbers(
    topics: Sequence[str], overrides: Mapping[str, int] | None = None
) -> dict[str, int]:
    """Assign each topic its number in record IDs by hashing its name, independently of others."""
    overrides = overrides or {}
    numbers = {
        topic: overrides.get(topic, zlib.crc32(topic.encode())) % 2**_TOPIC_BITS
        for topic in topics
    }
    if len(set(numbers.values())) < len(numbers):
        raise ValueError(
            f"topics share a number, so choose one in topic_numbers: {numbers}"
        )
    return numbers


def parse_kafka_records(
    messages: DataFrame,
    topic_numbers: Mapping[str, int],
    schema: str,
    utc_offset: timedelta = UTC_OFFSET,
) -> DataFrame:
    """Convert rows from Spark's Kafka source to the declared schema.

    The message value becomes ``line`` or ``body``. Columns that do not map to a Kafka field are
    parsed from the JSON payload, dropping malformed messages (see :func:`find_malformed_messages`).
    """
    payload = F.col("value").cast("string")
    kafka_columns = {
        "record_id": _record_id(topic_numbers),
        "topic": F.col("topic"),
        "shard": F.col("partition").cast("bigint"),
        "shard_pos": F.col("offset"),
        "sender": F.col("key").cast("string"),
        "message_key": F.col("key"),
        "arrived_at": to_local(F.col("timestamp"), utc_offset),
        "line": payload,
        "body": payload,
    }
    if _payload_schema(schema):
        messages = _with_parsed_payload(messages, schema).filter("_fits")
    names = StructType.fromDDL(schema).fieldNames()
    return messages.select(
        *(
            kafka_columns.get(name, F.col(f"_members.{name}")).alias(name)
            for name in names
        )
    )


def find_malformed_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Return messages that are not JSON objects, have a type mismatch, or lack a required field."""
    return (
        _with_parsed_payload(messages, schema)
        .filter("NOT _fits")
        .select(*messages.columns)
    )


def _payload_schema(schema: str) -> StructType:
    return StructType(
        [col for col in StructType.fromDDL(schema) if col.name not in _MESSAGE_COLUMNS]
    )


def _with_parsed_payload(messages: DataFrame, schema: str) -> DataFrame:
    payload = F.col("value").cast("string")
    names = _payload_schema(schema).names
    json_schema = _payload_schema(schema).add("_misfit", "string")
    fields = from_json(payload, json_schema, {"columnNameOfCorruptRecord": "_misfit"})
    parsed_df = with_json_columns(
        messages, payload, names, _fits=is_object(), _members=fields
    )
    is_valid = F.col("_fits") & isnull("_members._misfit")
    for name in REQUIRED_JSON_FIELDS.intersection(names):
        is_valid &= isnotnull(f"_members.{name}")
    return parsed_df.withColumn("_fits", is_valid)


def _record_id(topic_numbers: Mapping[str, int]) -> Column:
    topic_map = create_map(
        *(lit(item) for entry in topic_numbers.items() for item in entry)
    )
    partition = F.col("partition")
    offset = F.col("offset")
    topic_partition = (
        shiftleft(topic_map[F.col("topic")].cast("bigint"), _PARTITION_BITS) + partition
    )
    in_range = (partition < 2**_PARTITION_BITS) & (offset < 2**_OFFSET_BITS)
    overflow_error = raise_error(
        "a partition or an offset is too large for a record id"
    )
    return when(in_range, shiftleft(topic_partition, _OFFSET_BITS) + offset).otherwise(
        overflow_error
    )

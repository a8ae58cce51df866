"""Sinks that route each message to the topic in its ``topic`` column.

Messages have the columns ``record_id``, ``arrived_at``, ``topic`` and ``body``. Relayed messages
also have ``message_key``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from opslens.functions.text import matches, sanitize_name
from opslens.sinks.tables import publish
from opslens.sources.broker import (
    CONNECTOR,
    BrokerSource,
    Properties,
    connection_options,
)
from opslens.sources.schemas import TOPIC_MESSAGES
from opslens.sources.topics import FolderSource, Source
from opslens.storage import Location

DURABLE_DELIVERY = {"acks": "all", "retries": "3"}


class TopicSink(Protocol):
    """A sink that publishes messages to topics."""

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish messages to their topics. A repeated ``delivery_id`` indicates a replay."""

    def source(self, topic: str) -> Source:
        """Return a source that downstream jobs can use to read ``topic``."""


class TopicFolders:
    """An exactly-once sink that writes each topic to its own Parquet directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path).create()

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        # Stage the whole delivery in an outbox, then move each topic into place.
        # A replay moves only the topics that are still in the outbox.
        outbox = self.folder / "_outbox"
        routed_df = messages.withColumn("folder", sanitize_name(col("topic")))
        publish(routed_df, outbox, delivery_id, folders=["folder"])
        for entry in (outbox / delivery_id).names():
            topic_dir = (self.folder / entry.removeprefix("folder=")).create()
            (outbox / delivery_id / entry).rename(topic_dir / delivery_id)

    def source(self, topic: str) -> FolderSource:
        dir_name = (
            self.spark.sql("VALUES (0)").select(sanitize_name(lit(topic))).first()[0]
        )
        return FolderSource(f"{self.folder.path}/{dir_name}/*")

    def read(self) -> DataFrame:
        """Read the messages from all topics."""
        reader = self.spark.read.schema(TOPIC_MESSAGES).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.folder.path)


@dataclass(frozen=True)
class BrokerSink:
    """A Kafka sink that writes with ``acks=all`` and three retries.

    Delivery is at-least-once: a micro-batch replayed after a failure is sent again. Consumers
    can deduplicate on the ``record_id`` header.
    """

    servers: str
    properties: Properties = field(default=(), repr=False)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return connection_options(
            self.servers, {**DURABLE_DELIVERY, **dict(self.properties)}
        )

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        to_kafka_rows(messages).write.format(CONNECTOR).options(**self.options()).save()

    def source(self, topic: str) -> BrokerSource:
        return BrokerSource(self.servers, topic, self.properties)


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, preserving any ``partition`` column.

    Relayed messages keep their key, and therefore their partition. Others are keyed by record ID.
    Invalid topic names are sanitized so that a single message cannot block the stream.
    """
    topic = col("topic")
    is_valid_topic = matches(topic, r"(?!\.\.?\z)[A-Za-z0-9._-]{1,249}")
    record_id = col("record_id").cast("string")
    header = struct(
        lit("record_id").alias("key"), record_id.cast("binary").alias("value")
    )
    return messages.select(
        (col("message_key") if "message_key" in messages.columns else record_id).alias(
            "key"
        ),
        col("body").alias("value"),
        when(is_valid_topic, topic).otherwise(sanitize_name(topic)).alias("topic"),
        array(header).alias("headers"),
        *(["partition"] if "partition" in messages.columns else []),
    )

"""JSON stream definitions, stored in the catalog so that other jobs can open them by name.

A definition is a view with the stream's columns, whose comment holds the source and parsing
configuration as JSON. The catalog stores neither records nor client properties, which may contain
secrets.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from opslens.functions.clock import MILLISECOND, UTC_OFFSET, register_sql_functions
from opslens.functions.evaluation import compute_once
from opslens.functions.json_body import is_object, json_field, with_json_columns
from opslens.sinks import catalog
from opslens.sources.broker import BrokerSource, Properties
from opslens.sources.positions import StartPosition
from opslens.sources.schemas import MESSAGES
from opslens.sources.topics import FolderSource, Source
from opslens.storage import empty_dataframe
from opslens.streaming.declared import StreamTable

_STREAM_COMMENT_PREFIX = "opslens stream "


@dataclass(frozen=True)
class JsonStream:
    """A topic of JSON objects exposed as a table with event time and processing time.

    Attributes:
        members: Maps each string column to the JSON field it is read from.
        computed: Derived columns, including ``event_time`` and ``proc_time``, as SQL over the string
            columns and ``arrived_at``. May call ``real_time(text)`` and ``utc2local(instant)``.
    """

    source: Source
    members: Mapping[str, str]
    computed: Mapping[str, str]
    lateness: timedelta
    utc_offset: timedelta = UTC_OFFSET

    def __post_init__(self) -> None:
        if not self.members or not self.computed.keys() >= {"event_time", "proc_time"}:
            raise ValueError(
                "a stream needs a member, and a computed event_time and proc_time"
            )

    @property
    def columns(self) -> list[str]:
        return ["record_id", *self.members, *self.computed]

    def decode(self, records_df: DataFrame) -> DataFrame:
        """Parse all records and add a ``problem`` column: ``not_json``, ``bad_time`` or null."""
        register_sql_functions(records_df.sparkSession, self.utc_offset)
        field_exprs = {
            column: json_field(name) for column, name in self.members.items()
        }
        field_names = list(dict.fromkeys(self.members.values()))
        parsed_df = with_json_columns(
            records_df, col("body"), field_names, **field_exprs, _is_object=is_object()
        )
        decoded_df = compute_once(
            parsed_df, **{name: expr(sql) for name, sql in self.computed.items()}
        )
        parse_error = when(~col("_is_object"), "not_json").when(
            isnull("event_time"), "bad_time"
        )
        return decoded_df.withColumn("problem", parse_error).drop("_is_object")

    def rows(self, decoded_df: DataFrame) -> DataFrame:
        """Return the decoded records that are JSON objects, even if their event time is invalid."""
        return decoded_df.filter(~col("problem").eqNullSafe("not_json")).select(
            *self.columns
        )

    def as_table(self, name: str) -> StreamTable:
        return StreamTable(
            name, self.columns, self.lateness, utc_offset=self.utc_offset
        )


def register_stream(
    spark: SparkSession, name: str, stream: JsonStream, database_path: str
) -> None:
    """Register ``stream`` as ``database.name``, unless that name already exists.

    The database is created at ``database_path`` if it does not exist.
    """
    catalog.create_database(spark, catalog.database_of(name), database_path)
    definition = {
        "source": _serialize_source(stream.source),
        "members": dict(stream.members),
        "computed": dict(stream.computed),
        "lateness_ms": stream.lateness // MILLISECOND,
        "utc_offset_ms": stream.utc_offset // MILLISECOND,
    }
    comment = _STREAM_COMMENT_PREFIX + json.dumps(definition)
    schema = stream.rows(stream.decode(empty_dataframe(spark, MESSAGES))).schema
    catalog.create_placeholder_view(
        spark, name, schema, comment, f"open {name} as a stream"
    )


def load_stream_definition(
    spark: SparkSession, name: str, properties: Properties = ()
) -> JsonStream:
    """Load the definition stored as ``database.name``, using ``properties`` for a broker client."""
    comment = (
        spark.catalog.getTable(catalog.quote_identifier(*name.split("."))).description
        or ""
    )
    if not comment.startswith(_STREAM_COMMENT_PREFIX):
        raise ValueError(f"{name} is not a declared stream")
    definition = json.loads(comment.removeprefix(_STREAM_COMMENT_PREFIX))
    return JsonStream(
        _deserialize_source(definition["source"], properties),
        definition["members"],
        definition["computed"],
        definition["lateness_ms"] * MILLISECOND,
        definition["utc_offset_ms"] * MILLISECOND,
    )


def _serialize_source(source: Source) -> dict:
    if isinstance(source, FolderSource):
        return {"path": source.path, "topics": source.topics, "start_mode": "earliest"}
    if isinstance(source, BrokerSource):
        return {
            "servers": source.servers,
            "topics": source.topics,
            "start_mode": source.start.mode,
            "offsets": sorted(source.start.offsets.items()),
            "topic_numbers": dict(source.topic_numbers),
            "utc_offset_ms": source.utc_offset // MILLISECOND,
        }
    raise ValueError(f"a {type(source).__name__} cannot be kept in the catalog")


def _deserialize_source(config: dict, properties: Properties) -> Source:
    if "path" in config:
        return FolderSource(config["path"], config["topics"])
    return BrokerSource(
        config["servers"],
        config["topics"],
        properties,
        StartPosition(config["start_mode"], dict(config["offsets"])),
        utc_offset=config["utc_offset_ms"] * MILLISECOND,
        topic_numbers=config["topic_numbers"],
    )

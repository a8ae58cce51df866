"""Source protocols and a Parquet-backed topic source."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opslens.storage import Location

MAX_FILES_PER_BATCH = 16
UNLIMITED_FILE_AGE = "36500d"
"""By default, Spark ignores new files more than a week older than the latest file it has seen."""


class Table(Protocol):
    """A dataset that a job can read repeatedly with a declared schema."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the current contents as a batch DataFrame."""


class Source(Table, Protocol):
    """A batch and streaming source for one or more topics."""

    def stream(self, spark: SparkSession, schema: str, group: str) -> DataFrame:
        """Return a streaming DataFrame of records for a consumer group."""

    def unreadable(
        self, spark: SparkSession, schema: str, group: str
    ) -> DataFrame | None:
        """Return a stream of records that violate the schema, or None if there cannot be any."""
        return None

    @property
    def is_portioned(self) -> bool:
        """Whether a backlog is split into micro-batches, which does not preserve record order."""
        return False

    def portioned(self) -> Source:
        """Return this source with a bounded micro-batch size."""
        return self


def parse_topic_names(topics: str) -> list[str]:
    """Parse a comma-separated list of topic names."""
    names = [name.strip() for name in topics.split(",") if name.strip()]
    if not names:
        raise ValueError(f"no topic is named in {topics!r}")
    return names


@dataclass(frozen=True)
class FolderSource(Source):
    """A Parquet source: a single file, or a directory or glob pattern that receives new files."""

    path: str
    topics: str | None = None
    """Comma-separated values to filter the ``topic`` column on. Reads all records by default."""
    files_per_increment: int | None = None
    """Maximum files per micro-batch. By default, one batch reads all available files."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._subscribed(spark.read.schema(schema).parquet(self.path))

    def stream(self, spark: SparkSession, schema: str, group: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.files_per_increment:
            reader = reader.option("maxFilesPerTrigger", self.files_per_increment)
        location = Location(spark, self.path)
        if not location.is_file():
            return self._subscribed(reader.parquet(self.path))
        # Spark cannot stream from a single file path, so use a glob that matches only that file.
        parent, _, name = location.uri().rpartition("/")
        return self._subscribed(reader.parquet(f"{parent}/{{{name}}}"))

    @property
    def is_portioned(self) -> bool:
        return bool(self.files_per_increment)

    def portioned(self) -> FolderSource:
        return replace(
            self, files_per_increment=self.files_per_increment or MAX_FILES_PER_BATCH
        )

    def _subscribed(self, records: DataFrame) -> DataFrame:
        if self.topics is None:
            return records
        return records.filter(col("topic").isin(parse_topic_names(self.topics)))

"""Streaming job lifecycle: sinks, checkpointing and termination."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from opslens.functions.clock import MINUTE, UTC_OFFSET, duration_text
from opslens.session import partitions_fitted_to_cores
from opslens.sinks import catalog
from opslens.sinks.declared import Schema, validate_schema
from opslens.sinks.files import PARQUET, FileFormat, FileTable
from opslens.sinks.relational import RelationalTable
from opslens.sinks.tables import AppendTable, KeyedTableSpec, KeyedTable
from opslens.sinks.topics import TopicSink
from opslens.sources.topics import Source
from opslens.storage import Location, cached

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]


def run_handlers_concurrently(
    handlers: Sequence[BatchHandler], batch_df: DataFrame, batch_id: int
) -> None:
    """Run independent handlers on a cached batch in parallel so small writes don't idle the cluster."""
    inherit_job_group = inheritable_thread_target(batch_df.sparkSession)
    with ThreadPoolExecutor(len(handlers)) as pool:
        for future in [
            pool.submit(inherit_job_group(handler), batch_df, batch_id)
            for handler in handlers
        ]:
            future.result()


@dataclass(frozen=True)
class JobSettings:
    """Common streaming job settings. A job rerun with the same settings resumes from its checkpoint."""

    output: str
    """Directory for the job's tables and checkpoints; must be shared across the cluster."""
    group: str = "default"
    """Consumer group name under which the job's source offsets are checkpointed."""
    follow: bool = False
    """Whether to keep running instead of stopping once the available records are processed."""
    interval: timedelta | None = None
    """How often a micro-batch is triggered and checkpointed in follow mode."""
    lateness: timedelta | None = None
    """Allowed lateness for event-time windows; falls back to the topic's default."""
    utc_offset: timedelta = UTC_OFFSET
    """How far the records' local time is ahead of UTC."""
    accept_disorder: bool = False
    """Whether running aggregates warn and continue when a micro-batch is out of order."""

    def lateness_or(self, default: timedelta) -> timedelta:
        return default if self.lateness is None else self.lateness

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.group, re.ASCII):
            raise ValueError(f"{self.group!r} is not a valid name for a reader group")


class StreamingJob:
    """Context manager for a job's streaming queries, which start in the block and stop together.

    Exiting the block waits until the available records are processed or, in follow mode, until
    a query is stopped. If one query fails, the others are stopped and its error is raised.
    Checkpoints are always preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        default_interval: timedelta = MINUTE,
    ):
        self.spark = spark
        self.settings = settings
        self.interval = settings.interval or default_interval
        self._queries: list[StreamingQuery] = []
        self._last_reported: dict[str, int] = {}
        # A new group would restart batch IDs at 0, and the sinks would treat its batches as replays.
        other_groups = set(Location(spark, self.path("_progress")).names()) - {
            settings.group
        }
        if other_groups:
            raise ValueError(
                f"{settings.output} belongs to the reader group {other_groups.pop()!r}"
            )

    def __enter__(self) -> StreamingJob:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            for query in self._queries:
                query.stop()

    def path(self, name: str) -> str:
        return f"{self.settings.output.rstrip('/')}/{name}"

    def read(self, source: Source, schema: str) -> DataFrame:
        """Read a source as a stream. Records that do not match the schema go to ``unreadable``."""
        malformed_df = source.unreadable(self.spark, schema, self.settings.group)
        if malformed_df is not None:
            self.to_files(malformed_df, "unreadable")
        return source.stream(self.spark, schema, self.settings.group)

    def read_undivided(self, source: Source, schema: str) -> DataFrame:
        """Like :meth:`read`, for watermarked windows and running aggregates.

        Rejects sources that split a backlog into batches. One batch may contain later records than
        the next, which would close windows too early or count records out of order.
        """
        if source.is_portioned:
            raise ValueError(
                "this job's results depend on order, so it takes a backlog undivided"
            )
        return self.read(source, schema)

    def append_table(self, name: str, schema: Schema) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def keyed_table(self, spec: KeyedTableSpec) -> KeyedTable:
        return spec.open(self.spark, self.settings.output)

    def to_files(
        self,
        stream: DataFrame,
        name: str,
        file_format: FileFormat = PARQUET,
        folders: Sequence[str] = (),
    ) -> FileTable:
        """Append a stream to the directory ``name`` through Spark's exactly-once file sink."""
        writer = (
            self._writer(stream, name)
            .format(file_format.name)
            .options(**file_format.options)
        )
        self._start(writer.partitionBy(*folders).option("path", self.path(name)))
        return FileTable(self.spark, self.path(name), stream.schema, file_format)

    def to_keyed_table(self, stream: DataFrame, spec: KeyedTableSpec) -> KeyedTable:
        """Merge a stream's columns into a keyed table. Late rows are never dropped."""
        table = self.keyed_table(spec)
        self.each_increment(stream.select(*table.schema.names), spec.name, table.merge)
        return table

    def to_database(self, stream: DataFrame, name: str, table: RelationalTable) -> None:
        """Append a stream to a relational table, using one transaction per micro-batch."""

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.load(batch_df, self.delivery_id(name, batch_id))

        self.each_cached_increment(stream, name, load_batch)

    def to_topics(self, stream: DataFrame, name: str, sink: TopicSink) -> None:
        """Publish each message in a stream to the topic it specifies."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink.publish(batch_df, self.delivery_id(name, batch_id))

        self.each_increment(stream, name, publish_batch)

    def to_catalog(self, stream: DataFrame, name: str, table: str) -> None:
        """Append a stream to the catalog table ``database.table``, creating both if missing."""
        output_dir = Location(self.spark, self.settings.output)
        catalog.create_database(
            self.spark, catalog.database_of(table), (output_dir / "database").uri()
        )
        catalog.create_table(
            self.spark, table, stream.schema, (output_dir / name).create().uri()
        )
        validate_schema(stream, self.spark.table(table).schema)
        self._start(self._writer(stream, name).format("parquet"), table)

    def each_increment(
        self, stream: DataFrame, name: str, handler: BatchHandler
    ) -> None:
        """Call ``handler`` on each micro-batch of a stateless stream.

        The last batch before a failure is replayed, so the handler must write to sinks that
        deduplicate by batch ID.
        """
        self._start(self._writer(stream, name).foreachBatch(handler))

    def each_cached_increment(
        self,
        stream: DataFrame,
        name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Like :meth:`each_increment`, but cache each batch for handlers that read it repeatedly.

        Empty batches are skipped. Every batch is fully materialized even if the sinks have already
        committed it, as stateful streams require.
        """

        def handle_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if batch_df.count():
                    handler(batch_df, batch_id)

        writer = self._writer(stream, name).outputMode(output_mode)
        self._start(writer.foreachBatch(handle_cached_batch))

    def report_late(self, name: str, batch_id: int, row_count: int) -> None:
        """Warn that a batch had late rows for closed windows, and record it in ``late_records``.

        Rows are counted after partial aggregation, so each represents one or more input records.
        """
        if not row_count:
            return
        message = "%s left out %d rows of increment %d whose window had already closed"
        log.warning(message, self._progress(name), row_count, batch_id)
        report_file = Location(
            self.spark, self.path(f"late_records/{name}-{batch_id:012d}.json")
        )
        if not report_file.exists():
            report = {"stream": name, "increment": batch_id, "row_count": row_count}
            report_file.publish_text(json.dumps(report))

    def delivery_id(self, name: str, batch_id: int) -> str:
        """Return an idempotency key for a batch of stream ``name``, for sinks shared across jobs.

        The query ID is stored in the checkpoint, so a replayed batch gets the same key.
        """
        [query] = (
            q for q in self.spark.streams.active if q.name == self._progress(name)
        )
        return f"{query.id}-{batch_id:012d}"

    def _progress(self, name: str) -> str:
        return self.path(f"_progress/{self.settings.group}/{name}")

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        checkpoint_path = self._progress(name)
        writer = stream.writeStream.queryName(checkpoint_path).option(
            "checkpointLocation", checkpoint_path
        )
        if self.settings.follow:
            return writer.trigger(processingTime=duration_text(self.interval))
        return writer.trigger(availableNow=True)

    def _start(self, writer: DataStreamWriter, table: str | None = None) -> None:
        with partitions_fitted_to_cores(self.spark):
            self._queries.append(writer.toTable(table) if table else writer.start())

    def _wait(self) -> None:
        should_stop = any if self.settings.follow else all
        try:
            while self._queries and not should_stop(
                [query.awaitTermination(1) for query in self._queries]
            ):
                self._report_new_progress()
        finally:
            self._report_new_progress()

    def _report_new_progress(self) -> None:
        for query in self._queries:
            last_reported_id = self._last_reported.get(query.name, -1)
            last_progress = query.lastProgress
            # An idle query also reports progress, using the ID of the batch it is waiting for.
            if (
                last_progress is None
                or last_progress.batchId - ("addBatch" not in last_progress.durationMs)
                <= last_reported_id
            ):
                continue
            for progress in (
                [last_progress]
                if last_progress.batchId == last_reported_id + 1
                else query.recentProgress
            ):
                if (
                    progress.batchId > last_reported_id
                    and "addBatch" in progress.durationMs
                ):
                    dropped_count = sum(
                        operator.numRowsDroppedByWatermark
                        for operator in progress.stateOperators
                    )
                    self.report_late(
                        query.name.rpartition("/")[2], progress.batchId, dropped_count
                    )
                    self._last_reported[query.name] = progress.batchId

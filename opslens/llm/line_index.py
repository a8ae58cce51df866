"""An LSM-style index of line hashes, stored as levels of sorted runs on shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from opslens.storage import Location

_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)")


class Run(NamedTuple):
    """A sorted run of the line hashes first seen in batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return (
            f"level{self.level}-batches{self.first}to{self.last}-buckets{self.buckets}"
        )


class LineIndex:
    """A persistent map from each ``line_hash`` to ``keeper``, the document it was first seen in.

    Each batch adds a run at level 0. When a level has ``fan_out`` runs, they are compacted into one
    run at the next level, so the run count and write amplification grow logarithmically with the
    number of batches. Runs are bucketed and sorted by hash, so a sort-merge join against them
    shuffles only the incoming batch.

    The index can be reopened from its folder and supports one writer at a time. Runs are written to
    a staging path and renamed once complete. Runs superseded by compaction are no longer read, and
    the caller is responsible for deleting them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int, fan_out: int = 4
    ):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self._spark = spark
        self._folder = Location(spark, folder)
        self._buckets, self._fan_out = buckets, fan_out

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        matches = filter(None, map(_RUN_NAME_PATTERN.fullmatch, self._folder.names()))
        stored_runs = [Run(*map(int, match.groups())) for match in matches]
        active_runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch: DataFrame) -> DataFrame:
        """Insert and return the rows not yet indexed. ``batch`` must be unique by ``line_hash``."""
        runs = self._compacted()
        new_rows = batch.select("line_hash", "keeper")
        for run in runs:
            new_rows = new_rows.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        batch_id = runs[-1].last + 1 if runs else 0
        return self._write(Run(0, batch_id, batch_id, self._buckets), new_rows)

    def _compacted(self) -> list[Run]:
        runs = self.runs()
        while (
            len(runs) >= self._fan_out and runs[-self._fan_out].level == runs[-1].level
        ):
            to_merge = runs[-self._fan_out :]
            merged = Run(
                to_merge[0].level + 1,
                to_merge[0].first,
                to_merge[-1].last,
                self._buckets,
            )
            self._write(merged, reduce(DataFrame.union, map(self._read, to_merge)))
            runs = [*runs[: -self._fan_out], merged]
        return runs

    def _write(self, run: Run, df: DataFrame) -> DataFrame:
        staging_path = self._folder / f"_staging-{uuid.uuid4().hex}"
        final_path = self._folder / run.name
        writer = df.repartition(run.buckets, "line_hash").write.format("parquet")
        with self._borrowed_table_name() as table:
            writer = writer.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table, path=staging_path.uri())
        staging_path.rename(final_path)
        return self._spark.read.schema(df.schema).parquet(final_path.uri())

    def _read(self, run: Run) -> DataFrame:
        location = (
            (self._folder / run.name).uri().replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._borrowed_table_name() as table:
            self._spark.sql(
                f"""CREATE TABLE {table} (line_hash BINARY, keeper BIGINT) USING parquet
                    CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS
                    LOCATION '{location}'"""
            )
            return self._spark.table(table)

    @contextmanager
    def _borrowed_table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping an external table does not
        delete its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

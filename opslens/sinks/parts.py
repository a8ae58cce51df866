"""A Parquet table whose current data directories are tracked in a small manifest.

Data is only written to new directories. A change is committed by renaming the next manifest
version into place, so readers see every row exactly once even if a writer is interrupted. The
latest manifest is found by probing version numbers, without listing the table's history.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from opslens.functions.clock import DAY, floor_time
from opslens.sinks.declared import Schema, as_struct, validate_schema
from opslens.storage import Location, empty_dataframe


@dataclass(frozen=True)
class DatePartitioning:
    """Partitioning by a non-null time column into periods of whole days, named by start date."""

    column: str
    length: timedelta = DAY

    def name(self) -> Column:
        return floor_time(col(self.column), self.length).cast("date").cast("string")


class Part(NamedTuple):
    """A data directory within one partition. ``level`` is the number of times it was rewritten."""

    partition: str
    folder: str
    level: int


class _Manifest(NamedTuple):
    version: int
    increment: int | None
    parts: list[Part]


class PartTable:
    """A table that supports idempotent writes of numbered increments and rewrites of its parts.

    If two writers commit concurrently, the later one fails and can be retried. This class never
    deletes data: :meth:`superseded` lists the directories that the table's owner may delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        periods: DatePartitioning | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = as_struct(schema)
        self.periods = periods
        self._known = _Manifest(0, None, [])

    def append(self, df: DataFrame, increment: int) -> None:
        """Append ``df``, unless the increment has already been applied."""
        if not self.has(increment):
            new_parts = self._write(df, level=0)
            self._commit(increment, [*self.parts(), *new_parts])

    def replace(self, df: DataFrame, increment: int) -> None:
        """Overwrite the table with ``df``, unless the increment has already been applied."""
        if not self.has(increment):
            self._commit(increment, self._write(df, level=0))

    def rewrite(
        self, parts: Sequence[Part], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``parts`` by applying ``transform`` to their rows. Other parts are unchanged."""
        level = max(part.level for part in parts) + 1
        new_parts = self._write(transform(self.read_parts(parts)), level)
        old_parts = set(parts)
        current = self._manifest()
        if not old_parts <= set(current.parts):
            raise OSError(f"another writer has rewritten parts of {self.folder.path}")
        unchanged_parts = [part for part in current.parts if part not in old_parts]
        self._commit(current.increment, unchanged_parts + new_parts)

    def has(self, increment: int) -> bool:
        """Return whether the increment has been applied. Assumes increments are ascending."""
        last = self.last_increment()
        return last is not None and last >= increment

    def last_increment(self) -> int | None:
        return self._manifest().increment

    def parts(self) -> list[Part]:
        return self._manifest().parts

    def partitions(self) -> dict[str, list[Part]]:
        """Return the parts grouped by partition, oldest first."""
        grouped = defaultdict(list)
        for part in self.parts():
            grouped[part.partition].append(part)
        return dict(grouped)

    def read(self) -> DataFrame:
        return self.read_parts(self.parts())

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.folder.path}/{part.folder}" for part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def superseded(self) -> list[str]:
        """List directories referenced only by older manifests.

        Long-running readers may still need them.
        """
        current = self._manifest()
        history = (self._load(version).parts for version in range(1, current.version))
        stale_parts = {part for parts in history for part in parts} - set(current.parts)
        folders = (self.folder / part.folder for part in sorted(stale_parts))
        return [folder.path for folder in folders if folder.exists()]

    def _write(self, df: DataFrame, level: int) -> list[Part]:
        df = validate_schema(df, self.schema)
        name = f"{self._known.version // 1000:06d}/{uuid.uuid4().hex}"
        target = self.folder / name
        if self.periods is None:
            df.write.parquet(target.path)
            return [Part("", name, level)]
        output_df = self._arranged(df.withColumn("period", self.periods.name()))
        output_df.write.parquet(target.path, partitionBy="period")
        return [
            Part(entry.partition("=")[2], f"{name}/{entry}", level)
            for entry in target.names()
        ]

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Distribute rows for writing. A no-op here, as log order gives each task few periods."""
        return df

    def _commit(self, increment: int | None, parts: list[Part]) -> None:
        manifest = _Manifest(self._known.version + 1, increment, parts)
        self._manifest_file(manifest.version).publish_text(
            json.dumps(manifest._asdict())
        )
        self._known = manifest

    def _manifest(self) -> _Manifest:
        """Find the latest manifest by exponential search, which relies on contiguous versions."""
        version, step = self._known.version, 1
        while self._manifest_file(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._manifest_file(version + step).exists()
        if version != self._known.version:
            self._known = self._load(version)
        return self._known

    def _load(self, version: int) -> _Manifest:
        data = json.loads(self._manifest_file(version).read_text())
        return _Manifest(
            version, data["increment"], [Part(*part) for part in data["parts"]]
        )

    def _manifest_file(self, version: int) -> Location:
        return self.folder / f"_manifests/{version // 1000:06d}/{version:09d}.json"

"""Parquet tables that commit each micro-batch atomically and exactly once.

After a failure, Spark replays a stream's last micro-batch with the same batch ID (``increment``).
Each batch is therefore committed by a single rename that also records its ID: either of its
directory or of a manifest that lists it. Readers never see a partial batch, and replays are
detected. Like Spark's own checkpointing, this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from opslens.operators.joins import null_safe_semi_join
from opslens.operators.per_key import Aggregations, fold_per_key, last_per_key
from opslens.sinks.declared import Schema, as_struct, validate_schema
from opslens.sinks.files import repartition_for_write
from opslens.sinks.parts import Part, PartTable, DatePartitioning
from opslens.storage import Location

MergeFunction = Callable[[DataFrame], DataFrame]

BATCHES_PER_DIRECTORY = 1440
"""One day of one-minute micro-batches."""


def publish(
    df: DataFrame, parent: Location, name: str, folders: Sequence[str] = ()
) -> None:
    """Atomically write ``df`` to ``parent / name``, unless that directory already exists."""
    if (parent / name).exists():
        return
    staging = parent / f"_staging-{uuid.uuid4().hex}"
    df.write.partitionBy(*folders).parquet(staging.path)
    staging.rename(parent / name)


class AppendTable:
    """An append-only table that any Parquet reader can read.

    Batches are stored in ``shelf=<n>/increment=<batch_id>`` to limit the entries per directory.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.folder = Location(spark, path).create()
        self.schema = as_struct(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        publish(
            validate_schema(df, self.schema),
            self._shelf(batch_id),
            f"increment={batch_id}",
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        directory = self.folder
        if batch_id is not None:
            directory = self._shelf(batch_id) / f"increment={batch_id}"
        return (
            self.spark.read.schema(self.schema)
            .parquet(directory.path)
            .select(*self.schema.names)
        )

    def _shelf(self, batch_id: int) -> Location:
        return self.folder / f"shelf={batch_id // BATCHES_PER_DIRECTORY}"


class KeyedTable(PartTable):
    """A table that merges micro-batches into one row per key.

    ``combine`` reduces any union of stored and new rows to one row per key, like the functions in
    :mod:`opslens.operators.per_key`. ``periods`` must partition on a key column.

    Each batch is written as new level-0 parts. Once a partition has ``fan_out`` parts at the same
    level, only those are compacted into one part at the next level. Partitions without new rows
    are therefore never rewritten, and write amplification is logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        combine: MergeFunction,
        periods: DatePartitioning | None = None,
        fan_out: int = 8,
    ):
        super().__init__(spark, path, schema, periods)
        self.combine = combine
        self.fan_out = fan_out

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, combining rows for existing keys and inserting new keys."""
        self.append(self.combine(validate_schema(df, self.schema)), batch_id)
        while parts_to_compact := self._crowded_parts():
            self.rewrite(parts_to_compact, self.combine)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to rows that match ``keys`` before any shuffle."""

        def read_filtered(parts: Sequence[Part]) -> DataFrame:
            df = self.read_parts(parts)
            return df if keys is None else null_safe_semi_join(df, keys)

        partitions = self.partitions().values()
        merged_parts = [parts[0] for parts in partitions if len(parts) == 1]
        unmerged_parts = [
            part for parts in partitions if len(parts) > 1 for part in parts
        ]
        dfs = [self.combine(read_filtered(unmerged_parts))] if unmerged_parts else []
        if merged_parts or not unmerged_parts:
            dfs.append(read_filtered(merged_parts))
        return reduce(DataFrame.unionByName, dfs)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition by period, or the shuffle by key would leave small files in every period."""
        return repartition_for_write(df, "period")

    def _crowded_parts(self) -> list[Part]:
        candidates = (parts[-self.fan_out :] for parts in self.partitions().values())
        eligible = (
            parts
            for parts in candidates
            if len(parts) == self.fan_out and parts[0].level == parts[-1].level
        )
        return [part for parts in eligible for part in parts]


@dataclass(frozen=True)
class KeyedTableSpec:
    """The definition of a job's keyed table, shared by the job and the table's readers."""

    name: str
    schema: Schema
    combine: MergeFunction
    periods: DatePartitioning | None = None

    @classmethod
    def folding(
        cls,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        folds: Aggregations,
        periods: DatePartitioning | None = None,
    ) -> KeyedTableSpec:
        """Define a table that aggregates the rows for each key using ``folds``."""
        return cls(name, schema, partial(fold_per_key, keys=keys, folds=folds), periods)

    @classmethod
    def keeping_last(
        cls, name: str, schema: Schema, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedTableSpec:
        """Define a table that keeps only the latest row for each key."""
        return cls(name, schema, partial(last_per_key, keys=keys, order=order))

    def open(self, spark: SparkSession, output_dir: str) -> KeyedTable:
        """Open the table under a job's output directory."""
        path = f"{output_dir.rstrip('/')}/{self.name}"
        return KeyedTable(spark, path, self.schema, self.combine, self.periods)

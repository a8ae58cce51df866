"""Shared DataFrame transformations. None of them sends all rows of a hot key to one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslens.llm.arrays import to_record_batches, iter_rows
from opslens.session import shuffle_partitions
from opslens.storage import materialize

Aggregator = Callable[[str], Column]

MIN_TASK_DOCUMENTS = 1000


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, using bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(transform(iter_rows(batches)), arrow_schema)

    return df.mapInArrow(transform_rows, schema)


def repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition a stored document table by id if scanning it would leave most cores idle.

    A Parquet row group or gzip file is read by a single task, and an operator that does not shuffle
    text does all its work in that task. A table with enough files is returned without being
    counted or shuffled.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) > parallelism:
        return docs
    partition_counts = docs.groupBy(spark_partition_id()).count()
    n_partitions, n_rows = partition_counts.agg(count("*"), F.sum("count")).first()
    target_partitions = min(parallelism, (n_rows or 0) // MIN_TASK_DOCUMENTS)
    if not 0 < 2 * n_partitions <= target_partitions:
        return docs
    return docs.repartition(target_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, which a plain broadcast only references."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def salt(df: DataFrame, spread_by: str) -> Column:
    """Return a salt column that distributes each key's rows across the shuffle partitions."""
    return pmod(F.hash(spread_by), lit(shuffle_partitions(df.sparkSession)))


def with_group_aggregates(
    df: DataFrame, key: str, folds: Mapping[str, Aggregator], *, spread_by: str
) -> DataFrame:
    """Replace each column in ``folds`` with its sum, minimum or maximum per ``key``.

    Equivalent to a window aggregate over ``key`` (which must be non-null), but only one partial
    aggregate per salt is shuffled to a key's task. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", salt(df, spread_by))
    partial = salted.groupBy(key, "_salt").agg(
        *(f(name).alias(name) for name, f in folds.items())
    )
    key_window = Window.partitionBy(key)
    totals = partial.withColumns(
        {name: f(name).over(key_window) for name, f in folds.items()}
    )
    return salted.drop(*folds).join(totals, [key, "_salt"]).select(*df.columns)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Left join two large tables, salting the join key to handle skew in ``facts``.

    Each lookup row is replicated only to the salts its fact rows use. ``facts`` is read twice.
    """
    salted = facts.withColumn("_salt", salt(facts, spread_by))
    replicas = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicas, [key, "_salt"], "left").drop("_salt")


def with_cumulative_sums(
    df: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` (which must be non-null) with their cumulative sums over the whole table.

    Rows are range-partitioned, then sorted and summed within each partition. Only the partition
    totals are collected, to offset each partition by the sum of those before it. ``df`` is read
    twice.
    """

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(columns, 0)
        for batch in filter(len, batches):
            for name in columns:
                sums = np.cumsum(batch[name].to_numpy()) + running_totals[name]
                running_totals[name] = sums[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(sums)
                )
            yield batch

    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = partitioned.withColumn("_range", spark_partition_id())
    local = materialize(
        partitioned.mapInArrow(sum_within_partition, partitioned.schema), "sums"
    )
    sort_key = struct(*order)
    totals = local.groupBy("_range").agg(
        *(max_by(col, sort_key).alias(col) for col in columns)
    )
    offset_schema = totals.select(*columns).schema
    offsets = []
    prefix_sums = [
        0.0 if field.dataType.typeName() == "double" else 0 for field in offset_schema
    ]
    for partition_id, *sums in sorted(totals.collect()):
        offsets.append(
            {"_range": partition_id, "_before": dict(zip(columns, prefix_sums))}
        )
        prefix_sums = [acc + total for acc, total in zip(prefix_sums, sums)]
    schema = StructType().add("_range", "integer").add("_before", offset_schema)
    offset_table = pa.Table.from_pylist(offsets, to_arrow_schema(schema))
    joined = local.join(
        broadcast(df.sparkSession.createDataFrame(offset_table)), "_range"
    )
    sums = {name: F.col(name) + F.col("_before")[name] for name in columns}
    return joined.withColumns(sums).select(*df.columns)


def deterministic_random(*columns: str | Column) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53

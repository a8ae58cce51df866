"""Per-record running aggregates over a stream, with state carried across micro-batches.

Spark's built-in keyed state sends all rows for a key to one task. Here state is stored in a table,
and each batch goes through :func:`opslens.operators.running.running`, which spreads hot keys across
tasks. Batches must arrive in record order, as they do from a queue; otherwise the job fails with
:class:`OutOfOrderError`. Rows within a batch may be in any order.

Results are always written before the state. If a job stops between the two writes, the replay reads
the old state, skips the results already written, and then stores the new state.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, zeroifnull

from opslens.functions.clock import floor_time
from opslens.operators.per_key import ARRIVAL_ORDER, Aggregations
from opslens.operators.running import SliceStats, running
from opslens.operators.spans import as_spans, merge_per_bucket, with_run_numbers
from opslens.sinks.tables import KeyedTableSpec, KeyedTable
from opslens.storage import cached
from opslens.streaming.job import BatchHandler, StreamingJob

log = logging.getLogger(__name__)


class OutOfOrderError(RuntimeError):
    """Raised when a batch has records that precede those whose results are already written."""


def stream_running_aggregates(
    job: StreamingJob,
    stream: DataFrame,
    name: str,
    handler: BatchHandler,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Aggregations,
    strictly_before: bool = False,
    tie_break: Sequence[str] = (),
) -> KeyedTable:
    """Call ``handler`` on each batch with its ``folds`` columns replaced by running aggregates.

    ``tie_break`` orders tied rows within a batch. Returns the state table, which holds each key's
    current aggregates and ``last_position``. Summed columns must be ``bigint``.
    """
    position = struct(*order)
    state_cols = [*keys, *folds, position.alias("last_position")]
    schema = stream.select(*state_cols).schema
    state_aggs = {**folds, "last_position": partial(_max_position, order)}
    state = job.keyed_table(
        KeyedTableSpec.folding(f"{name}_state", schema, keys, state_aggs)
    )

    def emit_and_update_state(
        initial_df: DataFrame | None, batch_df: DataFrame, increment: int
    ) -> None:
        running_df = running(
            batch_df,
            keys,
            [*order, *tie_break],
            folds,
            start=initial_df,
            strictly_before=strictly_before,
        )
        handler(running_df, increment)
        state.merge(batch_df.select(*state_cols), increment)

    def process_batch(batch_df: DataFrame, increment: int) -> None:
        if state.last_increment() is None:
            emit_and_update_state(None, batch_df, increment)
        elif not state.has(increment):
            with cached(state.read(keys=batch_df.select(*keys))) as initial_df:
                positions_df = batch_df.select(*keys, position.alias("first_position"))
                grouped = positions_df.unionByName(
                    initial_df, allowMissingColumns=True
                ).groupBy(*keys)
                first_new = F.min("first_position")
                last_seen = F.max("last_position")
                is_out_of_order = (
                    first_new <= last_seen if strictly_before else first_new < last_seen
                )
                _check_batch_order(
                    job, increment, grouped.agg(is_out_of_order.alias("is_behind"))
                )
                emit_and_update_state(initial_df, batch_df, increment)

    job.each_cached_increment(stream, name, process_batch)
    return state


def stream_expiring_counts(
    job: StreamingJob,
    stream: DataFrame,
    name: str,
    handler: BatchHandler,
    *,
    key: str,
    time_to_live: timedelta,
) -> KeyedTable:
    """Call ``handler`` on each batch with a ``running_count`` per key, in arrival order.

    A count resets once its key has had no records for ``time_to_live``. Expiry uses the records'
    arrival timestamps, so a replay produces the same counts. Returns the state table, which holds
    only unexpired counts.
    """
    unit_counts_df = stream.select(
        key, *ARRIVAL_ORDER, lit(1).cast("bigint").alias("running_count")
    )
    schema = unit_counts_df.drop("record_id").schema
    order_cols = ["arrived_at", "running_count"]
    state = job.keyed_table(
        KeyedTableSpec.keeping_last(f"{name}_state", schema, [key], order_cols)
    )
    bucket_keys = [key, "bucket"]
    count_agg = {"running_count": F.sum}

    def process_batch(batch_df: DataFrame, increment: int) -> None:
        if state.has(increment):
            return
        if state.parts():
            # All keys expire against one global watermark, so no record may be older than it.
            watermark = state.read().agg(F.max("arrived_at")).scalar()
            is_out_of_order = (col("arrived_at") < watermark).alias("is_behind")
            _check_batch_order(job, increment, batch_df.select(key, is_out_of_order))
        new_spans_df = merge_per_bucket(
            as_spans(batch_df, "arrived_at", time_to_live), [key], count_agg
        )
        spans_df = _spans_with_carried_counts(
            new_spans_df, state.read(), key, time_to_live
        )
        with cached(spans_df), ExitStack() as caches:
            batch_stats, latest_arrival = _batch_stats_and_latest_arrival(spans_df)
            continued_df = spans_df.filter("carried IS NOT NULL")
            initial_df = continued_df.select(
                key, "bucket", col("carried").alias("running_count")
            )
            bucketed_df = batch_df.withColumn(
                "bucket", floor_time(col("arrived_at"), time_to_live)
            )
            counts_df = running(
                bucketed_df,
                bucket_keys,
                ARRIVAL_ORDER,
                count_agg,
                start=initial_df,
                sizes=batch_stats,
                caches=caches,
            )
            handler(counts_df.drop("bucket"), increment)
            state.replace(
                state.combine(
                    _unexpired_counts(spans_df, key, time_to_live, latest_arrival)
                ),
                increment,
            )

    job.each_cached_increment(unit_counts_df, name, process_batch)
    return state


def _max_position(order: Sequence[str], name: str) -> Column:
    """Return the max position, using a scalar max if possible since a struct max forces a sort."""
    if len(order) > 1:
        return F.max(name)
    return struct(F.max(col(name)[order[0]]).alias(order[0]))


def _check_batch_order(
    job: StreamingJob, increment: int, flagged_df: DataFrame
) -> None:
    violation = flagged_df.filter("is_behind").drop("is_behind").first()
    if violation is None:
        return
    message = f"increment {increment} goes behind counted records, as for {violation.asDict()}"
    if not job.settings.accept_disorder:
        raise OutOfOrderError(
            f"{message}; start again with a new output, or set accept_disorder"
        )
    log.warning("%s; its running values continue from those", message)


def _spans_with_carried_counts(
    new_spans_df: DataFrame, state_df: DataFrame, key: str, time_to_live: timedelta
) -> DataFrame:
    """Union new spans with stored counts and add ``carried``, the prior count in each span's run."""
    arrived_at = col("arrived_at")
    stored_spans_df = state_df.select(
        key, arrived_at.alias("first_at"), arrived_at.alias("last_at"), "running_count"
    )
    spans_df = new_spans_df.unionByName(stored_spans_df, allowMissingColumns=True)
    run_window = Window.partitionBy(key, "run_no").orderBy("bucket")
    prior_count = F.sum("running_count").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_run_numbers(spans_df, [key], time_to_live).withColumn(
        "carried", prior_count
    )


def _batch_stats_and_latest_arrival(spans_df: DataFrame) -> tuple[SliceStats, Column]:
    """Compute batch size statistics by key and bucket, and the latest arrival time, from spans."""
    is_stored = isnull("bucket") & isnotnull("last_at")
    new_count = when(~is_stored, col("running_count"))
    # Collect as a string because Spark supports years outside the range of Python's datetime.
    latest_arrival = F.max("last_at").cast("string")
    row_count, max_key_rows, latest_arrival_str = spans_df.agg(
        F.sum(new_count), F.max(new_count), latest_arrival
    ).first()
    return SliceStats(row_count, largest_key=max_key_rows), lit(
        latest_arrival_str
    ).cast("timestamp_ntz")


def _unexpired_counts(
    spans_df: DataFrame, key: str, time_to_live: timedelta, as_of: Column
) -> DataFrame:
    return spans_df.filter(col("last_at") + time_to_live > as_of).select(
        key,
        col("last_at").alias("arrived_at"),
        (zeroifnull("carried") + col("running_count")).alias("running_count"),
    )

"""Gap-based sessionization (gaps and islands) for sessions, outages, incidents and expiry.

Events are pre-aggregated per key and time bucket. The bucket width equals the minimum gap, so a
qualifying gap cannot fall within a single bucket. Subsequent window functions process one row per
bucket, so their partition size depends on the time range rather than on a key's event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from opslens.functions.clock import floor_time
from opslens.operators.per_key import Aggregations, fold_per_key

SPAN_BOUND_AGGS: Aggregations = {"first_at": F.min, "last_at": F.max}


def as_spans(events_df: DataFrame, time_col: str, min_gap: timedelta) -> DataFrame:
    """Convert events to zero-length spans by adding ``bucket``, ``first_at`` and ``last_at``."""
    timestamp = col(time_col)
    return events_df.withColumns(
        {
            "bucket": floor_time(timestamp, min_gap),
            "first_at": timestamp,
            "last_at": timestamp,
        }
    )


def merge_per_bucket(
    spans_df: DataFrame, keys: Sequence[str], folds: Aggregations
) -> DataFrame:
    """Merge spans into one per key and bucket."""
    return fold_per_key(spans_df, [*keys, "bucket"], {**SPAN_BOUND_AGGS, **folds})


def with_previous_span_end(
    spans_df: DataFrame, keys: Sequence[str], min_gap: timedelta
) -> DataFrame:
    """Add ``previous_at``, the end of the key's previous span, and the ``follows_gap`` flag."""
    previous_at = lag("last_at").over(Window.partitionBy(*keys).orderBy("bucket"))
    follows_gap = col("first_at") - col("previous_at") >= min_gap
    return spans_df.withColumn("previous_at", previous_at).withColumn(
        "follows_gap", follows_gap
    )


def with_run_numbers(
    spans_df: DataFrame, keys: Sequence[str], min_gap: timedelta
) -> DataFrame:
    """Add ``run_no``, which increments after every gap of at least ``min_gap``."""
    run_no = count_if("follows_gap").over(Window.partitionBy(*keys).orderBy("bucket"))
    numbered_df = with_previous_span_end(spans_df, keys, min_gap).withColumn(
        "run_no", run_no
    )
    return numbered_df.drop("previous_at", "follows_gap")


def merge_runs(
    spans_df: DataFrame, keys: Sequence[str], min_gap: timedelta, folds: Aggregations
) -> DataFrame:
    """Return one row per key and run, with ``first_at``, ``last_at`` and the aggregated columns."""
    numbered_df = with_run_numbers(spans_df, keys, min_gap)
    return fold_per_key(
        numbered_df, [*keys, "run_no"], {**SPAN_BOUND_AGGS, **folds}
    ).drop("run_no")

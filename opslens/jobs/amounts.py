"""Streaming aggregations of typed product orders.

Orders may be processed days after they were placed, and their amounts must not be dropped as late
data. These jobs use no watermark: every micro-batch updates a stored table regardless of event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand

from opslens.functions.clock import DAY, HOUR, MICROSECOND, MILLISECOND, floor_time
from opslens.operators.spans import SPAN_BOUND_AGGS, as_spans, merge_runs
from opslens.operators.windows import hopping_totals
from opslens.sinks.parts import DatePartitioning
from opslens.sinks.tables import AppendTable, KeyedTableSpec, KeyedTable
from opslens.sources.schemas import PRODUCT_ORDERS
from opslens.sources.topics import Source
from opslens.streaming.job import JobSettings, StreamingJob
from opslens.streaming.state import stream_running_aggregates

SESSION_TIMEOUT = 12 * HOUR
"""Maximum gap between consecutive orders in the same session."""

_SESSION_GAP = SESSION_TIMEOUT + MICROSECOND
_WEEK = 7 * DAY
_TOTAL_AGGREGATIONS = {"total_amount": F.sum}

DAILY_AMOUNTS = KeyedTableSpec.folding(
    "daily_amounts",
    "user_id bigint, window_start timestamp_ntz, total_amount bigint",
    keys=["user_id", "window_start"],
    folds=_TOTAL_AGGREGATIONS,
    periods=DatePartitioning("window_start", _WEEK),
)
HOPPING_AMOUNTS = KeyedTableSpec.folding(
    "hopping_amounts",
    "product string, window_start timestamp_ntz, window_end timestamp_ntz, total_amount bigint",
    keys=["product", "window_start", "window_end"],
    folds=_TOTAL_AGGREGATIONS,
    periods=DatePartitioning("window_start", _WEEK),
)
SESSION_SPANS = KeyedTableSpec.folding(
    "session_spans",
    "user_id bigint, bucket timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz,"
    " total_amount bigint",
    keys=["user_id", "bucket"],
    folds={**SPAN_BOUND_AGGS, **_TOTAL_AGGREGATIONS},
    periods=DatePartitioning("bucket", _WEEK),
)
ROLLING_AMOUNTS = (
    "user_id bigint, seq_no bigint, order_id bigint, running_sum bigint, running_min int,"
    " running_max int"
)


def total_per_user_and_day(
    spark: SparkSession, source: Source, settings: JobSettings
) -> KeyedTable:
    """Maintain the total order amount per user and processing date."""
    with StreamingJob(spark, settings) as job:
        orders_df = _read_order_amounts(job, source).withColumn(
            "window_start", floor_time(col("proctime"), DAY)
        )
        return job.to_keyed_table(orders_df, DAILY_AMOUNTS)


def total_per_product_hourly(
    spark: SparkSession, source: Source, settings: JobSettings
) -> KeyedTable:
    """Maintain the total order amount per product over 24-hour windows that slide hourly."""
    with StreamingJob(spark, settings) as job:
        table = job.keyed_table(HOPPING_AMOUNTS)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            totals_df = hopping_totals(
                batch_df,
                ["product"],
                "rowtime",
                _TOTAL_AGGREGATIONS,
                size=DAY,
                hop=HOUR,
            )
            table.merge(totals_df, batch_id)

        orders_df = _read_order_amounts(job, source).filter("rowtime IS NOT NULL")
        job.each_increment(
            orders_df.select("product", "rowtime", "total_amount"),
            "amounts",
            merge_batch,
        )
    return table


def track_user_sessions(
    spark: SparkSession, source: Source, settings: JobSettings
) -> KeyedTable:
    """Maintain each user's order activity spans, which :func:`user_sessions` merges into sessions.

    Spans are stored instead of sessions because a late order may merge two sessions.
    """
    with StreamingJob(spark, settings) as job:
        orders_df = _read_order_amounts(job, source).filter("rowtime IS NOT NULL")
        return job.to_keyed_table(
            as_spans(orders_df, "rowtime", _SESSION_GAP), SESSION_SPANS
        )


def user_sessions(spans_df: DataFrame) -> DataFrame:
    """Return each session's start time, last millisecond before timeout and total amount."""
    return merge_runs(spans_df, ["user_id"], _SESSION_GAP, _TOTAL_AGGREGATIONS).select(
        "user_id",
        col("first_at").alias("session_start"),
        (col("last_at") + (SESSION_TIMEOUT - MILLISECOND)).alias("session_rowtime"),
        "total_amount",
    )


def roll_user_amounts(
    spark: SparkSession, source: Source, settings: JobSettings
) -> AppendTable:
    """For each order, append the running count, sum, minimum and maximum of the user's amounts."""
    with StreamingJob(spark, settings) as job:
        table = job.append_table("rolling_amounts", ROLLING_AMOUNTS)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append(batch_df.select(*table.schema.names), batch_id)

        orders_df = job.read_undivided(source, PRODUCT_ORDERS).select(
            "user_id",
            "proctime",
            "order_id",
            # Duplicate orders are interchangeable. A random tiebreaker lets large groups be split.
            rand(seed=0).alias("copy_rank"),
            lit(1).cast("bigint").alias("seq_no"),
            col("amount").cast("bigint").alias("running_sum"),
            col("amount").alias("running_min"),
            col("amount").alias("running_max"),
        )
        aggs = {
            "seq_no": F.sum,
            "running_sum": F.sum,
            "running_min": F.min,
            "running_max": F.max,
        }
        window_args = {
            "keys": ["user_id"],
            "order": ["proctime", "order_id"],
            "tie_break": ["copy_rank"],
        }
        stream_running_aggregates(
            job, orders_df, "rolling", write_batch, folds=aggs, **window_args
        )
    return table


def _read_order_amounts(job: StreamingJob, source: Source) -> DataFrame:
    orders_df = job.read(source, PRODUCT_ORDERS)
    return orders_df.withColumn("total_amount", col("amount").cast("bigint"))

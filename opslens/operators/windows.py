"""Time-window aggregations for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from opslens.functions.clock import (
    ROWTIME_SHIFT,
    UTC_OFFSET,
    duration_text,
    floor_time,
    to_instant,
    to_local,
    to_rowtime,
    unshift_rowtime_sql,
)
from opslens.operators.per_key import Aggregations, fold_per_key


def with_rowtime(
    events_df: DataFrame, lateness: timedelta, utc_offset: timedelta = UTC_OFFSET
) -> DataFrame:
    """Add ``rowtime``, the shifted ``event_time`` instant, with a watermark delay of ``lateness``."""
    rowtime_df = events_df.withColumn(
        "rowtime", to_rowtime(to_instant(col("event_time"), utc_offset))
    )
    return rowtime_df.withWatermark("rowtime", duration_text(lateness))


def event_time_windows(
    events_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    *,
    size: timedelta,
    lateness: timedelta,
    slide: timedelta | None = None,
    utc_offset: timedelta = UTC_OFFSET,
) -> DataFrame:
    """Aggregate per key and ``event_time`` window, adding ``window_start`` and ``window_end``.

    Windows are aligned to UTC and reported in local time. A batch query returns all windows. A
    streaming query emits each window once, after seeing an event ``lateness`` past the window's
    end, and drops events for that window that arrive in later micro-batches.
    """
    slide = slide or size
    window = F.window(
        "rowtime", *map(duration_text, (size, slide, ROWTIME_SHIFT % slide))
    )
    aggregated_df = (
        with_rowtime(events_df, lateness, utc_offset)
        .groupBy(window, *keys)
        .agg(*agg_exprs)
    )
    return aggregated_df.select(
        to_local(expr(unshift_rowtime_sql("window.start")), utc_offset).alias(
            "window_start"
        ),
        to_local(expr(unshift_rowtime_sql("window.end")), utc_offset).alias(
            "window_end"
        ),
        *aggregated_df.columns[1:],
    )


def hopping_totals(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    folds: Aggregations,
    *,
    size: timedelta,
    hop: timedelta,
) -> DataFrame:
    """Aggregate batch data per key over windows of ``size`` starting every ``hop`` in local time.

    Events are pre-aggregated per hop, so only the partial aggregates are exploded into windows.
    """
    if size % hop:
        raise ValueError(f"a window of {size} is no whole number of hops of {hop}")
    bucketed_df = events_df.withColumn("hop_start", floor_time(col(time_col), hop))
    hop_totals_df = fold_per_key(bucketed_df, [*keys, "hop_start"], folds)
    offsets = array(*(lit(hop * step) for step in range(size // hop)))
    exploded_df = hop_totals_df.withColumn("offset", explode(offsets))
    windowed_df = exploded_df.withColumn(
        "window_start", col("hop_start") - col("offset")
    )
    return fold_per_key(windowed_df, [*keys, "window_start"], folds).select(
        *keys, "window_start", (col("window_start") + size).alias("window_end"), *folds
    )

"""Skew-resistant running aggregates.

A window partitioned by key sorts all rows of that key in a single task. Here each key's rows are
split into consecutive slices that are processed in parallel. Every slice starts from a seed row
holding the aggregate of all preceding slices, so the result is identical to a single window.

Slice boundaries are sampled from the rows. Dense integer positions need no sampling and are split
into fixed-width ranges instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lag,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from opslens.operators.per_key import Aggregations, fold_per_key, last_per_key
from opslens.session import shuffle_partitions
from opslens.storage import cached

MIN_SLICE_ROWS = 2_000
TARGET_SLICE_ROWS = 1_000_000
SLICES_PER_PARTITION = 8
MAX_SLICES = 200_000
"""Limits the broadcast slice boundaries to a few megabytes, regardless of input size."""

MAX_POSITIONS_PER_ROW = 10
"""Above this ratio, positions are too sparse for fixed-width ranges to serve as slices."""


class SliceStats(NamedTuple):
    """Input statistics used to choose a slicing strategy."""

    row_count: int
    is_dense: bool = False
    """Whether rows are ordered by one integer column with few gaps, like the records of a shard."""
    largest_key: int | None = None
    """The maximum row count of any key, if known."""


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Aggregations,
    *,
    start: DataFrame | None = None,
    strictly_before: bool = False,
    slice_rows: int | None = None,
    sizes: SliceStats | None = None,
    caches: ExitStack | None = None,
) -> DataFrame:
    """Replace each column in ``folds`` with its running aggregate per key.

    ``rows`` is scanned several times, so it should be cached or read directly from a table.

    Args:
        keys: Columns to partition by; null is treated as a regular key. With no keys, the
            aggregate runs over the whole table.
        order: Columns to sort by within a key; must not all be null in any row. Rows that tie on
            all of them stay in the same slice.
        start: Initial aggregate values per key, with the ``keys`` and ``folds`` columns.
        strictly_before: Aggregate only rows with a lower ``order``, which must then be a single
            integer column. The result is null where there are none.
        slice_rows: Average rows per slice. The default is derived from the input and cluster size.
        sizes: Precomputed statistics for ``rows``. Skips the row count, and if every key fits in
            one slice, the input is scanned only once.
        caches: Keeps the slice boundaries cached until the stack is closed. The plan uses them
            twice, and Spark would otherwise compute them twice when ``rows`` is cached.
    """
    columns = rows.columns
    if not keys:
        # A literal key would be optimised away, leaving the join below without a condition.
        rows = rows.withColumn("_whole", col(order[-1]).isNull())
        keys = ["_whole"]
        start = None if start is None else start.withColumn("_whole", lit(False))

    if sizes is None:
        sizes = (
            _compute_position_stats(rows, keys, order[0])
            if strictly_before
            else SliceStats(rows.count())
        )
    row_count = sizes.row_count
    slice_rows = slice_rows or _default_slice_rows(rows, row_count)
    slice_rows = max(slice_rows, row_count // MAX_SLICES)
    seeds_df = (
        None if start is None else start.select(*keys, lit(0).alias("_slice"), *folds)
    )
    if (sizes.largest_key or row_count) <= slice_rows:
        sliced_df = rows.withColumn("_slice", lit(0))
    elif sizes.is_dense:
        sliced_df = _with_range_slices(rows, order[0], slice_rows)
        seeds_df = _range_prefix_aggregates(sliced_df, keys, folds, start)
    else:
        sliced_df = _with_slices(rows, keys, order, row_count, slice_rows, caches)
        seeds_df = _slice_prefix_aggregates(sliced_df, keys, folds, seeds_df)

    combined_df = sliced_df.drop("_is_cut").withColumn("_is_input", lit(True))
    if seeds_df is not None:
        # Seed rows have null order columns, so each sorts first in its slice.
        combined_df = combined_df.unionByName(seeds_df, allowMissingColumns=True)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    if strictly_before:
        frame = slice_window.rangeBetween(Window.unboundedPreceding, -1)
    else:
        frame = slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _aggregate_over_window(combined_df, folds, frame)
        .filter("_is_input")
        .select(*columns)
    )


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the key's previous row, equivalent to ``lag``.

    ``order`` must be unique within a key. Each slice is seeded with the previous slice's last row.
    """
    row_count = rows.count()
    slice_rows = max(
        slice_rows or _default_slice_rows(rows, row_count), row_count // MAX_SLICES
    )
    sliced_df = _with_slices(rows, keys, order, row_count, slice_rows)
    shifted_df = sliced_df.filter("_is_cut").selectExpr(
        *keys, "_slice + 1 AS _slice", *order, value_col
    )
    combined_df = sliced_df.withColumn("_is_input", lit(True)).unionByName(
        last_per_key(shifted_df, [*keys, "_slice"], order), allowMissingColumns=True
    )
    previous = lag(value_col).over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    return (
        combined_df.withColumn(output_col, previous)
        .filter("_is_input")
        .select(*rows.columns, output_col)
    )


def _default_slice_rows(rows: DataFrame, row_count: int) -> int:
    balanced_size = row_count // (
        shuffle_partitions(rows.sparkSession) * SLICES_PER_PARTITION
    )
    return max(MIN_SLICE_ROWS, min(balanced_size, TARGET_SLICE_ROWS))


def _compute_position_stats(
    rows: DataFrame, keys: Sequence[str], position_col: str
) -> SliceStats:
    """Compute the row count and position density in a single pass."""
    span = F.max(position_col).cast("double") - F.min(position_col)
    # Every key occupies at least one range, however small its span.
    effective_span = greatest(span, lit(MIN_SLICE_ROWS))
    key_stats_df = rows.groupBy(*keys).agg(
        count("*").alias("_rows"), effective_span.alias("_positions")
    )
    row_count, position_count = key_stats_df.agg(
        F.sum("_rows"), F.sum("_positions")
    ).first()
    if not row_count:
        return SliceStats(0)
    return SliceStats(
        row_count, is_dense=position_count <= MAX_POSITIONS_PER_ROW * row_count
    )


def _with_range_slices(rows: DataFrame, position_col: str, width: int) -> DataFrame:
    """Add ``_slice``, which increments every ``width`` positions. Null positions sort first."""
    slice_number = call_function("div", col(position_col), lit(width))
    return rows.withColumn("_slice", coalesce(slice_number, lit(-(2**63))))


def _range_prefix_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    folds: Aggregations,
    start: DataFrame | None,
) -> DataFrame:
    """Compute the exclusive prefix aggregate for each non-empty range. Any range can be empty."""
    totals_df = fold_per_key(sliced_df, [*keys, "_slice"], folds)
    if start is not None:
        # Initial values have a null slice number, so they sort before all of the key's ranges.
        totals_df = totals_df.unionByName(
            start.select(*keys, *folds), allowMissingColumns=True
        )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_over_window(totals_df, folds, prefix_window).filter(
        "_slice IS NOT NULL"
    )


def _with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
    slice_rows: int,
    caches: ExitStack | None = None,
) -> DataFrame:
    """Assign rows to slices using sampled boundaries.

    Adds ``_slice``, the number of the key's boundaries before the row, and ``_is_cut``, whether
    the key has any boundaries.

    About one row in ``slice_rows`` becomes a boundary, so larger keys get more slices. Sampling is
    hash-based rather than random, so a retried task selects the same boundaries.
    """
    position = struct(*order)
    is_boundary = xxhash64(*keys, *order) <= -(2**63) + (2**64 - 1) // slice_rows
    boundary_keys = [f"_cut_{key}" for key in keys]
    boundaries_df = (
        rows.filter(is_boundary)
        .groupBy(*keys)
        .agg(sort_array(collect_set(position)))
        .toDF(*boundary_keys, "_cuts")
    )
    join_condition = [
        col(key).eqNullSafe(col(boundary_key))
        for key, boundary_key in zip(keys, boundary_keys)
    ]
    # slice_rows is derived from the row count, so there are at most about MAX_SLICES boundaries.
    if caches is not None:
        boundaries_df = caches.enter_context(cached(boundaries_df.coalesce(1)))
    joined_df = rows.join(broadcast(boundaries_df), join_condition, "left")
    sliced_df = joined_df.withColumns({"_position": position, "_slice": lit(0)})

    # Binary search, with one projection per step to stay within whole-stage codegen.
    for bit in reversed(range((2 * row_count // slice_rows).bit_length())):
        step = f"IF(get(_cuts, _slice + {2**bit - 1}) < _position, _slice + {2**bit}, _slice)"
        sliced_df = sliced_df.withColumn("_slice", expr(step))
    return sliced_df.select(
        *rows.columns, "_slice", col("_cuts").isNotNull().alias("_is_cut")
    )


def _slice_prefix_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    folds: Aggregations,
    initial_seeds_df: DataFrame | None,
) -> DataFrame:
    """Compute the exclusive prefix aggregate for each slice.

    A slice includes its upper boundary, so only a key's last slice can be empty, and each total
    can simply be shifted to the next slice number.
    """
    totals_df = fold_per_key(sliced_df.filter("_is_cut"), [*keys, "_slice"], folds)
    shifted_df = totals_df.withColumn("_slice", col("_slice") + 1)
    if initial_seeds_df is not None:
        shifted_df = shifted_df.unionByName(initial_seeds_df)
    return _aggregate_over_window(
        shifted_df, folds, Window.partitionBy(*keys).orderBy("_slice")
    )


def _aggregate_over_window(
    rows: DataFrame, folds: Aggregations, frame: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: agg_func(name).over(frame) for name, agg_func in folds.items()}
    )

"""Aggregation and deduplication to one row per key.

These are plain aggregations, so Spark partially aggregates before the shuffle and a hot key
reaches its reducer as one row per task. Each can be reapplied to a union of its own results,
which allows a stored table to be updated incrementally.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

Aggregations = Mapping[str, Callable[[str], Column]]
"""Maps each column name to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``."""

ARRIVAL_ORDER = ("arrived_at", "record_id")


def fold_per_key(
    rows: DataFrame, keys: Sequence[str], folds: Aggregations
) -> DataFrame:
    """Group by ``keys`` and aggregate each column in ``folds``, preserving its name."""
    return rows.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in folds.items())
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, with all columns. Nulls in ``order`` sort first."""
    return _select_row_per_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, with all columns. Nulls in ``order`` sort first."""
    return _select_row_per_key(rows, keys, order, max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_df = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*rows.columns)

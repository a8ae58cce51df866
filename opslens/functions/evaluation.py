"""Optimizer barriers that prevent expensive expressions from being re-evaluated for a row.

Predicate pushdown inlines projected expressions into the filter, which would split a line or
parse a JSON body once per reference. Spark does not push filters through a generator, so these
helpers pass the columns through a generator that yields a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def add_projection_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing all columns to be evaluated here with no column pruning.

    Code generation also starts a new method at this point, which keeps long parsers below the
    JVM's method size limit for JIT compilation.
    """
    return df.selectExpr("inline(array(struct(*)))")


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate the new columns once. The others can still be pruned."""
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )

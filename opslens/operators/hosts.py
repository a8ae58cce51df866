"""Classify hosts by hostname prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode_outer, left, length, min_by


def with_host_class(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host_class`` from the lowest ``rule_no`` whose ``host_prefix`` matches ``hostname``.

    The class is null if no rule matches. ``df`` must have distinct rows, such as the output of an
    aggregation. Each hostname is truncated to every distinct prefix length, which turns prefix
    matching into an equi-join that scales to any number of rules.
    """
    prefix_lengths = rules.agg(collect_set(length("host_prefix"))).scalar()
    exploded = df.withColumn("_lengths", prefix_lengths).withColumn(
        "_length", explode_outer("_lengths")
    )
    prefixes = exploded.withColumn("host_prefix", left(col("hostname"), col("_length")))
    matches = prefixes.join(rules, "host_prefix", "left")
    return matches.groupBy(*df.columns).agg(
        min_by("host_class", "rule_no").alias("host_class")
    )

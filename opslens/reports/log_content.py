"""Log content reports: field profiles, duplicate lines and heavy-hitter clients."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    length,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from opslens.formats.logs import APP_LOG, LogFormat
from opslens.functions.fields import explode_fields, field
from opslens.functions.text import is_blank, md5_number, md5_upper
from opslens.operators.per_key import ARRIVAL_ORDER

SKETCH_MERGERS = 256
"""Number of intermediate merge groups, so that no single task merges every partial sketch."""


def field_profile(records: DataFrame, log_format: LogFormat) -> DataFrame:
    """Profile each log field: occurrences, bare keys, distinct values and maximum length."""
    value = col("field_value")
    count = col("count")
    fields = explode_fields(records.select("line"), log_format.text())
    return (
        fields.groupBy("field_name", value)
        .count()
        .groupBy(lit(log_format.name).alias("log_name"), "field_name")
        .agg(
            F.sum(count).alias("line_count"),
            F.sum(when(value == col("field_name"), count).otherwise(0)).alias(
                "bare_count"
            ),
            F.count("*").alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def fingerprints(records: DataFrame) -> DataFrame:
    """Return the MD5 of each full line in the two formats that downstream systems use as keys."""
    line = col("line")
    return records.select(
        "record_id",
        md5_number(line).alias("md5_lower"),
        md5_upper(line).alias("md5_upper"),
    )


def find_duplicate_lines(records: DataFrame) -> DataFrame:
    """Find lines that were delivered more than once and are therefore overcounted.

    Lines are compared by two independent hashes (192 bits in total). This avoids shuffling the
    text and prevents even a crafted MD5 collision from being reported as a duplicate.
    """
    line = col("line")
    grouped = records.filter(~is_blank(line)).groupBy(
        xxhash64(line).alias("digest"), md5_upper(line).alias("fingerprint")
    )
    line_counts = grouped.agg(
        min_by("record_id", struct(*ARRIVAL_ORDER)).alias("first_record_id"),
        F.count("*").alias("copies"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return line_counts.filter("copies > 1").select(
        "first_record_id", "fingerprint", "copies", "first_arrival", "last_arrival"
    )


def find_heavy_hitter_clients(app_records: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all IPs that send at least ``share`` of calls. IPs below half that are never returned.

    Builds frequent-item sketches in one pass. Their size depends on ``share``, not on the number
    of IPs. The error is at most ``3.5 / max_tracked`` of all calls, under a tenth of ``share``.
    """
    max_tracked = math.ceil(40 / share)
    top_k = math.ceil(2 / share)
    calls = APP_LOG.lines(app_records, ip=field("ip")).filter("ip IS NOT NULL")
    merge_group = pmod(spark_partition_id(), lit(SKETCH_MERGERS))
    grouped = calls.withColumn("merger", merge_group).groupBy("merger")
    sketches = grouped.agg(
        expr(f"approx_top_k_accumulate(ip, {max_tracked})").alias("sketch"),
        F.count("*").alias("calls"),
    )
    # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("calls").alias("total_count"),
    )
    estimates = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_count"
    )
    heavy_hitters = estimates.filter(col("count") >= 0.75 * share * col("total_count"))
    return heavy_hitters.toDF("ip", "est_count", "total_count")

"""Tests that sliced running aggregates match a plain window and split skewed keys across slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, lag, spark_partition_id

from opslens.operators.running import running, with_previous_value
from tests.support import create_df, collect_sorted

AGGREGATIONS = {"total": F.sum, "low": F.min, "high": F.max}


@pytest.fixture(scope="module")
def events(spark):
    choice = random.Random(3).choice
    keys = ["hot"] * 4 + [None, "", "a", "b"]
    amounts = [None, *range(-50, 50)]
    rows = [(n, choice(keys), choice(range(40)), choice(amounts)) for n in range(600)]
    df = create_df(spark, "id int, key string, step int, amount bigint", rows)
    return df.withColumns(dict.fromkeys(AGGREGATIONS, col("amount")))


@pytest.fixture(scope="module")
def records(spark):
    """Return sharded records whose positions include duplicates, a large gap, negatives and nulls."""
    choice = random.Random(5).choice
    shards = [0, 0, 0, 1, None]
    amounts = [None, *range(-5000, 5000)]
    positions = [None, *range(-60, 200), *range(900, 1000)]
    rows = [(choice(shards), choice(positions), choice(amounts)) for _ in range(1500)]
    df = create_df(
        spark,
        "shard bigint, pos bigint, amount bigint",
        [*rows, *rows[:9], (2, None, 1)],
    )
    return df.withColumns(dict.fromkeys(AGGREGATIONS, col("amount")))


def preceding_shard_window():
    return (
        Window.partitionBy("shard")
        .orderBy("pos")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def reference_window_aggregates(df, window):
    return df.withColumns(
        {name: agg_func(name).over(window) for name, agg_func in AGGREGATIONS.items()}
    )


@pytest.mark.parametrize("slice_rows", [1, 25, None])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_matches_window_partitioned_by_key(events, keys, slice_rows):
    result = running(events, keys, ["step", "id"], AGGREGATIONS, slice_rows=slice_rows)
    window = Window.partitionBy(*keys).orderBy("step", "id")
    assert collect_sorted(result) == collect_sorted(
        reference_window_aggregates(events, window)
    )


@pytest.mark.parametrize("slice_rows", [3, None])
def test_strictly_before_excludes_ties(events, slice_rows):
    result = running(
        events,
        ["key"],
        ["step"],
        AGGREGATIONS,
        strictly_before=True,
        slice_rows=slice_rows,
    )
    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted(result) == collect_sorted(
        reference_window_aggregates(events, window)
    )


@pytest.mark.parametrize(("step", "slice_rows"), [(1, 1), (1, 40), (9 * 10**15, 40)])
def test_running_matches_shard_window_for_edge_case_positions(
    records, step, slice_rows
):
    scaled_df = records.withColumn("pos", col("pos") * step)
    result = running(
        scaled_df,
        ["shard"],
        ["pos"],
        AGGREGATIONS,
        strictly_before=True,
        slice_rows=slice_rows,
    )
    assert collect_sorted(result) == collect_sorted(
        reference_window_aggregates(scaled_df, preceding_shard_window())
    )


def test_running_by_position_resumes_from_initial_aggregates(records):
    earlier_df = records.filter("pos IS NULL OR pos < -50")
    later_df = records.filter("pos >= -50")
    initial_aggregates = earlier_df.groupBy("shard").agg(
        *(agg_func(name).alias(name) for name, agg_func in AGGREGATIONS.items())
    )
    result = running(
        later_df,
        ["shard"],
        ["pos"],
        AGGREGATIONS,
        start=initial_aggregates,
        strictly_before=True,
        slice_rows=40,
    )
    reference_df = reference_window_aggregates(records, preceding_shard_window())
    assert collect_sorted(result) == collect_sorted(reference_df.filter("pos >= -50"))


@pytest.mark.parametrize(
    ("position", "has_cut_points"),
    [("pos", False), ("pos + 1000000000 * shard", False), ("pos * 1000", True)],
)
def test_only_sparse_positions_need_cut_points(
    records, capsys, position, has_cut_points
):
    df = records.withColumn("pos", expr(position))
    running(
        df, ["shard"], ["pos"], AGGREGATIONS, strictly_before=True, slice_rows=40
    ).explain()
    assert ("Join" in capsys.readouterr().out) == has_cut_points


def test_empty_input_returns_no_rows(records):
    result = running(
        records.limit(0), ["shard"], ["pos"], AGGREGATIONS, strictly_before=True
    )
    assert result.collect() == []


@pytest.mark.parametrize("slice_rows", [10, None])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_resumes_from_initial_aggregates(events, keys, slice_rows):
    earlier_df = events.filter("id < 200")
    later_df = events.filter("id >= 200")
    initial_aggregates = earlier_df.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in AGGREGATIONS.items())
    )
    result = running(
        later_df,
        keys,
        ["id"],
        AGGREGATIONS,
        start=initial_aggregates,
        slice_rows=slice_rows,
    )
    reference_df = reference_window_aggregates(
        events, Window.partitionBy(*keys).orderBy("id")
    )
    assert collect_sorted(result) == collect_sorted(reference_df.filter("id >= 200"))


@pytest.mark.parametrize("slice_rows", [1, 25, None])
def test_with_previous_value_matches_lag(events, slice_rows):
    result = with_previous_value(
        events, ["key"], ["step", "id"], "amount", "before", slice_rows
    )
    lagged = lag("amount").over(Window.partitionBy("key").orderBy("step", "id"))
    assert collect_sorted(result) == collect_sorted(events.withColumn("before", lagged))


def test_skewed_key_with_identical_times_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(400_000).selectExpr(
        "id", "id < 0 AS key", "id < 0 AS time", "1 AS n"
    )
    running_counts = running(skewed_df, ["key"], ["time", "id"], {"n": F.sum})
    grouped_by_task = running_counts.withColumn("task", spark_partition_id()).groupBy(
        "task"
    )
    task_stats = grouped_by_task.agg(
        count("*").alias("rows"), every(expr("n = id + 1")).alias("right")
    )
    assert all(task.right and task.rows < 400_000 / 6 for task in task_stats.collect())


def test_skewed_shard_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(400_000).selectExpr("id", "id < 0 AS shard", "1 AS n")
    running_counts = running(
        skewed_df, ["shard"], ["id"], {"n": F.sum}, strictly_before=True
    ).fillna(0)
    grouped_by_task = running_counts.withColumn("task", spark_partition_id()).groupBy(
        "task"
    )
    task_stats = grouped_by_task.agg(
        count("*").alias("rows"), every(expr("n = id")).alias("right")
    )
    assert all(task.right and task.rows < 400_000 / 6 for task in task_stats.collect())

"""Tests for overlapping ranges and offset rewind replays against brute-force results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from opslens.formats import logs
from opslens.operators.ranges import aggregate_overlapping_ranges, range_join
from opslens.reports.readers import rewind_replays
from opslens.sources.schemas import API_RECORDS, OFFSET_COMMITS
from tests.support import api_records, at, create_df, collect_sorted

RANGES_SCHEMA = "key int, from_pos bigint, until_pos bigint, weight bigint, rank bigint"
POSITIONS = [-(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1] + [
    sign * 2**bits + delta
    for sign in (-1, 1)
    for bits in (0, 3, 10, 11, 14, 15, 29, 53, 62)
    for delta in (-1, 0, 1)
]

# Synthetic log line for these tests.
LINE = "t=2024-02-28 10:00:00&w=shop"


def edge_case_ranges() -> list[tuple]:
    """Return short, very large, empty, reversed and duplicate ranges."""
    choice = random.Random(3).choice
    ranges = [
        (
            choice([1, 1, 2, None]),
            choice(POSITIONS),
            choice(POSITIONS),
            choice(range(1, 9)),
            n,
        )
        for n in range(200)
    ]
    disjoint_ranges = [
        (3, 0, 1, 1, 0),
        (3, 7, 1024, 1, 0),
        (3, 1024, 2049, 1, 0),
        (3, None, 5, 1, 0),
    ]
    return ranges + ranges[:20] + disjoint_ranges + [(4, -(2**63), 2**63 - 1, 1, 0)]


def test_overlapping_ranges_aggregate_into_disjoint_intervals(spark):
    valid_ranges = [
        row for row in edge_case_ranges() if None not in row and row[1] < row[2]
    ]
    expected = []
    for key in (1, 2, 3, 4):
        key_ranges = [row for row in valid_ranges if row[0] == key]
        boundaries = sorted({boundary for row in key_ranges for boundary in row[1:3]})
        for low, high in zip(boundaries, boundaries[1:]):
            if overlapping := [row[3:] for row in key_ranges if row[1] <= low < row[2]]:
                weights, ranks = zip(*overlapping)
                expected.append((key, low, high, sum(weights), min(ranks)))
    aggregations = {"weight": F.sum, "rank": F.min}
    assert (
        collect_sorted(
            aggregate_overlapping_ranges(
                create_df(spark, RANGES_SCHEMA, edge_case_ranges()),
                ["key"],
                aggregations,
            )
        )
        == expected
    )


def test_range_join_matches_plain_join_for_any_range_length(spark):
    points = [(key, pos) for key in (1, 1, 3, 4, 5, None) for pos in (*POSITIONS, None)]
    points_df = create_df(spark, "key int, pos bigint", points)
    ranges_df = create_df(spark, RANGES_SCHEMA, edge_case_ranges())
    expected = points_df.join(ranges_df, "key").filter(
        "pos >= from_pos AND pos < until_pos"
    )
    assert collect_sorted(
        range_join(points_df, ranges_df, "key", "pos", places=points_df)
    ) == collect_sorted(expected)


def test_line_replayed_by_multiple_rewinds_is_parsed_once(spark, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_log_day = logs.log_day

    @udf("string")
    def count_parses(day):
        parse_count.add(1)
        return day

    monkeypatch.setattr(logs, "log_day", lambda: count_parses(original_log_day()))
    positions = [pos for start in range(50) for pos in (100, start)]
    commits = [(n, "audit", 0, pos, at(n)) for n, pos in enumerate(positions)]
    replays = rewind_replays(
        create_df(spark, API_RECORDS, api_records([LINE] * 120)),
        create_df(spark, OFFSET_COMMITS, commits),
    )
    assert collect_sorted(replays) == [
        ("audit", n, 0, n, min(n + 1, 50), at(1), n >= 49, "2024-02-28")
        for n in range(100)
    ]
    assert parse_count.value == 100


@pytest.mark.parametrize("until_pos", [6, 2**63 - 1])
def test_replay_counts_separate_records_at_same_position_and_sum_duplicates(
    spark, until_pos
):
    positioned_lines = [
        (1, 5, LINE),
        (1, 5, LINE),
        (2, 5, None),
        (3, 4, LINE),
        (4, None, LINE),
    ]
    records = [(n, 0, pos, "host", at(n), line) for n, pos, line in positioned_lines]
    commits = [(n, "audit", 0, pos, at(n)) for n, pos in enumerate([until_pos, 5] * 3)]
    replays = rewind_replays(
        create_df(spark, API_RECORDS, records),
        create_df(spark, OFFSET_COMMITS, commits),
    )
    assert collect_sorted(replays) == [
        ("audit", 1, 0, 5, 6, at(1), True, "2024-02-28"),
        ("audit", 2, 0, 5, 3, at(1), True, None),
    ]

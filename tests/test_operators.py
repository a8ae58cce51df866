"""Tests for join, graph, span and window operators against brute-force or hard-coded results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from opslens.functions.clock import HOUR, MINUTE
from opslens.operators.alerts import Thresholds, threshold_alerts
from opslens.operators.graph import shortest_hops
from opslens.operators.hosts import with_host_class
from opslens.operators.joins import as_of_join, lookup_join
from opslens.operators.spans import as_spans, merge_per_bucket, merge_runs
from opslens.operators.windows import hopping_totals
from opslens.sources.schemas import HOST_RULES
from tests.support import at, create_df, collect_sorted


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_lookup_join_matches_plain_join_above_and_below_broadcast_threshold(
    spark, how, broadcast_bytes
):
    facts = create_df(
        spark, "id int, key int", [(n, [1, 1, 2, 3, None][n % 5]) for n in range(200)]
    )
    lookup = create_df(
        spark, "key int, name string", [(1, "hot"), (2, None), (4, "unused")]
    )
    joined = lookup_join(
        facts, lookup, "key", how, spread_by="id", broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted(joined) == collect_sorted(facts.join(lookup, "key", how))


def test_as_of_join_finds_latest_version_with_skewed_keys(spark):
    choice = random.Random(5).choice
    facts = [(choice("aaabcd"), choice(range(500)), n) for n in range(6000)]
    versions = [(choice("abc"), choice(range(500)), n, f"v{n}") for n in range(90)]
    versions.append(("a", None, 0, "first"))
    joined = as_of_join(
        create_df(spark, "key string, time int, id int", facts),
        create_df(spark, "key string, time int, id int, name string", versions),
        "key",
        "time",
        "id",
    )
    expected = []
    for key, time, fact_id in facts:
        key_versions = [
            (-1 if t is None else t, n, name) for k, t, n, name in versions if k == key
        ]
        if candidates := [version for version in key_versions if version[0] <= time]:
            expected.append((key, time, fact_id, max(candidates)[2]))
    assert collect_sorted(joined) == sorted(expected)


def test_shortest_hops_handles_long_paths_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(14)] + [(14, 0), (2, 5), (3, 3), (20, 0), (2, 5)]
    expected = []
    for root in (0, 7, 99):
        hops, queue = {root: 0}, [root]
        for node in queue:
            for target in {target for source, target in edges if source == node} - set(
                hops
            ):
                hops[target] = hops[node] + 1
                queue.append(target)
        expected += [(root, node, n) for node, n in hops.items() if n]
    roots = create_df(spark, "root int", [(0,), (7,), (7,), (99,)])
    result = shortest_hops(create_df(spark, "source int, target int", edges), roots)
    assert collect_sorted(result) == sorted(expected)


@pytest.mark.parametrize(
    ("rules", "classes"),
    [
        (
            [(2, "rack", "wide"), (1, "rack1", "near"), (3, "rack12", "x")],
            [None, "near", "wide"],
        ),
        ([(1, "", "any")], ["any"] * 3),
        ([], [None] * 3),
    ],
)
def test_host_is_classified_by_lowest_numbered_matching_rule(spark, rules, classes):
    hostnames = ["", "rack12", "rack2"]
    hosts = create_df(spark, "hostname string", [(name,) for name in hostnames])
    classified = with_host_class(hosts, create_df(spark, HOST_RULES, rules))
    assert collect_sorted(classified) == [*zip(hostnames, classes)]


def test_merge_runs_starts_new_run_when_gap_equals_minimum(spark):
    events = create_df(
        spark, "time timestamp_ntz, n int", [(at(s), 1) for s in (30, 89.999, 149.999)]
    )
    spans = merge_per_bucket(as_spans(events, "time", MINUTE), [], {"n": F.sum})
    runs = merge_runs(spans, [], MINUTE, {"n": F.sum})
    assert collect_sorted(runs) == [
        (at(30), at(89.999), 2),
        (at(149.999), at(149.999), 1),
    ]


def test_hopping_window_size_must_be_multiple_of_hop(spark):
    events = create_df(
        spark, "time timestamp_ntz, n int", [(at(0), 1), (at(3599), 2), (at(3600), 4)]
    )
    totals = hopping_totals(events, [], "time", {"n": F.sum}, size=2 * HOUR, hop=HOUR)
    assert collect_sorted(totals.drop("window_end")) == [
        (at(-3600), 3),
        (at(0), 7),
        (at(3600), 4),
    ]
    with pytest.raises(ValueError, match="whole number"):
        hopping_totals(events, [], "time", {"n": F.sum}, size=90 * MINUTE, hop=HOUR)


def test_alerts_once_per_minute_for_first_threshold_reached(spark):
    counts_by_name = {
        "all": (10, 3, 2),
        "failing": (9, 3, 2),
        "quiet": (9, 2, 1),
        "slow": (9, 2, 2),
    }
    minute_metrics = create_df(
        spark,
        "window_start timestamp_ntz, wcm string, call_count int, fail_count int, timeout_count int",
        [(at(0), name, *counts) for name, counts in counts_by_name.items()],
    )
    alerts = threshold_alerts(minute_metrics, "wcm", Thresholds(10, 3, 2)).drop(
        "alert_time"
    )
    assert collect_sorted(alerts) == [
        ("calls", "all", 10),
        ("failures", "failing", 3),
        ("timeouts", "slow", 2),
    ]

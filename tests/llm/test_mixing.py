"""Tests for source mixing against a Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from opslens.llm.mixing import apply_mix_plan, plan_mix
from opslens.llm.queries import production_mix
from tests.llm.corpus import split_on_whitespace
from tests.support import create_df, collect_sorted

SCHEMA = "doc_id bigint, text string, source string"
# Document count per source, ordered by code point with nulls last.
SOURCES = {"": 6, "Z": 300, "a": 40, "null": 5, "é": 30, "～": 25, "😀": 20, None: 60}
MAX_DOC_LENGTH = 20


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        capped = {
            name
            for name in uncapped
            if scale * weights[name] > max_epochs * sizes[name]
        }
        if not capped:
            return targets | {name: scale * weights[name] for name in uncapped}
        targets |= {name: max_epochs * sizes[name] for name in capped}
        uncapped -= capped
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = [name for name, count in SOURCES.items() for _ in range(count)]
    texts = [None, "", *("w\t" * size for size in range(1, MAX_DOC_LENGTH + 1))]
    return [
        (doc_id, rng.choice(texts), source) for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return production_mix(create_df(spark, SCHEMA, rows)).cache()


def test_targets_are_redistributed_and_met_within_tolerance(rows, plan):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    budget = 1.5 * sizes.total()
    targets = reference_targets(sizes, dict(zip(SOURCES, (5, 2, 1) * 3)), budget, 2)
    plan_rows = sorted(plan.collect())
    assert [row[:2] for row in plan_rows] == [
        (n, len(split_on_whitespace(text))) for n, text, _ in rows
    ]
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert budget - MAX_DOC_LENGTH < sampled_sizes.total() <= budget
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= 2 * MAX_DOC_LENGTH
        for name in SOURCES
    )


def test_every_prefix_of_mix_matches_target_proportions(plan):
    ordered_rows = sorted(
        (position, row) for row in plan.collect() for position in row.positions
    )
    assert [position for position, _ in ordered_rows] == list(range(len(ordered_rows)))
    targets = {row.source: row.target for _, row in ordered_rows}
    running_totals = Counter()
    for _, row in ordered_rows:
        running_totals[row.source] += row.size
        progress = running_totals[row.source] / row.target
        assert all(
            -1e-6 < progress * targets[name] - running_totals[name] <= MAX_DOC_LENGTH
            for name in targets
        )


def test_mix_is_invariant_to_partitioning_and_duplicate_rows(spark, rows, plan):
    docs = create_df(spark, SCHEMA, rows[::-1] + rows[:50]).repartition(7)
    docs = docs.withColumns(dict.fromkeys(("size", "position", "identity"), lit("x")))
    assert collect_sorted(production_mix(docs)) == collect_sorted(plan)
    order = sorted(
        (position, row.doc_id) for row in plan.collect() for position in row.positions
    )
    expected = [(*rows[doc_id], "x", "x", "x") for _, doc_id in order]
    assert [tuple(row) for row in apply_mix_plan(docs, plan).collect()] == expected


def test_skips_unweighted_sources_and_caps_others_at_max_epochs(spark):
    docs = create_df(
        spark, SCHEMA, [(None, "a b", "x"), (1, "a", "x"), (2, "a", "y"), (3, "a", "z")]
    )
    weights_df = create_df(
        spark, "source string, weight double", [("x", 1.0), ("y", 0.0), ("q", 9.0)]
    )
    plan = plan_mix(docs, weights_df, budget_share=10, max_epochs=3)
    expected = [(None, 9.0, 6), (1, 9.0, 3), (2, 0.0, 0), (3, 0.0, 0)]
    assert collect_sorted(plan.select("doc_id", "target", "taken")) == expected

"""Tests for the Jaccard similarity join against a brute-force Python reference."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from opslens.llm.components import find_connected_components
from opslens.llm.cores import is_in_core
from opslens.llm.near_copies import drop_near_duplicates, find_near_duplicates
from opslens.llm.set_join import TokenSet, find_similar_sets
from opslens.llm.tiles import TiledJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
    create_texts_df,
    split_on_whitespace,
)
from tests.support import create_df, collect_sorted


def are_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def reference_near_duplicates(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_on_whitespace(ascii_lower(text))
        starts = range(max(1, len(words) - width + 1))
        shingle_sets[doc_id] = {
            tuple(words[start : start + width]) for start in starts
        } - {()}
    neighbors = {
        src: {
            dst
            for dst in shingle_sets
            if dst != src and are_similar(shingles, shingle_sets[dst], threshold)
        }
        for src, shingles in shingle_sets.items()
    }
    components = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (n, len(shingle_sets[n]), components[n], len(neighbors[n]))
        for n in sorted(shingle_sets)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two",
        "one\ntwo",
        "two one",
        "É É",
        "é é",
    ]
    texts += [generate_text(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, text, rng.randrange(7)) for text in texts[-40:] * 2
    ]
    cluster_base = generate_text(rng, 120)
    passage = generate_text(rng, 90)
    chain = [generate_text(rng, 100)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(6)) for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(50)]
    for template, suffix_len in (
        (generate_text(rng, 100), size) for size in (1, 8, 9, 13, 16, 30)
    ):
        texts += [
            " ".join([template, *(f"{suffix_len}{n}{k}" for k in range(suffix_len))])
            for n in "abb"
        ]
        texts += [template] * (suffix_len == 16)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = generate_text(rng, 30_000)
    at_threshold = [" ".join(f"t{n}" for n in range(size)) for size in (19, 20, 23, 24)]
    return assign_doc_ids(
        [
            *texts,
            *chain,
            long_text,
            apply_random_edits(rng, long_text, 300),
            *at_threshold,
        ]
    )


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [
        (4, "0.85", {}),
        (5, "0.8", {"tile_sets": 16, "block_bytes": 20_000}),
        (4, "0.85", {"tile_sets": 8, "count_links": False}),
        (1, "0.5", {"count_links": False}),
    ],
)
def test_components_and_link_counts_match_reference(
    spark, rows, width, threshold, options
):
    result_df = find_near_duplicates(
        create_texts_df(spark, rows), width, float(threshold), **options
    )
    expected = reference_near_duplicates(rows, width, Fraction(threshold))
    assert collect_sorted(result_df) == [
        row[: len(result_df.columns)] for row in expected
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(17, 20), Fraction(1)]),
)
def test_pruned_similarity_join_matches_brute_force(sets, threshold):
    counts = Counter(token for tokens in sets for token in tokens)
    rarest_first = [
        token for token, count in reversed(counts.most_common()) if count > 1
    ]
    shared_tokens = [
        [token for token in rarest_first if token in tokens] for tokens in sets
    ]
    token_sets = [
        TokenSet(len(tokens), np.array(shared, np.int64))
        for tokens, shared in zip(sets, shared_tokens)
    ]
    actual = {
        (n, k)
        for n, matches in find_similar_sets(token_sets, token_sets, threshold)
        for k in matches
    }
    pairs = ((n, k) for n in range(len(sets)) for k in range(n))
    assert actual == {
        (n, k) for n, k in pairs if are_similar(sets[n], sets[k], threshold)
    }


@settings(deadline=None)
@given(
    st.integers(0, 40),
    st.lists(st.sets(st.integers(0, 45), max_size=6), min_size=2, max_size=8),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(17, 20), Fraction(1)]),
)
def test_core_sets_are_pairwise_similar_for_any_centre(centre_size, diffs, threshold):
    centre = np.arange(centre_size)
    sets = filter(None, (set(range(centre_size)) ^ diff for diff in diffs))
    candidates = (
        (tokens, TokenSet(len(tokens), np.array(list(tokens)))) for tokens in sets
    )
    core = [
        tokens
        for tokens, token_set in candidates
        if is_in_core(token_set, centre, threshold)
    ]
    assert all(are_similar(left, right, threshold) for left in core for right in core)


def test_counts_dense_cluster_links_without_pairing_tiles(spark, monkeypatch):
    # Every day and town token recurs, so no two pages have the same set of shared shingles.
    base_words = generate_text(random.Random(1), 300).split()
    pages = [
        " ".join(
            [
                *base_words[:50],
                f"day{day}",
                *base_words[50:200],
                f"town{town}",
                *base_words[200:],
            ]
        )
        for day in range(15)
        for town in range(15)
    ]
    rows = assign_doc_ids([*pages, *pages[:9]])
    link_row_counts = []
    original_all_links = TiledJoin.all_links

    def spy_all_links(tiled_join):
        links_df = original_all_links(tiled_join)
        link_row_counts.append(links_df.count())
        return links_df

    monkeypatch.setattr(TiledJoin, "all_links", spy_all_links)
    result_df = find_near_duplicates(
        create_texts_df(spark, rows), 4, 0.85, tile_sets=16
    )
    assert collect_sorted(result_df) == reference_near_duplicates(
        rows, 4, Fraction("0.85")
    )
    assert link_row_counts == [len(pages)]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs = create_texts_df(
        spark, [(None, "a b"), (None, "z"), (3, "a b"), (3, "a b"), (5, "A b")]
    )
    docs = docs.select(lit("x").alias("component_id"), "*", lit("x").alias("digest"))
    expected = [*[(None, 1, None, 0)] * 2, *[(3, 1, 3, 2)] * 2, (5, 1, 3, 2)]
    assert collect_sorted(find_near_duplicates(docs)) == expected
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        docs.filter("doc_id IS DISTINCT FROM 5")
    )


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(100, 160)), (900, 900)]
    components_df = find_connected_components(
        create_df(spark, "one bigint, other bigint", edges)
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 160), 500)
    ]
    assert collect_sorted(components_df) == expected

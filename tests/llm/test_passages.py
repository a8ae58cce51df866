"""Tests for suffix-array deduplication and suffix sorting against brute-force Python references."""

from __future__ import annotations

import random
from bisect import bisect_left
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from opslens.llm.passages import remove_repeated_passages
from opslens.llm.queries import passage_dedup, table
from opslens.llm.suffix_sort import rank_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
    create_texts_df,
)
from tests.support import collect_sorted


def reference_passage_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                is_removed[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        runs = groupby(range(len(data)), is_removed.__getitem__)
        removed_runs = (list(run) for removed, run in runs if removed)
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        result.append((doc_id, len(data), spans, kept_bytes))
    return result


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"a" * 37, b"ab" * 25]), max_size=30
    ),
    st.integers(1, 100),
    st.integers(1, 3),
)
def test_suffix_ranks_match_builtin_sort(parts, depth, n_buckets):
    text = b"".join(parts).ljust(depth)
    positions = range(len(text) - depth + 1)
    keys = [(start % n_buckets, text[start : start + depth]) for start in positions]
    sorted_keys = sorted(keys)
    bucket_ranks = np.array([bisect_left(sorted_keys, key[:1]) for key in keys])
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), np.array(positions), bucket_ranks, depth
    )
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    ascii_text = generate_text(rng, 99, "a b c d e f g h")
    texts = [generate_text(rng, rng.randrange(1, 300)) for _ in range(30)]
    texts += [apply_random_edits(rng, text, rng.randrange(5)) for text in texts * 2]
    texts += [
        f"{generate_text(rng, n)}{passage[n:]}{generate_text(rng, n % 7)}"
        for n in range(60)
    ]
    texts += [ascii_text[:size] for size in (99, 99, 100, 100, 101)] + [
        ascii_text[150:249] + "!"
    ]
    texts += [
        "ab" * 200,
        "ba" * 51,
        "x" * 100,
        "é" * 80,
        generate_text(rng, 12) * 9,
        long_text + long_text[:9000],
    ]
    return assign_doc_ids([*texts, *EDGE_CASE_TEXTS * 2])


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (100, {}),
        (100, {"hot_anchor_count": 3, "block_bytes": 8000}),
        (19, {"block_bytes": 50_000}),
    ],
)
def test_spans_and_kept_bytes_match_reference(spark, rows, width, options):
    deduped_df = remove_repeated_passages(
        create_texts_df(spark, rows), width, **options
    )
    assert collect_sorted(deduped_df) == reference_passage_dedup(rows, width)


def test_query_matches_reference_and_shuffles_texts_once(spark, sample_dir, capsys):
    result_df = passage_dedup(spark, sample_dir)
    rows = collect_sorted(
        table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    reference_rows = reference_passage_dedup(rows, 100)
    expected = [
        (n, size, size - len(kept_bytes), len(spans))
        for n, size, spans, kept_bytes in reference_rows
    ]
    assert sorted(row[:4] for row in result_df.collect()) == expected
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange [digest") == 2


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs = create_texts_df(
        spark, [(doc_id, "0123456789") for doc_id in (None, 1, 1, 2, 2)]
    )
    deduped_df = remove_repeated_passages(docs.withColumn("block", lit("x")), 8)
    expected = [(None, b"0123456789"), (1, b"0123456789"), (2, b"")]
    assert collect_sorted(deduped_df.select("doc_id", "kept_bytes")) == expected

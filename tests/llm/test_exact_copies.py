"""Tests for exact deduplication and its extendible hash index."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, shiftleft, xxhash64

from opslens.llm.exact_copies import (
    KEY_BITS,
    Bucket,
    Directory,
    TextIndex,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    generate_text,
    create_texts_df,
)
from tests.support import collect_sorted


def reference_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    return sorted(
        (doc_id, max(doc_ids), len(doc_ids), doc_id == max(doc_ids), digest)
        for digest, doc_ids in ids_by_digest.items()
        for doc_id in doc_ids
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    pool = [generate_text(rng, 30) for _ in range(120)] + ["é", "é", "É", "é "]
    return assign_doc_ids(
        [
            *rng.choices(pool, k=200),
            *EDGE_CASE_TEXTS * 2,
            *["hot"] * 110,
            *["y" * 10**6] * 2,
        ]
    )


def four_hashes(text):
    return shiftleft(xxhash64(text), 62)


@pytest.mark.parametrize("hash_of", [xxhash64, four_hashes])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, tmp_path, rows, hash_of
):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=300_000, hash_of=hash_of)
    assert collect_sorted(
        find_exact_duplicates(create_texts_df(spark, rows), index)
    ) == reference_exact_duplicates(rows)


def test_directory_doubles_only_when_splitting_at_global_depth():
    directory = Directory([Bucket(0, 0)])
    low, high = directory.split(directory.slots[0])
    directory.split(high)
    assert [bucket.depth for bucket in directory.slots] == [1, 1, 2, 2]
    directory.split(low)
    assert [bucket.first_key >> KEY_BITS - 2 for bucket in directory.slots] == [
        0,
        1,
        2,
        3,
    ]


def test_incremental_inserts_split_and_rewrite_only_affected_buckets(
    spark, tmp_path, rows
):
    def open_index() -> TextIndex:
        return TextIndex(spark, str(tmp_path), bucket_bytes=6000)

    short_rows = [row for row in rows if len(row[1] or "") < 1000]
    open_index().insert(create_texts_df(spark, short_rows[:40]))
    initial_depth = open_index().directory().depth
    open_index().insert(create_texts_df(spark, short_rows[40:-1]))
    directory_before = open_index().directory()
    open_index().insert(create_texts_df(spark, short_rows[-1:]))
    assert directory_before.depth > initial_depth
    assert (
        sum(
            bucket not in open_index().directory().buckets()
            for bucket in directory_before.buckets()
        )
        == 1
    )
    result_df = (
        open_index()
        .look_up(create_texts_df(spark, [*short_rows, (10**6, "new")]))
        .drop("sha256")
    )
    assert collect_sorted(result_df) == [
        *(row[:3] for row in reference_exact_duplicates(short_rows)),
        (10**6, None, None),
    ]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs_df = create_texts_df(spark, [(None, "a"), (None, "b"), (1, "a"), (1, "a")])
    result_df = find_exact_duplicates(
        docs_df.withColumns(dict.fromkeys(("key", "keep_id"), lit("x")))
    )
    expected = [(None, None, 1, True), (None, 1, 3, False), *[(1, 1, 3, True)] * 2]
    assert collect_sorted(result_df.drop("sha256")) == expected

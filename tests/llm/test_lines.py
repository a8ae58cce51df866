"""Tests for line deduplication against a Python reference, and for its sorted-run index."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from opslens.llm.line_index import LineIndex
from opslens.llm.lines import drop_common_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assign_doc_ids,
    generate_text,
    create_texts_df,
)
from tests.support import collect_sorted

FOOTER = "Made-up footer that a great many pages end with."


def reference_line_dedup(rows: list[tuple], min_documents: int = 5) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 5), (5, 5), (3, 2)])
def test_matches_reference_for_any_batch_count(spark, batches, min_documents):
    rng = random.Random(0)
    line_pool = [generate_text(rng, 14) for _ in range(70)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "short",
        "",
    ] * 2
    line_pool += [FOOTER, FOOTER.upper(), f" \t{FOOTER}\r", f" {FOOTER}"] * 2
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 7))) for _ in range(110)
    ]
    rows = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, FOOTER, f"{FOOTER}\n", f"{FOOTER}\nx\n" * 20_000]
    )
    docs = create_texts_df(spark, rows)
    deduped_df = drop_common_lines(docs, min_documents=min_documents, batches=batches)
    assert collect_sorted(deduped_df) == reference_line_dedup(rows, min_documents)


def test_counts_distinct_non_null_ids_and_preserves_other_columns(spark):
    docs = create_texts_df(spark, [(doc_id, FOOTER) for doc_id in (None, 1, 1, 2, 2)])
    docs = docs.withColumns(dict.fromkeys(("doomed", "kept", "n_lines"), lit("x")))
    assert drop_common_lines(docs, min_documents=3).filter("n_dropped > 0").isEmpty()
    assert collect_sorted(drop_common_lines(docs, min_documents=2)) == [
        (None, FOOTER, "x", "x", 1, 0),
        *[(1, "", "x", "x", 1, 1)] * 2,
        *[(2, FOOTER, "x", "x", 1, 0)] * 2,
    ]


def test_index_compacts_by_level_and_reloads_from_disk(spark, tmp_path):
    tables_before = spark.catalog.listTables(pattern="line_run*")
    for batch in range(5):
        index = LineIndex(spark, str(tmp_path), buckets=2, fan_out=2)
        lines_df = spark.range(batch + 1).selectExpr(
            "binary(string(id)) AS line_hash", "id AS keeper"
        )
        assert collect_sorted(index.add(lines_df).select("keeper")) == [(batch,)]
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert spark.catalog.listTables(pattern="line_run*") == tables_before


def test_shared_index_deduplicates_lines_across_corpora(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=1)
    for doc_id, expected in ((1, FOOTER), (2, "")):
        docs = create_texts_df(spark, [(doc_id, FOOTER)])
        assert (
            drop_common_lines(docs, min_documents=2, index=index).first().text
            == expected
        )

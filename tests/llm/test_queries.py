"""Tests for the corpus queries and pipeline on sample data, edge cases and empty tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

import corpus_pipeline
from opslens.llm import queries
from opslens.llm.frames import repartition_if_needed
from opslens.llm.stated import SQL_FOLDER, load_query_sql
from opslens.storage import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
)
from tests.support import add_parquet_file, assert_matches_sql, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FOOTER = "Made-up footer that a great many pages end with."


@pytest.mark.parametrize("name", sorted(path.stem for path in SQL_FOLDER.glob("*.sql")))
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), sample_dir, load_query_sql(name)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_copy_groups,
        queries.exact_copy_groups,
        queries.passage_dedup,
        queries.license_scan,
        queries.language_predictions,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    add_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    add_parquet_file(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("n_files", "n_rows", "n_tasks"), [(1, 4000, 4), (1, 50, 1), (8, 900, 8)]
)
def test_repartitions_only_when_cores_would_be_idle(
    spark, tmp_path, n_files, n_rows, n_tasks
):
    rows = [(n or None, f"text {n}", None, None, None) for n in range(n_rows)]
    for _ in range(n_files):
        add_parquet_file(tmp_path, DOCUMENTS_SCHEMA, rows)
    input_df = spark.read.parquet(str(tmp_path))
    docs = repartition_if_needed(input_df)
    assert (docs is input_df) == (n_tasks == n_files) and collect_sorted(
        docs
    ) == collect_sorted(input_df)
    assert docs.select(spark_partition_id()).distinct().count() == n_tasks


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        f"{generate_text(rng, 150)}\n{FOOTER}" if n < 9 else generate_text(rng, 150)
        for n in range(120)
    ]
    duplicates = [
        clean[20],
        clean[21].replace(" ", "  "),
        apply_random_edits(rng, clean[22], 2),
    ]
    low_quality = [generate_text(rng, 150).replace(" ", " | ") for _ in range(12)]
    texts = [*clean, *duplicates, *low_quality, *EDGE_CASE_TEXTS]
    sources = ["a", "b", None]
    rows = [
        (n, text, None, sources[n % 3], len(text or "")) for n, text in enumerate(texts)
    ]
    rows += [rows[30], (None, generate_text(rng, 150), "en", "a", None)]
    add_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    add_parquet_file(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(n, 1, None) for n in (None, *range(50))],
    )
    colliding_columns = dict.fromkeys(
        ("n_dropped", "kept", "_row", "size", "component_id"), lit("x")
    )
    input_df = docs = queries.table(spark, str(tmp_path), "documents").withColumns(
        colliding_columns
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        results.append(collect_sorted(docs))
        assert docs.dtypes == input_df.dtypes or name == "packing"
    filtered, line_deduped, doc_deduped, mixed, pieces = results

    assert [row[0] for row in filtered] == [None, *sorted([*range(123), 30])]
    assert [row[0] for row in line_deduped if FOOTER in row[1]] == [8]
    assert all(
        row[4] == len(row[1]) and set(row[5:]) == {"x"} for row in line_deduped[1:]
    )
    assert doc_deduped == line_deduped[:-3]
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    assert len(mixed) == pytest.approx(1.5 * 121, abs=2)
    assert Counter(row[0] for row in pieces if row[1] == 0) == Counter(
        row[0] for row in mixed
    )


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    rows = [(n, "x", "en", "a", 1) for n in range(9)]
    add_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    started_stages = []

    def run_pipeline(**conditions):
        def make_stage(name):
            def filter_docs(spark, docs, data_dir):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return name, filter_docs

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stage(name) for name in conditions]
        )
        return collect_sorted(
            corpus_pipeline.run_resumable(spark, str(tmp_path), str(tmp_path / "out"))
        )

    with pytest.raises((Py4JJavaError, PySparkException), match="broken"):
        run_pipeline(
            first="doc_id > 2", second="assert_true(doc_id < 7, 'broken') IS NULL"
        )
    assert run_pipeline(first="doc_id > 2", second="doc_id < 7") == rows[3:7]
    assert run_pipeline(first="doc_id > 2", second="doc_id < 7", third="false") == []
    assert started_stages == ["first", "second", "second", "third"]

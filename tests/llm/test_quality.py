"""Tests for quality filtering against a Python reference and on synthetic low-quality text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from opslens.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    filter_by_quality,
)
from opslens.llm.queries import quality_verdicts, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    generate_text,
    create_texts_df,
    split_on_whitespace,
)
from tests.support import collect_sorted

NEUTRAL_MODEL = QualityModel(1, (0.0, 0.0))


def reference_statistics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices("abcd"[: n % 4 + 1], k=n // 4)) for n in range(160)
    ]
    boundary_texts = [
        " ".join(["x"] * n + [f"w{k}" for k in range(25)]) for n in (24, 25, 26)
    ]
    long_text = generate_text(rng, 60_000)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            *boundary_texts,
            f"{long_text} and {long_text}",
            generate_text(rng, 900),
        ]
    )
    scored_df = score_quality(create_texts_df(spark, rows), NEUTRAL_MODEL).drop(
        "text", "log_ratio"
    )
    assert collect_sorted(scored_df) == [
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    """Return clean documents (doc_id < 300) followed by two kinds of low-quality documents."""
    rng = random.Random(1)
    clean = [generate_text(rng, 200) for _ in range(300)]
    low_quality = [
        " | ".join(generate_text(rng, 2) for _ in range(100)) for _ in range(15)
    ]
    low_quality += [generate_text(rng, 200).replace(" ", "### ") for _ in range(15)]
    return create_texts_df(spark, enumerate(clean + low_quality)).cache()


@pytest.mark.parametrize("max_trusted", [1000, 60])
def test_drops_low_quality_and_keeps_unlabelled_clean_documents(
    spark, mixed, max_trusted
):
    model = fit_quality_model(
        mixed, mixed.where("doc_id < 100"), max_trusted=max_trusted
    )
    assert score_quality(mixed, model).where("base_failed").isEmpty()
    assert collect_sorted(filter_by_quality(mixed, model)) == collect_sorted(
        mixed.where("doc_id < 300")
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = create_texts_df(spark, [(1, "a b c"), (2, "a"), (3, None)])
    scored_df = score_quality(docs, QualityModel(1, (-0.5, -0.5))).select(
        "doc_id", "log_ratio"
    )
    assert collect_sorted(scored_df) == [(1, -0.5), (2, -0.5), (3, 0.0)]


def test_empty_trusted_set_or_corpus_yields_neutral_model(spark, mixed):
    empty_df = create_texts_df(spark, [])
    for docs in (mixed, empty_df):
        assert set(fit_quality_model(docs, empty_df, bucket_bits=4).log_ratios) == {0.0}
    assert score_quality(empty_df, NEUTRAL_MODEL).count() == 0


def test_duplicate_rows_null_ids_and_colliding_columns_pass_through(spark):
    text = generate_text(random.Random(2), 80)
    docs = create_texts_df(spark, [(None, text), (1, text), (1, text)])
    docs = docs.withColumns(
        dict.fromkeys(("kept", "words", "_row", "document", "a.b"), lit("x"))
    )
    assert collect_sorted(filter_by_quality(docs, NEUTRAL_MODEL)) == collect_sorted(
        docs
    )
    assert (
        collect_sorted(score_quality(docs, NEUTRAL_MODEL).select("kept", "words"))
        == [(True, "x")] * 3
    )


def test_query_avoids_udfs_and_shuffles_tokenizes_once_and_keeps_high_quality_docs(
    spark, sample_dir, capsys
):
    scored_df = quality_verdicts(spark, sample_dir)
    scored_df.where("kept").explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Pandas|Arrow|Exchange", plan)
        and plan.count("array_remove") == 1
    )
    high_quality_df = scored_df.join(
        table(spark, sample_dir, "labels"), "doc_id"
    ).where("quality = 1")
    assert high_quality_df.where("NOT base_failed AND NOT kept").isEmpty()


def test_filter_prunes_unused_statistics(spark, sample_dir, capsys):
    filter_by_quality(table(spark, sample_dir, "documents"), NEUTRAL_MODEL).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("regexp|RLIKE|array_distinct", plan)
        and plan.count("array_remove") == 1
    )

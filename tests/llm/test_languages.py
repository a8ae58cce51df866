"""Tests for language identification on held-out texts, using synthetic languages."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql.functions import lit

from opslens.llm.languages import fit_language_model, identify_languages
from opslens.llm.queries import language_predictions, table
from tests.llm.corpus import generate_text, create_texts_df
from tests.support import create_df, collect_sorted

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "en er og til af ø",
    "nb": "en er og til av ø",
    "sv": "en er och till av ö",
    "es": "de la que os ción ñ",
    "pt": "de la que os ção nh",
    "xx": "日 本 語 の",
}


def create_labelled_df(spark, seed: int, docs_per_language: int):
    rng = random.Random(seed)
    languages = [language for language in SYLLABLES for _ in range(docs_per_language)]
    rows = [
        (n, generate_text(rng, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    return create_df(spark, LABELLED_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [(None, None, "a"), (1, "12 !", "b"), (1, "en og", None)],
    )
    return fit_language_model(
        create_labelled_df(spark, 0, 40).union(invalid_df), max_examples=30
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    labels_by_family = {
        family: list(classifier.labels)
        for family, classifier in model.within_family.items()
    }
    assert labels_by_family == {
        "Germanic": ["da", "nb", "sv"],
        "Romance": ["es", "pt"],
        "xx": ["xx"],
    }
    held_out_df = create_labelled_df(spark, 1, 30)
    predictions_df = identify_languages(
        held_out_df.withColumn("lang", lit("es")), model
    )
    assert collect_sorted(
        predictions_df.select("doc_id", "lang_pred")
    ) == collect_sorted(held_out_df.drop("text"))
    assert predictions_df.filter("score NOT BETWEEN 0.5 AND 1").isEmpty()


def test_prediction_uses_full_text(model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 3000, SYLLABLES['es'])} {generate_text(rng, 100_000, SYLLABLES['sv'])}"
    assert model.predict(text.upper().encode())[0] == "sv"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ½ Ⅷ _😀́"), (3, "ñ")]
    docs = create_texts_df(spark, rows).withColumn("score", lit(7))
    predictions = collect_sorted(identify_languages(docs, model))
    assert predictions[:4] == [(doc_id, "und", None, 0.0) for doc_id, _ in rows[:4]]
    assert predictions[4][1] in SYLLABLES


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "a", "en")] * 2, "en")]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    assert (
        fit_language_model(create_df(spark, LABELLED_SCHEMA, rows)).predict(b"text")[0]
        == expected
    )


def test_query_is_accurate_on_held_out_split(spark, sample_dir):
    docs = table(spark, sample_dir, "documents")
    rows = language_predictions(spark, sample_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)

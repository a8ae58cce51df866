"""Queries that run each operator with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns counts and digests in place of the operator's
text or tokens. Where the result is expressible in SQL, ``sql/<name>.sql`` provides an independent
reference implementation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from opslens.llm.documents import text_or_empty
from opslens.llm.exact_copies import find_exact_duplicates
from opslens.llm.frames import repartition_if_needed
from opslens.llm.languages import fit_language_model, identify_languages
from opslens.llm.licenses import scan_licenses
from opslens.llm.lines import drop_common_lines
from opslens.llm.mixing import cyclic_weights, plan_mix
from opslens.llm.near_copies import find_near_duplicates
from opslens.llm.packing import PackingConfig, pack_documents, explode_pieces
from opslens.llm.passages import remove_repeated_passages
from opslens.llm.quality import QualityModel, fit_quality_model, score_quality

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def production_quality_model(docs: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Fit the quality model, trusting documents labelled as high quality and not as toxic."""
    return fit_quality_model(
        docs, labels_df.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 1.5x the words in ``docs`` and at most two epochs per document."""
    return plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.5, max_epochs=2
    )


def production_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack 2048-token sequences and return each piece with its ``token_ids`` and their CRC-32."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = explode_pieces(
        pack_documents(docs, tokenizer_file, PackingConfig(end_id=1, max_tokens=2048))
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "token_ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    return production_mix(table(spark, data_dir, "documents")).drop(
        "row_hash", "positions"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a digest of its cleaned text."""
    cleaned_df = drop_common_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, likelihood ratio and pass/fail flag."""
    docs = repartition_if_needed(table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
    model = production_quality_model(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    docs = repartition_if_needed(table(spark, data_dir, "documents"))
    return production_pieces(docs).drop("row_id", "token_ids")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links (4-word shingles, 0.85 similarity)."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is retained."""
    duplicates_df = find_exact_duplicates(table(spark, data_dir, "documents"))
    return duplicates_df.withColumnRenamed("sha256", "text_sha256")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes; return removal counts and a digest of each cleaned text."""
    return remove_repeated_passages(
        table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses detected in each document and the most restrictive one."""
    return scan_licenses(
        repartition_if_needed(table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "license",
        "category",
        "array_join(licenses, ' ') AS licenses",
        "bigint(size(matches)) AS n_matches",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )

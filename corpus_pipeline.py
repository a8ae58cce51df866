"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full
output of the previous stage, and all but the last preserve their input columns. See each stage's
operator for how it handles nulls, duplicate rows and empty tables.

Each stage writes one table to ``OUTPUT``; the final sequences are in ``packing``. After a failure,
rerun the same command to resume from the first stage whose table is missing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from opslens.llm.documents import restore_row, row_struct
from opslens.llm.frames import repartition_if_needed
from opslens.llm.lines import drop_common_lines
from opslens.llm.mixing import apply_mix_plan
from opslens.llm.near_copies import drop_near_duplicates
from opslens.llm.quality import filter_by_quality
from opslens.llm.queries import (
    production_mix,
    production_pieces,
    production_quality_model,
    table,
)
from opslens.session import build_session
from opslens.sinks.tables import publish
from opslens.storage import Location, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules trained on the ``labels`` table in ``sf_dir``."""
    return filter_by_quality(
        docs, production_quality_model(docs, table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, updating ``n_chars`` if the text changes."""
    metadata = row_struct().dropFields("text").alias("_row")
    cleaned_df = drop_common_lines(docs.select(metadata, "doc_id", "text"))
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = expr("IF(n_dropped > 0, length(text), _row.n_chars)")
    return restore_row(cleaned_df, updated_cols).to(docs.schema)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order documents by the mix plan. Some repeat with the same ID; some are dropped."""
    return apply_mix_plan(docs, production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and position in a packed sequence."""
    return production_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = repartition_if_needed(table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but persist each stage's table in ``output`` under the stage name.

    A table is published only once it is complete, and existing tables are never recomputed.
    Use a different ``output`` for different input.
    """
    output_dir = Location(spark, output)
    docs = repartition_if_needed(table(spark, data_dir, "documents"))
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            publish(stage(spark, docs, data_dir), output_dir, name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run_resumable(build_session("corpus-pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()

"""Line deduplication: remove boilerplate lines shared by many documents.

Documents are added to a :class:`~opslens.llm.line_index.LineIndex` in batches, in descending id
order. A line not yet in the index is a first occurrence and is kept in that document. All other
occurrences are duplicates, which are removed if the line has enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pandas_udf,
    percentile_approx,
    replace,
    substr,
    when,
)

from opslens.llm.documents import (
    doc_id,
    restore_row,
    text_bytes,
    text_or_empty,
    row_struct,
)
from opslens.llm.frames import map_rows, with_group_aggregates
from opslens.llm.line_index import LineIndex
from opslens.session import shuffle_partitions
from opslens.storage import materialize_and_clean_up, materialize, create_scratch_dir

MIN_BUCKET_LINES = 100_000
MAX_BUCKET_LINES = 10_000_000


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    *,
    batches: int = 3,
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove common lines from ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least ``min_chars`` code points and occurs in at
    least ``min_documents`` documents, its lines are removed from all but the document with the
    largest ``doc_id``. Keys are compared by 128-bit hash. The number of ``batches`` does not affect
    the result.

    Every input row is returned. Null or empty text counts as one empty line and is unchanged. Rows
    that share a ``doc_id`` count as one document. Rows with a null ``doc_id`` are neither counted
    nor changed. Other columns are preserved, but existing ``n_lines`` and ``n_dropped`` columns are
    overwritten.

    Args:
        index: Index of lines from earlier corpora, updated with the lines of ``docs``. An already
            indexed line counts as occurring in one additional document, which retains it. Defaults
            to a new index.
    """

    @pandas_udf("binary")
    def remove_lines(texts: pd.Series, hashes_to_drop: pd.Series) -> pd.Series:
        cleaned = [
            _filter_lines(text, hashes, min_chars)
            for text, hashes in zip(texts, hashes_to_drop)
        ]
        return pd.Series(cleaned, dtype=object)

    duplicates = materialize_and_clean_up(
        lambda: _find_duplicate_lines(
            _extract_line_hashes(docs, min_chars), index, batches
        ),
        "repeats",
    )
    duplicates = duplicates.withColumn("n_repeats", lit(1))
    hashes_to_drop = (
        with_group_aggregates(
            duplicates, "line_hash", {"n_repeats": F.sum}, spread_by="doc_id"
        )
        .where(col("n_repeats") >= min_documents - 1)
        .groupBy("doc_id")
        .agg(collect_list("line_hash").alias("doomed"))
    )

    rows = docs.select(row_struct(), doc_id()).join(
        hashes_to_drop.hint("shuffle_hash"), "doc_id", "left"
    )
    text_to_clean = when(col("doomed").isNotNull(), col("text").cast("binary"))
    rows = (
        rows.withColumn("text", col("_row.text"))
        .withColumn("kept", remove_lines(text_to_clean, "doomed").cast("string"))
        .withColumn("n_lines", _count_line_feeds(text_or_empty()) + 1)
    )
    output_columns = {
        "text": coalesce(substr("kept", lit(2)), "text"),
        "n_lines": col("n_lines"),
        "n_dropped": coalesce(col("n_lines") - _count_line_feeds(col("kept")), lit(0)),
    }
    return restore_row(rows, output_columns)


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """Return the hash of the normalized line, or None if it is shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < 4 * min_chars and len(key.decode(errors="replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _extract_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id`` and ``line_hash`` pairs, deduplicated within each input row."""

    def hash_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for document_id, text in rows:
            hashes = {line_hash(line, min_chars) for line in text.split(b"\n")}
            yield document_id, sorted(hashes - {None})

    docs_with_id = docs.where("doc_id IS NOT NULL").select(doc_id(), text_bytes())
    hashed = map_rows(docs_with_id, hash_lines, "doc_id long, hashes array<binary>")
    return materialize(
        hashed.selectExpr("doc_id", "explode(hashes) AS line_hash"), "lines"
    )


def _find_duplicate_lines(
    occurrences: DataFrame, index: LineIndex | None, batches: int
) -> DataFrame:
    """Return the distinct occurrences of each line, excluding the first."""
    index = index or _create_index(occurrences)
    first_occurrences = [
        index.add(batch.groupBy("line_hash").agg(F.max("doc_id").alias("keeper")))
        for batch in _split_by_id_descending(occurrences, batches)
    ]
    retained = reduce(DataFrame.union, first_occurrences).withColumnRenamed(
        "keeper", "doc_id"
    )
    return occurrences.join(retained, ["line_hash", "doc_id"], "left_anti").distinct()


def _create_index(occurrences: DataFrame) -> LineIndex:
    spark = occurrences.sparkSession
    count = occurrences.count()
    parallelism = min(shuffle_partitions(spark), count // MIN_BUCKET_LINES)
    buckets = 1 + max(parallelism, count // MAX_BUCKET_LINES)
    return LineIndex(spark, create_scratch_dir(spark, "line-index"), buckets, fan_out=2)


def _split_by_id_descending(occurrences: DataFrame, batches: int) -> list[DataFrame]:
    quantiles = [i / batches for i in range(batches)]
    split_points = (
        occurrences.agg(percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    )
    bounds = sorted({-(2**63), *split_points[1:], 2**63}, reverse=True)
    range_filters = (
        col("doc_id").between(low, high - 1) for high, low in pairwise(bounds)
    )
    return [occurrences.where(range_filter) for range_filter in range_filters]


def _filter_lines(
    text: bytes | None, hashes_to_drop: list[bytes] | None, min_chars: int
) -> bytes | None:
    """Remove the lines whose hash is in ``hashes_to_drop``.

    Each remaining line is prefixed with a line feed to distinguish zero lines from one empty line.
    """
    if text is None:
        return None
    hashes = set(hashes_to_drop)
    retained = (
        line for line in text.split(b"\n") if line_hash(line, min_chars) not in hashes
    )
    return b"\n".join([b"", *retained])


def _count_line_feeds(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit("\n")))).cast("long")

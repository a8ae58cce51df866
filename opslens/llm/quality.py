"""Quality filtering based on text statistics and a likelihood ratio of trusted to raw text.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from trusted documents and one from the whole corpus. A document's score is the mean log
ratio of the two over its n-grams: near zero for ordinary prose, strongly negative for text dominated
by n-grams that are rare in trusted documents (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). Only built-in Spark SQL functions are used, and no text is shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from opslens.llm.documents import (
    WORD_PATTERN,
    restore_row,
    text_or_empty,
    row_struct,
    split_words,
)
from opslens.llm.frames import deterministic_random

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of trusted to raw probability for each of ``2 ** bucket_bits`` buckets."""

    bucket_bits: int
    log_ratios: tuple[float, ...]


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1


def fit_quality_model(
    docs: DataFrame,
    trusted_df: DataFrame,
    *,
    bucket_bits: int = 16,
    smoothing: float = 20.0,
    max_trusted: int = 1_000_000,
) -> QualityModel:
    """Fit the model by counting n-grams in ``docs`` and its trusted subset in a single pass.

    Args:
        trusted_df: The ``doc_id`` of known high-quality documents, sampled by hash down to
            ``max_trusted`` if there are more. If none appears in ``docs``, every log ratio is
            zero and only the heuristic rules reject documents.
        smoothing: Pseudocount added to both a bucket's trusted count and its expected count in raw
            text of the same length, so that low-count buckets score near zero.
    """
    sampled_df = _sample_ids(
        trusted_df.select("doc_id").dropna().distinct(), max_trusted
    )
    flagged_df = docs.select("doc_id", "text").join(
        broadcast(sampled_df.withColumn("is_trusted", lit(True))), "doc_id", "left"
    )
    ngrams_df = _with_ngrams(
        flagged_df.select("is_trusted", split_words(text_or_empty()).alias("words"))
    )
    counts = (
        ngrams_df.select(
            "is_trusted", explode(concat("unigrams", "bigrams")).alias("ngram")
        )
        .groupBy(_ngram_bucket(col("ngram"), bucket_bits))
        .agg(count("is_trusted"), count("*"))
        .collect()
    )
    trusted_fraction = sum(row[1] for row in counts) / max(
        1, sum(row[2] for row in counts)
    )
    log_ratios = [0.0] * 2**bucket_bits
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + smoothing) / (raw_count * trusted_fraction + smoothing)
        log_ratios[bucket] = round(math.log(ratio), 4)
    return QualityModel(bucket_bits, tuple(log_ratios))


def score_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to every row of ``docs``.

    The added columns, which replace input columns of the same name, are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (:data:`SYMBOL_PATTERN`);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``kept``: not ``base_failed``, and ``log_ratio`` meets the threshold;
    - ``log_ratio``: the mean over the text's n-grams, or zero if it has none.

    Each row is scored on its text alone, so duplicate rows and null ids need no special handling.
    Null or empty text gets zero for every metric and fails.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    scored_df = _with_quality_columns(docs, model, rules).withColumn("lines", lines)
    metrics = {
        "n_words": col("n_words"),
        "word_chars": length(concat_ws("", "words")).cast("long"),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
        **{
            name: col(name)
            for name in ("n_repeat_words", "base_failed", "kept", "log_ratio")
        },
    }
    return restore_row(
        _with_pushdown_barrier(scored_df, metrics),
        {name: col(name) for name in metrics},
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as ``kept``, unchanged."""
    scored_df = _with_pushdown_barrier(
        _with_quality_columns(docs, model, rules), {"kept": col("kept")}
    )
    return scored_df.filter("kept").select("_row.*")


def _with_quality_columns(
    docs: DataFrame, model: QualityModel, rules: QualityRules
) -> DataFrame:
    """Wrap each input row in a ``_row`` struct, and add ``kept`` and the columns it depends on."""
    df = docs.select(row_struct(), text_or_empty().alias("text"))
    df = _with_repeat_word_count(
        _with_ngrams(df.withColumn("words", split_words(col("text"))))
    )
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        df.withColumn("n_words", size("words").cast("long"))
        .withColumn("log_ratio", _mean_log_ratio(model))
        .withColumn("base_failed", is_short | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
        )
    )


def _with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Project ``columns`` through a generator to block predicate pushdown.

    A pushed-down filter would recompute each array many times.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("_row", inline(array(struct_col)))


def _sample_ids(ids_df: DataFrame, max_rows: int) -> DataFrame:
    n_rows = ids_df.count()
    if n_rows <= max_rows:
        return ids_df
    sample_key = deterministic_random("doc_id")
    return (
        ids_df.filter(sample_key < 2 * max_rows / n_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def _ngram_bucket(ngram: Column, bucket_bits: int) -> Column:
    return shiftrightunsigned(ngram, 64 - bucket_bits).cast("int")


def _hash_pairs(left_col: str, right_col: str, distance: int, shift: int) -> Column:
    """Combine each hash ``left_col[i]`` with ``right_col[i + distance]``.

    ``shift`` is the number of words covered by a hash in ``right_col``. This gives each word a
    distinct bit shift, so the hash is order-sensitive and equal words do not cancel under XOR.
    """
    n_pairs = greatest(size(right_col) - distance, lit(0))
    return zip_with(
        F.slice(left_col, 1, n_pairs),
        F.slice(right_col, distance + 1, n_pairs),
        lambda left, right: shiftleft(left, shift).bitwiseXOR(right),
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    hashed_df = df.withColumn(
        "unigrams", transform("words", lambda word: xxhash64(word))
    )
    return hashed_df.withColumn("bigrams", _hash_pairs("unigrams", "unigrams", 1, 1))


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` using set operations, since a search per trigram would be quadratic.

    A word is unrepeated if all three trigrams covering it are unique, which holds when the first
    and third are still two positions apart after repeated trigrams are removed. Two sentinels pad
    each end so that boundary words are also covered by three trigrams.
    """

    def add_sentinels(trigrams: Column) -> Column:
        return concat(expr("array(0L, 1L)"), trigrams, expr("array(2L, 3L)"))

    successors = F.slice("ordered", 2, size("ordered"))
    repeated = zip_with(
        "ordered", successors, lambda left, right: when(left == right, left)
    )
    unrepeated = array_intersect(
        _hash_pairs("every", "every", 2, 3), _hash_pairs("once", "once", 2, 3)
    )
    n_repeat_words = when(size("repeated") > 0, size("words") - size(unrepeated))
    return (
        df.withColumn("windows", _hash_pairs("bigrams", "unigrams", 2, 1))
        .withColumn("ordered", sort_array("windows"))
        .withColumn("repeated", array_compact(repeated))
        .withColumn("every", add_sentinels(col("windows")))
        .withColumn("once", add_sentinels(array_except("windows", "repeated")))
        .withColumn("n_repeat_words", n_repeat_words.otherwise(0).cast("long"))
    )


def _mean_log_ratio(model: QualityModel) -> Column:
    # Spark constant-folds this JSON into an array; a literal per bucket would take minutes to plan.
    log_ratios = from_json(lit(json.dumps(model.log_ratios)), "array<double>")
    total = aggregate(
        concat("unigrams", "bigrams"),
        lit(0.0),
        lambda acc, ngram: acc
        + get(log_ratios, _ngram_bucket(ngram, model.bucket_bits)),
    )
    return total / greatest(size("unigrams") + size("bigrams"), lit(1))

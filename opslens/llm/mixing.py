"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is its source's cumulative word count, including that document, divided by the source's target.
Sorting the corpus by finish time interleaves the sources proportionally, so any contiguous range
has the target proportions, and truncating at the budget leaves each source close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    xxhash64,
)

from opslens.llm.documents import doc_id, text_or_empty, row_struct, split_words
from opslens.llm.frames import with_cumulative_sums
from opslens.operators.joins import lookup_join
from opslens.storage import materialize

_QUEUE_ORDER = ["source_key", "epoch", "draw", "doc_id", "row_hash"]
_MIX_ORDER = ["finish", *_QUEUE_ORDER]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with null last.
    """
    sources = docs.select("source").distinct().withColumn("source_key", _source_key())
    ranked = with_cumulative_sums(
        sources.selectExpr("*", "1L AS rank"), ["source_key"], ["rank"]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(weights, weight_index).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which positions, each document occurs in the mix.

    Args:
        weights: Table of ``source`` and ``weight``. Null is a valid source. Sources without a
            positive weight are not sampled, and weights for duplicate sources are summed.
        budget_share: Word budget as a fraction of the total word count of ``docs``. Documents are
            never split, and the mix never exceeds the budget.
        max_epochs: Maximum number of times a document may occur. If a source cannot fill its
            share, the shortfall is redistributed to the other sources by weight.

    Returns:
        One row per document with ``doc_id``, ``size`` in words, its source's ``source_size`` and
        ``target``, ``taken`` (words sampled from the document), ``source``, ``row_hash``, and its
        zero-based ``positions`` in the mix. Documents with no words are never sampled. Rows are
        deduplicated by ``doc_id`` (including null), ``source`` and ``text``. The result is
        deterministic for the same rows and seed, regardless of partitioning.
    """
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = docs.select(doc_id(), "source", _row_hash(), size).distinct()
    doc_sizes = materialize(doc_sizes.withColumn("source_key", _source_key()), "sizes")
    budget = budget_share * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
    targets = _source_targets(doc_sizes, weights, budget, max_epochs)
    docs_with_targets = lookup_join(
        doc_sizes, targets, "source_key", "inner", spread_by="row_hash"
    )

    queued = docs_with_targets.filter("size > 0").select(
        "source_key",
        explode(sequence(lit(1), lit(max_epochs))).alias("epoch"),
        "doc_id",
        "row_hash",
        "size",
        "target",
        "words_before",
        col("size").alias("queued_words"),
    )
    queued = queued.withColumn("draw", xxhash64(lit(seed), "epoch", "row_hash"))
    cumulative_source_words = col("queued_words") - max_epochs * col("words_before")
    scheduled = (
        with_cumulative_sums(queued, _QUEUE_ORDER, ["queued_words"])
        .filter("target > 0")
        .withColumn("finish", cumulative_source_words / col("target"))
        .selectExpr(*_MIX_ORDER, "size AS mixed_words", "1L AS rank")
    )
    sampled = (
        with_cumulative_sums(scheduled, _MIX_ORDER, ["mixed_words", "rank"])
        .filter(col("mixed_words") <= budget)
        .groupBy(_row_key())
        .agg(sort_array(collect_list(col("rank") - 1)).alias("positions"))
    )
    plan = docs_with_targets.withColumn("identity", _row_key()).join(
        sampled, "identity", "left"
    )
    plan = plan.withColumn("positions", coalesce("positions", array()))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "row_hash",
        "positions",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` in mix order, once per position assigned by :func:`plan_mix`."""
    rows = docs.select(row_struct(), doc_id(), _row_hash()).select("_row", _row_key())
    sampled = plan.filter("taken > 0").select(_row_key(), "positions")
    mixed = rows.dropDuplicates(["identity"]).join(sampled, "identity")
    mixed = mixed.select("_row", explode("positions").alias("position"))
    return mixed.orderBy("position").select("_row.*")


def _source_key() -> Column:
    """Build a non-null source key that sorts by code point, with the null source last."""
    return coalesce(concat(lit("+"), "source"), lit("null"))


def _row_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), _source_key(), "text").alias("row_hash")


def _row_key() -> Column:
    """Build a single-column join key, so a join can reuse an aggregation's partitioning."""
    return concat_ws(":", "doc_id", "row_hash").alias("identity")


def _source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, and the word count of all sources sorted before it.

    Targets are allocated by water-filling: each is the source's weight times a common fill level,
    capped at its supply. Sources are exhausted in order of supply per unit weight. Assuming that
    the first k are exhausted gives a lower bound on the level, which is exact for the correct k.
    """
    weight = greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight")
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key().alias("source_key")).agg(weight),
            "source_key",
            "left",
        )
        .fillna(0.0, ["weight"])
        .withColumn("words_so_far", col("source_size"))
    )
    sources = with_cumulative_sums(sources, ["source_key"], ["words_so_far"])
    sources = sources.withColumn("supply", max_epochs * col("source_size"))

    weighted = sources.filter("weight > 0").selectExpr(
        "*", "supply / weight AS runs_out_at", "supply AS supplied", "weight AS weighed"
    )
    total_weight = weighted.agg(F.sum("weight")).first()[0] or 0.0
    remaining_budget = budget - col("supplied") + col("supply")
    remaining_weight = greatest(total_weight - col("weighed"), lit(0.0)) + col("weight")
    running_totals = with_cumulative_sums(
        weighted, ["runs_out_at", "source_key"], ["supplied", "weighed"]
    )
    fill_level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source_key",
        "source_size",
        least(col("supply").cast("double"), fill_level * col("weight")).alias("target"),
        (col("words_so_far") - col("source_size")).alias("words_before"),
    )

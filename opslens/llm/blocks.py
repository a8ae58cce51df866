"""Partition a corpus's distinct texts into small blocks and count their features corpus-wide.

Most shingles or substrings in a corpus occur once and cannot be part of any match. Filtering them
out with a join would shuffle each one, along with its document, several times. Instead, each block
sends four bytes per distinct feature to a hash bucket and receives counts only for duplicates.
A feature that appears in every document costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, length, lit, md5, pmod, unhex, xxhash64

from opslens.llm.arrays import pack, run_starts, unpack
from opslens.llm.documents import doc_id, text_bytes
from opslens.llm.frames import map_rows, with_group_aggregates
from opslens.storage import materialize

BLOCK_BYTES = 2 << 20
MIN_BLOCK_BYTES = 64 << 10
MAX_BLOCKS = 4_000_000
"""Limits the number of entries per feature in a bucket. Above 8 TB of text, blocks grow instead."""
BLOCKS_PER_BUCKET = 4
ROW_OVERHEAD_BYTES = 64
MAX_CACHED_TEXTS = 500_000

CountLookup = Callable[[np.ndarray], np.ndarray]


class TextBlocks:
    """Partitions the distinct texts of ``docs`` into blocks of about ``block_bytes``.

    Attributes:
        documents: One row per input row, with ``doc_id``, ``digest``, ``n_bytes``, ``first_id``
            (the smallest ``doc_id`` with the same text) and ``copies`` (the number of rows with
            the same text and a non-null id).
        texts: One row per distinct text, with ``block``, ``digest``, ``first_id`` and ``text``
            (binary). Texts are shuffled once per query, however often the query references them.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        rows = docs.select(doc_id(), text_bytes().alias("text"))
        rows = rows.select(unhex(md5("text")).alias("digest"), "doc_id", "text")
        digests = rows.select(
            "doc_id", "digest", length("text").cast("long").alias("n_bytes")
        )
        digests = materialize(digests, "digests")
        self.documents = with_group_aggregates(
            digests.selectExpr(
                "*", "doc_id AS first_id", "bigint(doc_id IS NOT NULL) AS copies"
            ),
            "digest",
            {"first_id": F.min, "copies": F.sum},
            spread_by="doc_id",
        )

        total_bytes = (
            digests.agg(F.sum(col("n_bytes") + ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        min_blocks = min(2 * parallelism, total_bytes // MIN_BLOCK_BYTES)
        self._n_blocks = 1 + max(
            min_blocks, min(total_bytes // block_bytes, MAX_BLOCKS)
        )
        self.texts = (
            map_rows(
                rows,
                _deduplicate_within_partition,
                "digest binary, doc_id long, text binary",
            )
            .withColumn("block", pmod(xxhash64("digest"), lit(self._n_blocks)))
            .repartition("block")
            .groupBy("block", "digest")
            .agg(F.min("doc_id").alias("first_id"), first("text", True).alias("text"))
        )

    def apply_with_counts(
        self,
        extract_features: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the extracted features across the corpus, then apply ``func`` to each block.

        Features are 64-bit hashes. ``func`` receives a lookup function that returns the count of
        any feature in its block. Counts are consistent across blocks and never underestimated.
        They are overestimated only in the rare case that features collide on bucket and 32-bit key.
        """
        n_buckets = -(-self._n_blocks // BLOCKS_PER_BUCKET)

        def to_slots(features: np.ndarray) -> np.ndarray:
            return ((features >> 32) % n_buckets << 32) | (features & 0xFFFFFFFF)

        def count_features(block: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                to_slots(extract_features(block)), return_counts=True
            )
            starts = run_starts(slots >> 32)
            blocks = np.full(len(starts), block["block"][0].as_py())
            return _build_key_counts(slots[starts] >> 32, blocks, starts, slots, counts)

        def process_block(block: pa.Table, repeated: pa.Table) -> pa.Table:
            repeated = repeated.sort_by("bucket")
            keys, offsets = unpack(repeated["keys"], np.uint32)
            buckets = np.repeat(repeated["bucket"].to_numpy(), np.diff(offsets))
            slots = np.append(
                buckets.astype(np.uint64) << 32 | keys, np.uint64(2**64 - 1)
            )
            counts = np.append(unpack(repeated["counts"], np.uint32)[0], np.uint32(1))

            def get_counts(features: np.ndarray) -> np.ndarray:
                query_slots = to_slots(features)
                indices = np.searchsorted(slots, query_slots)
                return np.where(slots[indices] == query_slots, counts[indices], 1)

            return func(block, get_counts)

        partials = self.texts.groupBy("block").applyInArrow(
            count_features, _KEY_COUNTS_SCHEMA
        )
        repeated = partials.groupBy("bucket").applyInArrow(
            _find_duplicate_keys, _KEY_COUNTS_SCHEMA
        )
        return self.apply_with(repeated, process_block, schema)

    def apply_with(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, sorted by ``digest``, and its ``side_input`` rows."""

        def apply_sorted(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            return func(block.sort_by("digest"), side_rows)

        grouped = self.texts.groupBy("block").cogroup(side_input.groupBy("block"))
        return grouped.applyInArrow(apply_sorted, schema)


_KEY_COUNTS_SCHEMA = "bucket long, block long, keys binary, counts binary"


def _build_key_counts(
    buckets: np.ndarray,
    blocks: np.ndarray,
    starts: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "block": blocks.astype(np.int64),
            "keys": pack(keys.astype(np.uint32), starts),
            "counts": pack(np.minimum(counts, 2**32 - 1).astype(np.uint32), starts),
        }
    )


def _find_duplicate_keys(tallies: pa.Table) -> pa.Table:
    """Return each block's keys that occur more than once in the corpus, with their total counts."""
    keys, offsets = unpack(tallies["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, unpack(tallies["counts"], np.uint32)[0])[
        key_indices
    ]
    repeated = np.flatnonzero(totals > 1)
    rows = np.searchsorted(offsets, repeated, side="right") - 1
    starts = run_starts(rows)
    buckets, blocks = (
        tallies[name].to_numpy()[rows[starts]] for name in ("bucket", "block")
    )
    return _build_key_counts(buckets, blocks, starts, keys[repeated], totals[repeated])


def _deduplicate_within_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Deduplicate texts within a partition, tracking the smallest id for each digest.

    If a later duplicate has a smaller id, that id is emitted once, with a null text, when the
    cache is flushed or the partition ends.
    """
    min_ids: dict[bytes, int | None] = {}
    updated_digests: set[bytes] = set()
    for digest, row_id, text in rows:
        if digest not in min_ids:
            if len(min_ids) >= MAX_CACHED_TEXTS:
                yield from ((key, min_ids[key], None) for key in updated_digests)
                min_ids, updated_digests = {}, set()
            min_ids[digest] = row_id
            yield digest, row_id, text
        elif row_id is not None and (
            min_ids[digest] is None or row_id < min_ids[digest]
        ):
            min_ids[digest] = row_id
            updated_digests.add(digest)
    yield from ((key, min_ids[key], None) for key in updated_digests)

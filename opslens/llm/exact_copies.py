"""Exact deduplication with an extendible-hash index of texts on shared storage.

Each text is keyed by a 63-bit hash. The directory maps a key prefix to a bucket, which holds one
key range and has its own files. An overflowing bucket splits in two on the next bit, and the
directory doubles if the split exceeds its global depth; other buckets are unaffected. Each bucket
is processed by one task, which scans keys in order, chains colliding texts and compares their
bytes.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from opslens.llm.documents import doc_id, text_bytes
from opslens.llm.frames import map_rows, salted_join
from opslens.storage import Location, empty_dataframe, materialize, create_scratch_dir

KEY_BITS = 63
MAX_DEPTH = 20
"""Limits the in-memory directory to about a million slots. Beyond that, buckets grow instead."""
BUCKET_BYTES = 16 << 20
ENTRY_OVERHEAD_BYTES = 64

_TEXT_COUNTS_SCHEMA = "key long, text binary, keep_id long, group_size long"
_ENTRIES_SCHEMA = f"{_TEXT_COUNTS_SCHEMA}, sha256 string"
_BUCKETS_SCHEMA = "first_key long, depth long, pages string"


@dataclass
class Bucket:
    """The key range sharing the first ``depth`` bits of ``first_key``, and its storage path."""

    first_key: int
    depth: int
    pages: str | None = None


class Directory:
    """Maps each ``depth``-bit key prefix to a bucket."""

    def __init__(self, buckets: list[Bucket]):
        self.depth = max(bucket.depth for bucket in buckets)
        ordered = sorted(buckets, key=lambda bucket: bucket.first_key)
        self.slots = [
            bucket for bucket in ordered for _ in range(1 << self.depth - bucket.depth)
        ]

    def buckets(self) -> list[Bucket]:
        return list({bucket.first_key: bucket for bucket in self.slots}.values())

    def bucket_of(self, key: int) -> Bucket:
        return self.slots[key >> KEY_BITS - self.depth]

    def split(self, bucket: Bucket) -> list[Bucket]:
        """Replace ``bucket`` with two empty child buckets and return them."""
        if bucket.depth == self.depth:
            self.slots, self.depth = [
                slot for slot in self.slots for _ in range(2)
            ], self.depth + 1
        depth = bucket.depth + 1
        children = [
            Bucket(bucket.first_key + (bit << KEY_BITS - depth), depth)
            for bit in (0, 1)
        ]
        start = bucket.first_key >> KEY_BITS - self.depth
        width = 1 << self.depth - depth
        self.slots[start : start + 2 * width] = [
            child for child in children for _ in range(width)
        ]
        return children


class TextIndex:
    """A persistent index of distinct texts, with the row count and largest ``doc_id`` of each.

    An insert rewrites only the affected buckets, into a new folder, and commits by renaming the
    staged directory. The index can be reopened from its folder and supports one writer at a time.
    Superseded pages are no longer read; the caller is responsible for deleting them.

    Args:
        hash_of: A 64-bit hash function for a binary column. Collisions affect performance, not
            correctness.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_of: Callable[[Column], Column] = xxhash64,
    ):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._bucket_bytes = bucket_bytes
        self._key = shiftrightunsigned(hash_of(text_bytes()), 64 - KEY_BITS).alias(
            "key"
        )

    def directory(self) -> Directory:
        if not (version := self._version()):
            return Directory([Bucket(0, 0)])
        folder = self._folder / f"directory{version}"
        stored = self._spark.read.schema(_BUCKETS_SCHEMA).parquet(folder.path)
        return Directory([Bucket(*row) for row in stored.collect()])

    def entries(self) -> DataFrame:
        """Return ``key``, ``text``, ``keep_id``, ``group_size`` and ``sha256`` per unique text."""
        return self._entries_of(self.directory().buckets())

    def insert(self, docs: DataFrame) -> None:
        """Add each row's ``doc_id`` and ``text``. Not idempotent: reinserted rows count again."""
        directory = self.directory()
        pages_dir = f"pages-{uuid.uuid4().hex}"
        new_rows = docs.select(
            self._key, text_bytes().alias("text"), doc_id().alias("keep_id")
        )
        new_rows = new_rows.withColumn("group_size", lit(1).cast("long"))
        sizes = materialize(_entry_sizes(new_rows), "keys")
        slots = (
            sizes.select(shiftright("key", KEY_BITS - directory.depth))
            .distinct()
            .collect()
        )
        affected = {
            directory.slots[slot].first_key: directory.slots[slot] for (slot,) in slots
        }
        stored = self._entries_of(list(affected.values())).drop("sha256")

        sizes = sizes.union(_entry_sizes(stored)).distinct()
        for bucket in self._split_to_fit(directory, list(affected.values()), sizes):
            bucket.pages = f"{pages_dir}/bucket={bucket.first_key}"
        first_keys = np.array([bucket.first_key for bucket in directory.slots])
        shift = KEY_BITS - directory.depth

        def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = _deduplicate_batch(batch)
                buckets = first_keys[counts["key"].to_numpy() >> shift]
                yield from counts.append_column(
                    "bucket", pa.array(buckets)
                ).to_batches()

        counts = new_rows.union(stored).mapInArrow(
            count_texts, f"{_TEXT_COUNTS_SCHEMA}, bucket long"
        )
        partitioned = counts.repartition("bucket").sortWithinPartitions("key")
        entries = map_rows(
            partitioned, _merge_text_counts, f"{_TEXT_COUNTS_SCHEMA}, bucket long"
        )
        writer = entries.withColumn("sha256", sha2("text", 256)).write.partitionBy(
            "bucket"
        )
        writer.parquet((self._folder / pages_dir).path, compression="zstd")
        self._publish(directory)

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` with its ``keep_id``, ``group_size`` and ``sha256``.

        The last three are null for texts not in the index. The join key combines the hash key with
        the SHA-256, which resolves collisions, so neither side's texts are shuffled.
        """
        join_key = struct("key", "sha256").alias("address")
        doc_keys = docs.select(
            doc_id(), self._key, sha2(text_bytes(), 256).alias("sha256")
        )
        doc_keys = materialize(doc_keys.select("doc_id", join_key), "addresses")
        entries = self.entries().select(join_key, "keep_id", "group_size")
        joined = salted_join(doc_keys, entries, "address", spread_by="doc_id")
        return joined.select("doc_id", "keep_id", "group_size", "address.sha256")

    def _split_to_fit(
        self, directory: Directory, affected: list[Bucket], sizes: DataFrame
    ) -> Iterator[Bucket]:
        """Split the affected buckets until they fit the size limit, and yield the non-empty ones.

        Sizes are computed once, a few bits deeper than uniformly distributed keys would need. A
        bucket that still overflows holds a few very large texts, so further splits would not help.
        """
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        keyspace_fraction = sum(2**-bucket.depth for bucket in affected) or 1
        uniform_depth = math.ceil(
            total_bytes / keyspace_fraction / self._bucket_bytes
        ).bit_length()
        depth = min(MAX_DEPTH, max(directory.depth, uniform_depth + 2))
        slot_sizes = np.zeros(1 << depth, np.int64)
        by_slot = sizes.groupBy(shiftright("key", KEY_BITS - depth))
        for slot, size in by_slot.sum("size").collect():
            slot_sizes[slot] = size

        pending = list(affected)
        while pending:
            bucket = pending.pop()
            start = bucket.first_key >> KEY_BITS - depth
            size = slot_sizes[start : start + (1 << depth - bucket.depth)].sum()
            if size > self._bucket_bytes and bucket.depth < depth:
                pending += directory.split(bucket)
            elif size:
                yield bucket

    def _entries_of(self, buckets: list[Bucket]) -> DataFrame:
        paths = [
            f"{self._folder.path}/{bucket.pages}" for bucket in buckets if bucket.pages
        ]
        if not paths:
            return empty_dataframe(self._spark, _ENTRIES_SCHEMA)
        return self._spark.read.schema(_ENTRIES_SCHEMA).parquet(*paths)

    def _version(self) -> int:
        matches = (
            re.fullmatch(r"directory(\d+)", name) for name in self._folder.names()
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def _publish(self, directory: Directory) -> None:
        table = pa.Table.from_pylist([asdict(bucket) for bucket in directory.buckets()])
        staged = self._folder / f"_staging-{uuid.uuid4().hex}"
        self._spark.createDataFrame(table, _BUCKETS_SCHEMA).coalesce(1).write.parquet(
            staged.path
        )
        staged.rename(self._folder / f"directory{self._version() + 1}")


def find_exact_duplicates(docs: DataFrame, index: TextIndex | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` for each input row.

    Texts are compared byte for byte, with null treated as empty. The largest ``doc_id`` in each
    duplicate group is kept. ``group_size`` counts every row, including repeated rows and those with
    a null ``doc_id``. The latter are kept only if no row with the same text has an id. Other
    columns are ignored.

    Args:
        index: An index of previously seen documents, into which ``docs`` is inserted. Defaults to
            a new index in a scratch directory.
    """
    spark = docs.sparkSession
    index = index or TextIndex(spark, create_scratch_dir(spark, "text-index"))
    index.insert(docs)
    return index.look_up(docs).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "sha256"
    )


def _entry_sizes(df: DataFrame) -> DataFrame:
    size = length("text").cast("long") + ENTRY_OVERHEAD_BYTES
    return df.select("key", size.alias("size"))


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.Table:
    """Pre-aggregate a batch to one row per text so that frequent texts do not skew the shuffle."""
    encoded = batch["text"].dictionary_encode()
    indexed = (
        pa.table(batch).drop_columns("text").append_column("number", encoded.indices)
    )
    aggs = [("key", "min"), ("keep_id", "max"), ("group_size", "sum")]
    counts = (
        indexed.group_by("number", use_threads=False).aggregate(aggs).sort_by("number")
    )
    key, keep_id, group_size = (counts[f"{name}_{agg}"] for name, agg in aggs)
    return pa.table([key, encoded.dictionary, keep_id, group_size], batch.schema.names)


def _merge_text_counts(tallies: Iterator[tuple]) -> Iterator[tuple]:
    """Merge partial counts of identical texts, holding only the current key's chain in memory."""
    for (key, bucket), key_rows in groupby(tallies, key=lambda row: (row[0], row[-1])):
        chain: list[list] = []
        for _, text, keep_id, group_size, _ in key_rows:
            entry = next((entry for entry in chain if entry[0] == text), None)
            if entry is None:
                chain.append([text, keep_id, group_size])
            else:
                entry[1] = max({entry[1], keep_id} - {None}, default=None)
                entry[2] += group_size
        yield from ((key, *entry, bucket) for entry in chain)

"""Suffix-array deduplication: remove every passage that occurs earlier in the corpus.

A *window* is the ``min_bytes`` bytes starting at a given position of a text. A byte is removed if it
lies in a window that also occurs earlier in the corpus. Equal windows are adjacent in the suffix
array, which is sharded because a single array would be eight times the size of the corpus:

1. A window's *anchor* is its minimizer (the substring with the smallest hash), so equal windows have
   the same anchor at the same offset. Consecutive windows usually share one, forming a *segment*.
2. Anchors are counted across the corpus. A segment whose anchor occurs once has no duplicates and is
   pruned. The rest are partitioned by anchor. To avoid skew, the windows of a hot (very frequent)
   anchor are partitioned by their own hash instead.
3. Each shard sorts its suffixes with :func:`~opslens.llm.suffix_sort.rank_suffixes` and reports all
   but the first occurrence of each rank. Exact duplicate segments are resolved without sorting.

Hashes are only used for partitioning: a window is removed only if it equals another byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, length

from opslens.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_starts,
    slices_by_weight,
    unpack,
    rebatch_by_key,
)
from opslens.llm.blocks import BLOCK_BYTES, CountLookup, TextBlocks
from opslens.llm.documents import doc_id, text_bytes
from opslens.llm.suffix_sort import rank_suffixes
from opslens.storage import materialize

HOT_ANCHOR_COUNT = 8192
WINDOWS_PER_SCAN = 1 << 15
WINDOWS_PER_SORT = 1 << 17
SEGMENT_BYTES_PER_BATCH = 4 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# ``start`` is relative to the block. A segment with null ``text`` is a known duplicate.
_SEGMENTS_SCHEMA = (
    "shard long, doc_id long, block long, start long, n_windows long, text binary"
)
_SEGMENT_COLUMNS = [column.split()[0] for column in _SEGMENTS_SCHEMA.split(",")]
_REPEATS_SCHEMA = "block long, start long, n_windows long"
_CLEANED_SCHEMA = """
    doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary
"""


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    hot_anchor_count: int = HOT_ANCHOR_COUNT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept_bytes`` of each document.

    Occurrences are ordered by ``doc_id``, then by position in the document. Windows may overlap but
    never cross documents, and are matched against the original input. Spans are maximal, ascending
    and half-open. They use UTF-8 byte offsets and may split a multi-byte character.

    Texts shorter than a window and rows with a null ``doc_id`` pass through unchanged and are
    excluded from matching. Otherwise, rows with the same ``doc_id`` and text count as one document,
    and different texts sharing a ``doc_id`` are ordered arbitrarily but deterministically. Other
    columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    is_eligible = col("doc_id").isNotNull() & (length(text_bytes()) >= min_bytes)
    blocks = TextBlocks(docs.filter(is_eligible), block_bytes)

    def get_anchor_hashes(block: pa.Table) -> np.ndarray:
        return _split_into_segments(*unpack(block["text"], np.uint8), min_bytes)[0]

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shards in rebatch_by_key(batches, "shard"):
            yield from _find_repeated_windows(shards, min_bytes)

    find_candidates = partial(
        _find_candidate_segments, width=min_bytes, hot_count=hot_anchor_count
    )
    repeats_df = (
        blocks.apply_with_counts(get_anchor_hashes, find_candidates, _SEGMENTS_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "block", "start")
        .mapInArrow(find_partition_repeats, _REPEATS_SCHEMA)
    )
    cleaned_df = blocks.apply_with(
        repeats_df, partial(_remove_repeated_spans, width=min_bytes), _CLEANED_SCHEMA
    )
    duplicates_df = blocks.documents.filter("doc_id > first_id").distinct()
    duplicates_df = materialize(duplicates_df, "copies").selectExpr(
        "doc_id", "n_bytes", "array(struct(0L AS start, n_bytes AS end))", "binary('')"
    )
    passthrough_df = docs.filter(~is_eligible)
    passthrough_df = passthrough_df.select(
        doc_id(), length(text_bytes()), array(), text_bytes()
    )
    return cleaned_df.union(duplicates_df).union(passthrough_df)


def _split_into_segments(
    text: np.ndarray, doc_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, start offset and window count of each segment in a block."""
    scan_offsets = range(0, len(text) - width + 1, WINDOWS_PER_SCAN)
    hashes, anchors, starts = map(
        np.concatenate, zip(*(_scan_anchors(text, pos, width) for pos in scan_offsets))
    )
    unique_idx = run_starts(anchors)
    hashes = hashes[unique_idx]
    anchors = anchors[unique_idx]
    starts = starts[unique_idx]
    stops = np.append(starts[1:], len(text))

    doc_idx = np.searchsorted(doc_offsets, anchors, side="right") - 1
    starts = np.maximum(starts, doc_offsets[doc_idx])
    n_windows = np.minimum(stops, doc_offsets[doc_idx + 1] - width + 1) - starts
    has_windows = n_windows > 0
    return hashes[has_windows], starts[has_windows], n_windows[has_windows]


def _scan_anchors(
    text: np.ndarray, offset: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, position and first window of each anchor in the chunk at ``offset``."""
    chunk = text[offset : offset + WINDOWS_PER_SCAN + width - 1]
    hashes = _mix_hashes(
        np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)) * _HASH_MULTIPLIER
    )
    span = 8
    while 2 * span <= width // 3:
        hashes = _mix_hashes(
            (hashes[:-span] * _HASH_MULTIPLIER + hashes[span:]) * _HASH_MULTIPLIER
        )
        span *= 2

    # Store the position in the low bits so the sliding minimum picks the leftmost smallest hash.
    position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    n_covered, hashes_per_window = 1, width - span + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    starts = run_starts(minimizers)
    anchors = (minimizers[starts] & position_mask).astype(np.int64)
    return (
        _mix_hashes(hashes[anchors] * _HASH_MULTIPLIER),
        offset + anchors,
        offset + starts,
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> 32
    return hashes


def _find_candidate_segments(
    block: pa.Table, counts_of: CountLookup, width: int, hot_count: int
) -> pa.Table:
    """Return the segments of a block that may contain duplicates, with their shard keys.

    Duplicates within the block are resolved map-side, so a frequent passage cannot skew a shard.
    """
    text, doc_offsets = unpack(block["text"], np.uint8)
    block_id = block["block"][0]
    doc_ids = block["first_id"].to_numpy()
    anchor_hashes, starts, n_windows = _split_into_segments(text, doc_offsets, width)
    anchor_counts = counts_of(anchor_hashes)
    outputs, repeats = [], [(starts[:0], starts[:0])]

    def lookup_doc_ids(positions: np.ndarray) -> np.ndarray:
        return doc_ids[np.searchsorted(doc_offsets, positions, side="right") - 1]

    def emit(
        shard_keys: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        texts: pa.Array,
    ) -> None:
        columns = [
            shard_keys.view(np.int64),
            lookup_doc_ids(positions),
            pa.repeat(block_id, len(positions)),
        ]
        outputs.append(
            pa.table([*columns, positions, lengths, texts], _SEGMENT_COLUMNS)
        )

    def deduplicate(
        positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        texts = _substrings(text, positions, lengths + width - 1)
        is_first = _is_first_occurrence(texts)
        repeats.append((positions[~is_first], (positions + lengths)[~is_first]))
        return is_first, texts.filter(is_first)

    candidates = np.flatnonzero(anchor_counts > 1)
    candidates = candidates[
        np.argsort(lookup_doc_ids(starts[candidates]), kind="stable")
    ]
    for batch_slice in slices_by_weight(
        n_windows[candidates] + width, SEGMENT_BYTES_PER_BATCH
    ):
        is_first, texts = deduplicate(
            starts[candidates[batch_slice]], n_windows[candidates[batch_slice]]
        )
        unique_idx = candidates[batch_slice][is_first]
        is_hot = anchor_counts[unique_idx] > hot_count
        cold_idx = unique_idx[~is_hot]
        hot_idx = unique_idx[is_hot]
        emit(
            anchor_hashes[cold_idx],
            starts[cold_idx],
            n_windows[cold_idx],
            texts.filter(~is_hot),
        )

        window_starts = concat_ranges(starts[hot_idx], n_windows[hot_idx])
        is_first, texts = deduplicate(window_starts, np.ones_like(window_starts))
        shard_keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, texts.to_pylist()), np.uint64
        )
        emit(shard_keys, window_starts[is_first], np.ones(len(texts), np.int64), texts)

    repeat_starts, repeat_stops = _merge_intervals(*map(np.concatenate, zip(*repeats)))
    synthetic_keys = repeat_starts + (block_id.as_py() << 32)
    emit(
        synthetic_keys,
        repeat_starts,
        repeat_stops - repeat_starts,
        pa.nulls(len(repeat_starts), pa.binary()),
    )
    return pa.concat_tables(outputs)


def _find_repeated_windows(segments: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows. Expects complete shards with segments in corpus order."""
    is_first = segments["text"].is_valid().to_numpy() & _is_first_occurrence(
        segments["text"]
    )
    yield from segments.select(["block", "start", "n_windows"]).filter(
        ~is_first
    ).to_batches()

    segments = segments.filter(is_first)
    shard_offsets = np.append(run_starts(segments["shard"].to_numpy()), len(segments))
    shard_sizes = np.diff(shard_offsets)
    # Skip single-segment shards: each window has the anchor at a different offset, so all differ.
    segments = segments.filter(np.repeat(shard_sizes > 1, shard_sizes))
    shard_offsets = lengths_to_offsets(shard_sizes[shard_sizes > 1])
    windows_per_shard = np.diff(
        lengths_to_offsets(segments["n_windows"].to_numpy())[shard_offsets]
    )
    for batch_slice in slices_by_weight(windows_per_shard, WINDOWS_PER_SORT):
        shards = segments[
            shard_offsets[batch_slice.start] : shard_offsets[batch_slice.stop]
        ]
        yield _find_repeats_by_suffix_sort(
            shards, windows_per_shard[batch_slice], width
        )


def _find_repeats_by_suffix_sort(
    segments: pa.Table, windows_per_shard: np.ndarray, width: int
) -> pa.RecordBatch:
    text, segment_offsets = unpack(segments["text"], np.uint8)
    positions = concat_ranges(segment_offsets[:-1], segments["n_windows"].to_numpy())
    shard_ranks = np.repeat(
        lengths_to_offsets(windows_per_shard)[:-1], windows_per_shard
    )
    ranks = rank_suffixes(text, positions, shard_ranks, width)

    first_positions = np.full(len(positions), len(text))
    np.minimum.at(first_positions, ranks, positions)
    repeat_positions = positions[positions > first_positions[ranks]]
    starts, stops = _merge_intervals(repeat_positions, repeat_positions + 1)
    rows = np.searchsorted(segment_offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "block": segments["block"].to_numpy()[rows],
            "start": segments["start"].to_numpy()[rows]
            + starts
            - segment_offsets[rows],
            "n_windows": stops - starts,
        }
    )


def _remove_repeated_spans(block: pa.Table, repeats: pa.Table, width: int) -> pa.Table:
    """Remove the bytes covered by repeated windows from each document in a block."""
    text, doc_offsets = unpack(block["text"], np.uint8)
    starts = repeats["start"].to_numpy()
    stops = starts + repeats["n_windows"].to_numpy() + width - 1

    # Add a one-byte gap between documents so spans do not merge across document boundaries.
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    starts, stops = _merge_intervals(starts + doc_idx, stops + doc_idx)
    doc_idx = (
        np.searchsorted(doc_offsets + np.arange(len(doc_offsets)), starts, side="right")
        - 1
    )
    starts, stops = starts - doc_idx, stops - doc_idx

    span_offsets = np.searchsorted(doc_idx, np.arange(len(doc_offsets)))
    spans = {
        "start": starts - doc_offsets[doc_idx],
        "end": stops - doc_offsets[doc_idx],
    }
    output_offsets = doc_offsets - lengths_to_offsets(stops - starts)[span_offsets]
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(text)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return pa.table(
        {
            "doc_id": block["first_id"],
            "n_bytes": np.diff(doc_offsets),
            "removed": pa.ListArray.from_arrays(
                span_offsets, pa.record_batch(spans).to_struct_array()
            ),
            "kept_bytes": pack(text[keep_mask], output_offsets[:-1]),
        }
    )


def _substrings(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    batch_slices = slices_by_weight(lengths, 1 << 18)
    chunks = [text[concat_ranges(starts[s], lengths[s])] for s in batch_slices]
    return pack(np.concatenate([text[:0], *chunks]), lengths_to_offsets(lengths)[:-1])


def _is_first_occurrence(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each distinct text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    codes = pc.dictionary_encode(texts, null_encoding="encode").indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        stops[:-1][has_gap], stops[-1:]
    )

"""Arrow and NumPy helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

OUTPUT_ROWS = 10_000
OUTPUT_BYTES = 8 << 20


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 1024).columns)
            )


def to_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches that are bounded in their number of rows and in their text."""

    def batch(held: list[Sequence]) -> pa.RecordBatch:
        columns = [
            pa.array(cells, field.type) for cells, field in zip(zip(*held), schema)
        ]
        return pa.record_batch(columns, schema=schema)

    texts = [
        n for n, field in enumerate(schema) if field.type in (pa.string(), pa.binary())
    ]
    held, size = [], 0
    for row in rows:
        held.append(row)
        for n in texts:
            size += len(row[n] or "")
        if len(held) >= OUTPUT_ROWS or size >= OUTPUT_BYTES:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches that are sorted by ``key``, recut so that no key is divided between two."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = run_starts(batch[key].to_numpy())[-1]
        if last_group:
            yield pa.Table.from_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.Table.from_batches(held)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive items of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + length - 1`` for each pair in turn."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than ``limit`` plus their last item."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for the numbers from each of ``starts`` up to the next."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary column, and the offsets of each row's numbers among them."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize

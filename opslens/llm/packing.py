"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention over a piece of ``n`` tokens costs about ``n + n^2 / d``, so two full sequences can take
very different times, and the slowest becomes the straggler of a training step. Pieces are therefore
assigned greedily, longest first, each to the lowest-cost sequence with enough remaining capacity.

Packing runs on pools of consecutive documents inside the task that reads them. It needs no shuffle,
preserves the order of a mixed corpus across pools, and leaves less than one sequence of padding per
pool.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, make_valid_utf8, substr

from opslens.llm.arrays import lengths_to_offsets, pack, run_starts, slices_by_weight
from opslens.llm.documents import doc_id, text_or_empty
from opslens.llm.frames import broadcast_with_code
from opslens.llm.tokens import TOKEN_DTYPE, Encoder

SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, cost double, token_ids binary,
    pieces array<struct<
        doc_id: long, row_id: long, start: long, length: long, doc_tokens: long, offset: long
    >>
"""
SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        end_id: The end-of-document token id, appended to every document.
        break_even_tokens: The piece length at which attention costs as much as the other layers;
            about six times the model's hidden size.
        pool_bytes: The number of text bytes packed together, which bounds per-task memory.
    """

    end_id: int
    max_tokens: int = 2048
    break_even_tokens: int = 4608
    pool_bytes: int = 12 << 20

    def cost(self, length):
        return length + length * length / self.break_even_tokens


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig
) -> DataFrame:
    """Tokenize and pack documents, returning one :data:`SEQUENCES_SCHEMA` row per sequence.

    ``token_ids`` holds little-endian unsigned 32-bit ids and is not padded to ``max_tokens``. Each
    piece maps ``length`` tokens, from index ``start`` of a document of ``doc_tokens`` tokens, to
    ``offset`` in the sequence. Every token belongs to exactly one piece.

    Null or empty text yields only the end token. Every row is packed, including duplicates and rows
    with a null ``doc_id``; ``row_id`` distinguishes them. ``row_id`` and ``sequence_id`` start at
    zero within each input partition and carry the partition id in their upper 32 bits, so the
    output is deterministic for the same input files. Other columns are ignored.
    """
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row_id = next_seq_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).to_numpy()
            for pool_slice in slices_by_weight(text_sizes, config.pool_bytes):
                pool = batch[pool_slice]
                sequences = _pack_pool(
                    pool, encoder.value, config, next_row_id, next_seq_id
                )
                next_row_id = next_row_id + len(pool)
                next_seq_id = next_seq_id + len(sequences)
                yield from sequences.to_batches(SEQUENCES_PER_BATCH)
                pa.default_memory_pool().release_unused()

    texts_df = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    return texts_df.mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    pieces_df = sequences_df.select("sequence_id", "token_ids", inline("pieces"))
    byte_pos = col("offset") * TOKEN_DTYPE.itemsize + 1
    n_bytes = col("length") * TOKEN_DTYPE.itemsize
    return pieces_df.withColumn("token_ids", substr("token_ids", byte_pos, n_bytes))


def plan_pieces(
    doc_tokens: list[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Return ``(sequence, offset, document, start, length)`` pieces, using the fewest sequences.

    Long documents are first split into full sequences. A piece that fits in no sequence is split to
    fill the largest gap, and its remainder is requeued.
    """
    capacity = config.max_tokens
    pieces, pending = [], []
    for doc_idx, n_tokens in enumerate(doc_tokens):
        remainder = n_tokens % capacity
        for start in range(0, n_tokens - remainder, capacity):
            pieces.append((len(pieces), 0, doc_idx, start, capacity))
        if remainder:
            pending.append((-remainder, doc_idx, n_tokens - remainder))
    heapq.heapify(pending)

    # Piece lengths never increase, so a sequence stays in space_heap until the pieces fit again.
    n_sequences = -(-sum(doc_tokens) // capacity)
    space_heap = [
        (-capacity, 0.0, seq_idx) for seq_idx in range(len(pieces), n_sequences)
    ]
    cost_heap: list[tuple[float, int, int]] = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, -neg_free_space))
        cost, seq_idx, free_space = heapq.heappop(cost_heap)
        length = min(-neg_length, free_space)
        pieces.append((seq_idx, capacity - free_space, doc_idx, start, length))
        if length < free_space:
            heapq.heappush(
                space_heap, (length - free_space, cost + config.cost(length), seq_idx)
            )
        elif length < -neg_length:
            heapq.heappush(pending, (neg_length + length, doc_idx, start + length))
    return sorted(pieces)


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: Encoder,
    config: PackingConfig,
    first_row_id: int,
    first_seq_id: int,
) -> pa.Table:
    token_ids, counts = encoder.encode(pool["text"])
    token_ids, doc_tokens = np.insert(
        token_ids, np.cumsum(counts), config.end_id
    ), counts + np.int64(1)
    plan = np.array(plan_pieces(doc_tokens.tolist(), config), np.int64)
    seq_idx, offset, doc_idx, start, length = np.ascontiguousarray(plan.T)

    source_offsets = lengths_to_offsets(doc_tokens)[doc_idx] + start
    packed_ids = np.concatenate(
        [token_ids[pos : pos + n] for pos, n in zip(source_offsets, length)]
    )
    first_piece_idx = run_starts(seq_idx)
    fields = {
        "doc_id": pool["doc_id"].take(doc_idx),
        "row_id": first_row_id + doc_idx,
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "offset": offset,
    }
    pieces = pa.record_batch(fields).to_struct_array()
    return pa.table(
        {
            "sequence_id": first_seq_id + seq_idx[first_piece_idx],
            "n_tokens": np.add.reduceat(length, first_piece_idx),
            "cost": np.add.reduceat(config.cost(length), first_piece_idx),
            "token_ids": pack(packed_ids, lengths_to_offsets(length)[first_piece_idx]),
            "pieces": pa.ListArray.from_arrays(
                np.append(first_piece_idx, len(plan)), pieces
            ),
        }
    )

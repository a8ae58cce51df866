"""Tests that sequence packing preserves each document's tokens exactly."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from opslens.llm import tokens
from opslens.llm.packing import (
    PackingConfig,
    pack_documents,
    explode_pieces,
    plan_pieces,
)
from opslens.llm.queries import TOKENIZER_FILE, production_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    generate_text,
    create_texts_df,
)
from tests.support import collect_sorted

TOKENIZER_EDGE_CASES = [
    "It's 12ΣΑΣ é ́x",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "İi\x85j\x1fk 's",
]


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=60), st.integers(1, 32))
def test_plan_assigns_each_token_once_and_minimizes_sequence_count(lengths, capacity):
    by_sequence = defaultdict(list)
    by_document = defaultdict(list)
    for sequence, offset, document, start, length in plan_pieces(
        lengths, PackingConfig(1, capacity)
    ):
        by_sequence[sequence] += range(offset, offset + length)
        by_document[document] += range(start, start + length)
    assert sorted(by_sequence) == list(range(-(-sum(lengths) // capacity)))
    assert all(
        offsets == list(range(len(offsets)))[:capacity]
        for offsets in by_sequence.values()
    )
    assert [sorted(by_document[n]) for n in range(len(lengths))] == [
        [*range(n)] for n in lengths
    ]


def test_assigns_piece_to_lowest_cost_sequence_not_least_full():
    config = PackingConfig(end_id=1, max_tokens=12, break_even_tokens=1)
    pieces = plan_pieces([7, 4, 4, 3], config)
    sequence_by_doc = {document: sequence for sequence, _, document, *_ in pieces}
    assert (
        sequence_by_doc[3]
        == sequence_by_doc[1]
        == sequence_by_doc[2]
        != sequence_by_doc[0]
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 40)
    rng = random.Random(0)
    encoder = tokens.Encoder(tokenizer_file(name))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for texts in (
        [""],
        [*EDGE_CASE_TEXTS[1:], *TOKENIZER_EDGE_CASES],
        [generate_text(rng, 3000)],
        [generate_text(rng, 90), *TOKENIZER_EDGE_CASES],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_encoder_matches_tokenizer_on_random_characters():
    rng = random.Random(0)
    encoder = tokens.Encoder(tokenizer_file())
    characters = [*"asT'.,!?  \n" * 40, *map(chr, range(0x310)), "<|endoftext|>"]
    texts = ["".join(rng.choices(characters, k=12)) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encodings = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert counts.tolist() == [len(encoding.ids) for encoding in encodings]
    assert ids.tolist() == [token for encoding in encodings for token in encoding.ids]


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rng = random.Random(1)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *TOKENIZER_EDGE_CASES,
            *(generate_text(rng, n) for n in (*range(1, 400, 7), 30_000)),
        ]
    )
    rows += [rows[5], (None, "no id")]
    docs = create_texts_df(spark, rows).withColumn("offset", lit("x"))
    sequences_df = pack_documents(
        docs, tokenizer_file(), PackingConfig(1, 128, pool_bytes=20_000)
    ).cache()

    reconstructed = defaultdict(list)
    for piece in explode_pieces(sequences_df).orderBy("row_id", "start").collect():
        ids = reconstructed[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert piece.start == len(ids)
        ids += np.frombuffer(piece.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for n, t in rows
    ]
    actual = [(key[1], ids) for key, ids in reconstructed.items()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(key[2] == len(ids) for key, ids in reconstructed.items())

    sequence_rows = sequences_df.collect()
    assert len({row.sequence_id for row in sequence_rows}) == len(sequence_rows)
    for row in sequence_rows:
        bounds = [0, *accumulate(piece.length for piece in row.pieces)]
        assert [piece.offset for piece in row.pieces] == bounds[:-1]
        assert bounds[-1] == row.n_tokens == len(row.token_ids) // 4 <= 128
    assert sum(row.n_tokens for row in sequence_rows) > 0.99 * 128 * len(sequence_rows)


def test_production_pieces_include_token_id_checksum(spark):
    pieces_df = production_pieces(create_texts_df(spark, [(7, None)]))
    expected = (7, 0, 1, zlib.crc32(b"\x01\0\0\0"), 1, 0)
    assert collect_sorted(pieces_df.drop("sequence_id", "row_id", "token_ids")) == [
        expected
    ]

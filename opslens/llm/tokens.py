"""Encode texts as token ids using a ``tokenizers`` vocabulary."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from opslens.llm.arrays import lengths_to_offsets, concat_ranges

MAX_REMEMBERED_WORDS = 1_500_000
WORDS_PER_CALL = 512
WORDS_PER_GATHER = 1 << 16
TOKEN_DTYPE = np.dtype("<u4")

_LATIN_WORD_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,:;!?]*)$"

# The fast path is used only if it produces the same ids as the full tokenizer for this text.
_PROBE_TEXT = (
    " The cat's  2 hats,\tOF the\n\nÉté!? (and\r\nso\von)\f. Unheardofness... "
)


class EncodedBatch(NamedTuple):
    """The concatenated token ids of a batch of texts, with the token count of each text."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, id_lists: list[list[int]]) -> EncodedBatch:
        ids = np.array([token_id for ids in id_lists for token_id in ids], TOKEN_DTYPE)
        return cls(ids, np.array([len(ids) for ids in id_lists], np.int32))

    @classmethod
    def joined(cls, batches: list[EncodedBatch]) -> EncodedBatch:
        return cls(*map(np.concatenate, zip(cls.of([]), *batches)))

    def take(self, indices: np.ndarray) -> EncodedBatch:
        offsets = lengths_to_offsets(self.lengths)
        lengths = self.lengths[indices]
        ids = np.empty(lengths.sum(), TOKEN_DTYPE)
        write_offset = 0
        for start in range(0, len(indices), WORDS_PER_GATHER):
            chunk = slice(start, start + WORDS_PER_GATHER)
            gathered = self.ids[concat_ranges(offsets[indices[chunk]], lengths[chunk])]
            ids[write_offset : write_offset + len(gathered)] = gathered
            write_offset += len(gathered)
        return EncodedBatch(ids, lengths)


class Encoder:
    """A text encoder that caches the token ids of each distinct word if the tokenizer allows it.

    Broadcast the encoder so that workers reuse their cache across tasks. Its serialized size is
    that of the vocabulary file, which only needs to exist on the submitting machine.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._words = pa.array([], pa.string())
        self._encoded = EncodedBatch.of([])

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode ``texts`` without adding special tokens. The input must not contain nulls."""
        return self._fastest_right_way(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fastest_right_way(self) -> Callable[[pa.Array], EncodedBatch]:
        probe = pa.array([_PROBE_TEXT])
        supports_fast_path = np.array_equal(
            self._by_stems(probe).ids, self._whole(probe).ids
        )
        return self._by_stems if supports_fast_path else self._whole

    def _whole(self, texts: pa.Array) -> EncodedBatch:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return EncodedBatch.joined(
            [EncodedBatch.of([encoding.ids]) for encoding in encodings]
        )

    def _by_stems(self, texts: pa.Array) -> EncodedBatch:
        """Encode by word, for uncased tokenizers that ignore whitespace and split on punctuation."""
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_normalize_words(words), self._remembered),
        )

    def _remembered(self, words: pa.Array) -> EncodedBatch:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            self._words = self._words[:MAX_REMEMBERED_WORDS]
            self._encoded = self._encoded.take(np.arange(MAX_REMEMBERED_WORDS))
        # This argument order builds the hash table over the smaller of the two arrays.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        is_ascii_lower = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (is_ascii_lower, self._bare_words),
            (~is_ascii_lower, self._any_words),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses], new_words = len(self._words) + np.arange(
                len(misses)
            ), words.take(misses)
            batches = (
                new_words.slice(start, WORDS_PER_CALL)
                for start in range(0, len(misses), WORDS_PER_CALL)
            )
            encoded = [encode(batch.to_pylist()) for batch in batches]
            self._encoded = EncodedBatch.joined([self._encoded, *encoded])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._encoded.take(cache_indices)

    def _bare_words(self, words: list[str]) -> EncodedBatch:
        """Encode a-z words, skipping normalization and pre-tokenization, which dominate runtime."""
        tokenize = self._tokenizer.model.tokenize
        return EncodedBatch.of(
            [[token.id for token in tokenize(word)] for word in words]
        )

    def _any_words(self, words: list[str]) -> EncodedBatch:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
        return EncodedBatch(
            np.array(encoded.ids, TOKEN_DTYPE), lengths.astype(np.int32)
        )


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], EncodedBatch]
) -> EncodedBatch:
    word_lists = pc.ascii_split_whitespace(texts)
    dict_array = word_lists.flatten().dictionary_encode()
    encoded = encode_distinct(dict_array.dictionary).take(dict_array.indices.to_numpy())
    word_offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return EncodedBatch(
        encoded.ids, np.diff(lengths_to_offsets(encoded.lengths)[word_offsets])
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` so that variants of a word share one cache entry."""
    stems, punctuation = pc.extract_regex(words, _LATIN_WORD_PATTERN).flatten()
    return pc.coalesce(
        pc.binary_join_element_wise(pc.ascii_lower(stems), punctuation, " "), words
    )

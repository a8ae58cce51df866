"""Exact Jaccard similarity join of two bounded lists of sets, run within a single task.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Posting lists are grouped into blocks by set size and sorted by position, so a block scan
stops at the first entry that fails the positional filter. A set's overlaps are computed
incrementally from those of a very similar set by adjusting for the few tokens that differ.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from opslens.llm.arrays import concat_ranges


class TokenSet(NamedTuple):
    """A set of tokens sorted in the global token order, rarest first.

    Tokens unique to this set sort first. They are omitted from ``shared`` but counted in ``size``.
    """

    size: int
    shared: np.ndarray

    def prefix(self, threshold: Fraction) -> np.ndarray:
        """Return the shared prefix-filter tokens; every similar set has one in its own prefix."""
        min_overlap = -(-self.size * threshold.numerator // threshold.denominator)
        return self.shared[: max(0, len(self.shared) - min_overlap + 1)]

    def placed_prefix(self, threshold: Fraction) -> Iterator[tuple[int, int]]:
        return enumerate(self.prefix(threshold).tolist(), self.size - len(self.shared))


def find_similar_sets(
    probes: Sequence[TokenSet], indexed: Sequence[TokenSet], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index with the indices of the sets that meet the similarity threshold.

    In a self-join (``probes is indexed``), a probe only matches earlier sets, so each pair is
    emitted once.
    """
    index = _PositionalPrefixIndex(indexed, threshold)
    overlaps = _IncrementalOverlapCounter(indexed)
    sizes = np.array([token_set.size for token_set in indexed])
    for probe_idx, probe in enumerate(probes):
        candidates = index.candidates(probe)
        if probes is indexed:
            candidates = candidates[candidates < probe_idx]
        if len(candidates):
            min_overlap = min_required_overlap(
                probe.size + sizes[candidates], threshold
            )
            yield probe_idx, candidates[
                overlaps.of(probe.shared)[candidates] >= min_overlap
            ]


def min_required_overlap(size_sum, threshold: Fraction):
    """Return the minimum overlap for two sets of combined size ``size_sum`` to meet the threshold."""
    return -(
        -size_sum * threshold.numerator // (threshold.numerator + threshold.denominator)
    )


class _PositionalPrefixIndex:
    """Inverted index keyed by prefix token and set size, with postings sorted by token position."""

    def __init__(self, sets: Sequence[TokenSet], threshold: Fraction):
        self._threshold = threshold
        self._lists: dict[int, dict[int, tuple[list[int], list[int]]]] = defaultdict(
            dict
        )
        entries = sorted(
            (position, set_id, token)
            for set_id, token_set in enumerate(sets)
            for position, token in token_set.placed_prefix(threshold)
        )
        for position, set_id, token in entries:
            positions, set_ids = self._lists[token].setdefault(
                sets[set_id].size, ([], [])
            )
            positions.append(position)
            set_ids.append(set_id)

    def candidates(self, probe: TokenSet) -> np.ndarray:
        """Return the indices of the sets that pass the prefix and positional filters."""
        candidate_ids: set[int] = set()
        for position, token in probe.placed_prefix(self._threshold):
            for size, (positions, set_ids) in self._lists.get(token, {}).items():
                min_overlap = min_required_overlap(probe.size + size, self._threshold)
                if probe.size - position >= min_overlap:
                    candidate_ids.update(
                        set_ids[: bisect_right(positions, size - min_overlap)]
                    )
        return np.fromiter(candidate_ids, np.int64, len(candidate_ids))


class _IncrementalOverlapCounter:
    """Counts exact overlaps with all indexed sets, updating the previous result when cheaper."""

    def __init__(self, sets: Sequence[TokenSet]):
        tokens = np.concatenate([token_set.shared for token_set in sets])
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._owners = np.repeat(
            np.arange(len(sets)), [len(token_set.shared) for token_set in sets]
        )[order]
        self._answered = tokens[:0]
        self._answer = np.zeros(len(sets), np.int64)

    def of(self, tokens: np.ndarray) -> np.ndarray:
        added = np.setdiff1d(tokens, self._answered, assume_unique=True)
        removed = np.setdiff1d(self._answered, tokens, assume_unique=True)
        if len(added) + len(removed) < len(tokens):
            self._answer = self._answer + self._counted(added) - self._counted(removed)
        else:
            self._answer = self._counted(tokens)
        self._answered = tokens
        return self._answer

    def _counted(self, tokens: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._tokens, tokens)
        lengths = np.searchsorted(self._tokens, tokens, side="right") - starts
        return np.bincount(
            self._owners[concat_ranges(starts, lengths)], minlength=len(self._answer)
        )

"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) on NumPy arrays.

Multikey quicksort is fast when suffixes differ early, but it rescans a long common prefix at every
level. It therefore stops at a shallow depth, and groups that are still tied are sorted with blind
tries, which inspect only the positions where their strings branch.

Both phases are vectorized across all groups. A suffix's *rank* is the number of suffixes known to be
smaller. A group is the set of suffixes with the same rank, and splitting it raises the rank of some.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHALLOW_BYTES = 32
_KEY_BYTES = 8


def rank_suffixes(
    text: np.ndarray, positions: np.ndarray, bucket_ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the suffixes of ``text`` by bucket, then by their first ``depth`` bytes.

    Sorting ``positions`` by the result gives the suffix array, and equal ranks indicate a common
    prefix of ``depth`` bytes. Every suffix must be at least ``depth`` bytes long.

    Args:
        bucket_ranks: For each suffix, the number of suffixes in earlier buckets.
    """
    # Randomize the order: pivots and insertions follow it, so sorted input is the worst case.
    permutation = np.random.default_rng(0).permutation(len(positions))
    positions = positions[permutation]
    ranks = bucket_ranks[permutation].astype(np.int64)
    shallow_depth = min(SHALLOW_BYTES, depth - depth % _KEY_BYTES)
    tied = _multikey_quicksort(text, positions, ranks, shallow_depth)
    if len(tied):
        strings = sliding_window_view(text, depth)[positions[tied]]
        ranks[tied] += _BlindTries(strings, ranks[tied]).ranks_within_groups()
    input_order_ranks = np.empty_like(ranks)
    input_order_ranks[permutation] = ranks
    return input_order_ranks


def _multikey_quicksort(
    text: np.ndarray, positions: np.ndarray, ranks: np.ndarray, max_depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place by the first ``max_depth`` bytes; return the indices still tied.

    Each group is three-way partitioned around a pivot, treating eight bytes as one character. Only
    the partition equal to the pivot advances to the next character.
    """
    active = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if not max_depth or not len(active):
        return active
    characters = np.ndarray(len(text) - _KEY_BYTES + 1, ">u8", text, strides=(1,))
    pivots = np.empty(len(ranks), np.uint64)
    partition_sizes = np.zeros((len(ranks), 3), np.int32)
    depths = np.zeros(len(active), np.int64)
    tied = []
    while len(active):
        groups = ranks[active]
        keys = characters[positions[active] + depths].astype(np.uint64)
        pivots[groups] = keys
        pivot = pivots[groups]
        partitions = (keys >= pivot).astype(np.int64) + (keys > pivot)
        partition_sizes[groups] = 0
        np.add.at(partition_sizes.ravel(), 3 * groups + partitions, np.int32(1))
        sizes = partition_sizes[groups]
        ranks[active] = (
            groups + (partitions > 0) * sizes[:, 0] + (partitions > 1) * sizes[:, 1]
        )
        depths += _KEY_BYTES * (partitions == 1)
        is_tied = partition_sizes.ravel()[3 * groups + partitions] > 1
        tied.append(active[is_tied & (depths == max_depth)])
        is_active = is_tied & (depths < max_depth)
        active = active[is_active]
        depths = depths[is_active]
    return np.concatenate(tied)


class _BlindTries:
    """One binary blind trie per group, built over the rows of ``strings``.

    A node stores only the first bit at which its two subtrees differ. A *slot* holds a node index,
    or ``~row`` for a leaf. Slots ``2n`` and ``2n + 1`` are the children of node ``n``, which is
    created when row ``n`` is inserted. The root slots come after all child slots.
    """

    def __init__(self, strings: np.ndarray, groups: np.ndarray):
        n_rows = len(strings)
        self._no_difference = 8 * strings.shape[1]
        _, first_rows, group_ids = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self._strings = strings
        self._slots = np.concatenate([np.zeros(2 * n_rows, np.int64), ~first_rows])
        self._roots = 2 * n_rows + np.arange(len(first_rows))
        self._branch_bits = np.zeros(n_rows, np.int64)
        self._leaves = np.arange(n_rows)
        rows = np.flatnonzero(first_rows[group_ids] != self._leaves)
        slot_idx = self._roots[group_ids[rows]]
        while len(rows):
            rows, slot_idx = self._insert(rows, slot_idx)

    def ranks_within_groups(self) -> np.ndarray:
        """Return each row's rank in its group: the number of rows in the leaves to its left."""
        n_rows = len(self._strings)
        levels = [self._roots]
        while len(nodes := self._slots[levels[-1]][self._slots[levels[-1]] >= 0]):
            levels.append(np.concatenate([2 * nodes, 2 * nodes + 1]))

        # Both arrays are indexed by slot value: nodes from the start, leaves (negative) from the end.
        subtree_sizes, ranks = np.zeros((2, 2 * n_rows), np.int64)
        np.add.at(subtree_sizes, ~self._leaves, 1)
        for level in reversed(levels[1:]):
            np.add.at(subtree_sizes, level // 2, subtree_sizes[self._slots[level]])
        for level in levels[1:]:
            left_sibling_sizes = subtree_sizes[self._slots[level - 1]] * (level % 2)
            ranks[self._slots[level]] = ranks[level // 2] + left_sibling_sizes
        return ranks[~self._leaves]

    def _insert(
        self, rows: np.ndarray, slot_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert one row per edge that needs splitting; return the remaining rows and their slots."""
        leaves = ~self._slots[
            self._descend(rows, slot_idx, np.full(len(rows), self._no_difference))
        ]
        bits = self._first_difference(rows, leaves)
        is_duplicate = bits == self._no_difference
        self._leaves[rows[is_duplicate]] = leaves[is_duplicate]
        rows = rows[~is_duplicate]
        bits = bits[~is_duplicate]
        slot_idx = self._descend(rows, slot_idx[~is_duplicate], bits)

        edges, insert_idx = np.unique(slot_idx, return_index=True)
        nodes = rows[insert_idx]
        sides = self._bit(rows[insert_idx], bits[insert_idx])
        self._branch_bits[nodes] = bits[insert_idx]
        self._slots[2 * nodes + sides] = ~nodes
        self._slots[2 * nodes + 1 - sides] = self._slots[edges]
        self._slots[edges] = nodes
        return np.delete(rows, insert_idx), np.delete(slot_idx, insert_idx)

    def _descend(
        self, rows: np.ndarray, slot_idx: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Follow each row's bits to a leaf, or to a node that branches at or after ``stop_bits``."""
        slot_idx = slot_idx.copy()
        active = np.arange(len(rows))
        while len(active):
            nodes = self._slots[slot_idx[active]]
            is_active = (nodes >= 0) & (self._branch_bits[nodes] < stop_bits[active])
            active = active[is_active]
            nodes = nodes[is_active]
            slot_idx[active] = 2 * nodes + self._bit(
                rows[active], self._branch_bits[nodes]
            )
        return slot_idx

    def _bit(self, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self._strings[rows, bits >> 3] >> (7 - (bits & 7))) & 1

    def _first_difference(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        byte_idx = (self._strings[rows] != self._strings[other_rows]).argmax(axis=1)
        diff_mask = self._strings[rows, byte_idx] ^ self._strings[other_rows, byte_idx]
        bit_length = np.frexp(diff_mask.astype(np.float32))[1]
        return np.where(diff_mask, 8 * byte_idx + 8 - bit_length, self._no_difference)

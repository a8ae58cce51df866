"""Partition a set similarity join into tasks of bounded size.

Each set is assigned to a *cell*, a block keyed by one of its prefix tokens that near-duplicates
usually share. Two cells are compared only if their prefixes have a token in common. Cells are split
into *tiles*, and each pair of tiles is one task for :mod:`opslens.llm.set_join`. A task returns
link counts per set and a spanning forest, never the matching pairs. Links within the
:mod:`~opslens.llm.cores` of large cells are derived without running these tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, explode, expr, struct

from opslens.llm.components import find_connected_components
from opslens.llm.cores import compute_core_links, find_core_members
from opslens.llm.frames import map_rows, salted_join
from opslens.llm.set_join import TokenSet, find_similar_sets
from opslens.storage import materialize_and_clean_up, materialize

TILE_SETS = 512
TOKENS_PER_TILE_SET = 512
"""A set with more tokens than this counts as multiple sets toward its tile's capacity."""

_LINKS_SCHEMA = "set_id binary, node long, root long, n_links long"


class TiledJoin:
    """A tiled similarity self-join over a table of token sets.

    Results have one row per linked set and task or core, with the ``set_id``, its ``node``, the
    smallest node connected to it in that task or core (``root``), and the total weight of its
    matches there (``n_links``).

    Args:
        sets: One row per ``set_id``, with its ``size``, ``cell``, ``prefix`` and ``shared`` tokens,
            its ``node`` in the similarity graph, and the ``weight`` of a link to it.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, tile_sets: int):
        set_cells = materialize(sets.drop("shared", "weight"), "prefixes")
        self._places = materialize(_merge_cells(set_cells), "cells")
        self._contents = sets.drop("cell", "prefix")
        self._threshold = threshold
        self._tile_sets = tile_sets

    def all_links(self) -> DataFrame:
        """Compute all links, counting each exactly once.

        The core of a multi-tile cell becomes a new cell that needs no self-join.
        """
        large_cells = self._tile_counts(self._places).filter("tiles > 1")
        if large_cells.isEmpty():
            return self._join(self._places, _find_candidate_cell_pairs(self._places))
        cores = materialize_and_clean_up(
            lambda: find_core_members(self._sets_in(large_cells), self._threshold),
            "cores",
        )
        set_cells = self._places.join(
            cores.selectExpr("set_id", "core AS settled"), "set_id", "left"
        )
        return compute_core_links(cores).union(self._unsettled_links(set_cells))

    def spanning_links(self) -> DataFrame:
        """Compute enough links to span every connected component.

        Each tile is first joined with the first tile of its cell. Each resulting component becomes
        a new cell that needs no self-join.
        """
        self_pairs = self._places.selectExpr("cell AS low", "cell AS high").distinct()
        initial_links = self._join(self._places, self_pairs, first_tile_only=True)
        roots = find_connected_components(initial_links.select("node", "root"))
        roots = roots.union(roots.select("root", "root").distinct())
        set_cells = self._places.join(roots, "node", "left")
        set_cells = set_cells.withColumn(
            "settled", expr("IF(root IS NULL, NULL, xxhash64(root))")
        )
        return initial_links.union(self._unsettled_links(set_cells))

    def _unsettled_links(self, set_cells: DataFrame) -> DataFrame:
        """Compute the remaining links, skipping pairs within the same ``settled`` cell."""
        set_cells = materialize(
            set_cells.withColumn("cell", coalesce("settled", "cell")), "cells"
        )
        self_pairs = (
            set_cells.filter("settled IS NULL").select("cell", "cell").distinct()
        )
        return self._join(
            set_cells,
            _find_candidate_cell_pairs(set_cells)
            .filter("low < high")
            .union(self_pairs),
        )

    def _tile_counts(self, set_cells: DataFrame) -> DataFrame:
        required_slots = F.sum(ceil(col("size") / TOKENS_PER_TILE_SET))
        return set_cells.groupBy("cell").agg(
            ceil(required_slots / self._tile_sets).alias("tiles")
        )

    def _sets_in(self, cells: DataFrame) -> DataFrame:
        """Return the sets in ``cells`` with their tokens; ``votes`` flags each cell's first tile."""
        set_cells = self._places.select("set_id", "cell")
        members = salted_join(set_cells, cells, "cell", spread_by="set_id").filter(
            "tiles IS NOT NULL"
        )
        members = members.withColumn(
            "votes", expr("pmod(xxhash64(set_id, cell), tiles) = 0")
        )
        return materialize(members.join(self._contents, "set_id"), "crowds")

    def _join(
        self, set_cells: DataFrame, pairs: DataFrame, first_tile_only: bool = False
    ) -> DataFrame:
        """For each cell pair, probe the tiles of ``low`` with the tiles of ``high``."""
        tile_counts = self._tile_counts(set_cells)
        pairs = pairs.join(tile_counts.toDF("low", "low_tiles"), "low")
        pairs = pairs.join(tile_counts.toDF("high", "high_tiles"), "high")
        join_sides = pairs.selectExpr(
            "*", "stack(2, low, false, high, true) AS (cell, is_probe)"
        )

        low_tile_limit = "1" if first_tile_only else "low_tiles"
        own_tile = "pmod(xxhash64(set_id, cell), IF(is_probe, high_tiles, low_tiles))"
        other_tile = (
            f"explode(sequence(0, IF(is_probe, {low_tile_limit}, high_tiles) - 1))"
        )
        task_assignments = (
            salted_join(
                set_cells.select("set_id", "cell"),
                join_sides,
                "cell",
                spread_by="set_id",
            )
            .filter("low IS NOT NULL")
            .selectExpr("*", f"{own_tile} AS own", f"{other_tile} AS other")
            .withColumn("low_tile", expr("IF(is_probe, other, own)"))
            .withColumn("high_tile", expr("IF(is_probe, own, other)"))
            .withColumn("is_alone", expr("low = high AND low_tile = high_tile"))
            .filter(
                f"low_tile < {low_tile_limit} AND (low < high OR low_tile <= high_tile)"
            )
            .filter("NOT (is_alone AND is_probe)")
            .withColumn("task", array("low", "high", "low_tile", "high_tile"))
            .select("set_id", "task", "is_alone", "is_probe")
        )
        task_inputs = (
            task_assignments.join(self._contents, "set_id")
            .select(
                "task",
                "is_alone",
                "is_probe",
                "set_id",
                "node",
                "weight",
                "size",
                "shared",
            )
            .repartition("task")
            .sortWithinPartitions("task", "is_probe", "size", "set_id")
        )
        links = map_rows(
            task_inputs, partial(_join_tiles, threshold=self._threshold), _LINKS_SCHEMA
        )
        return materialize(links, "links")


def _merge_cells(set_cells: DataFrame) -> DataFrame:
    """Merge each cell into the cell with the most sets for any of its prefix tokens.

    Otherwise the outliers of a large cluster form many small cells, and the whole cluster would
    have to be replicated to each of them.
    """
    postings = set_cells.select(explode("prefix").alias("token"), "cell")
    token_counts = postings.groupBy("token", "cell").count()
    top_cells = token_counts.groupBy("token").agg(
        F.max(struct("count", "cell")).alias("leader")
    )
    merge_targets = (
        token_counts.join(top_cells, "token")
        .groupBy("cell")
        .agg(F.max("leader").alias("leader"))
    )
    with_targets = salted_join(set_cells, merge_targets, "cell", spread_by="set_id")
    return with_targets.withColumn("cell", col("leader.cell")).drop("leader")


def _find_candidate_cell_pairs(set_cells: DataFrame) -> DataFrame:
    """Find cell pairs ``low <= high`` sharing a prefix token; postings are deduplicated by cell."""
    postings = set_cells.select(explode("prefix").alias("token"), "cell").distinct()
    pairs = postings.toDF("token", "low").join(postings.toDF("token", "high"), "token")
    return pairs.filter("low <= high").select("low", "high").distinct()


def _join_tiles(rows: Iterator[tuple], threshold: Fraction) -> Iterator[tuple]:
    for (_, is_self_join), task_rows in groupby(rows, key=lambda row: row[:2]):
        _, _, is_probe, set_ids, nodes, weights, sizes, shared = zip(*task_rows)
        sets = [
            TokenSet(size, np.frombuffer(tokens, np.int64))
            for size, tokens in zip(sizes, shared)
        ]
        probe_offset = 0 if is_self_join else is_probe.count(False)
        indexed, probes = (
            (sets, sets) if is_self_join else (sets[:probe_offset], sets[probe_offset:])
        )
        if len(sets) < 2 or not indexed:
            continue
        weights = np.array(weights)
        n_links = np.zeros(len(sets), np.int64)
        roots = np.array(nodes)
        for probe, matches in find_similar_sets(probes, indexed, threshold):
            probe += probe_offset
            n_links[probe] += weights[matches].sum()
            n_links[matches] += weights[probe]
            if (roots[matches] != roots[probe]).any():
                roots_to_merge = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        for row in np.flatnonzero(n_links):
            yield set_ids[row], nodes[row], int(roots[row]), int(n_links[row])

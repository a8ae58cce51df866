"""Find the core of a near-duplicate cluster, a clique of similar sets, without comparing pairs.

Two sets have a Jaccard similarity of at least ``t`` if and only if their symmetric difference is at
most ``(1 - t) / (1 + t)`` of their combined sizes. By the triangle inequality, that difference is
at most the sum of their differences from a third set. Sets that differ from a common *centre* by at
most that fraction of their own size are therefore all linked, so testing membership takes a single
comparison with the centre.

Any centre produces correct links. A centre representative of the cluster produces a large core.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from opslens.llm.arrays import unpack
from opslens.llm.frames import map_rows, salted_join, with_group_aggregates
from opslens.llm.set_join import TokenSet


def find_core_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``set_id``, ``node``, ``weight`` and ``core`` for the sets near their cell's centre.

    Args:
        sets: Has ``set_id``, ``node``, ``weight``, ``cell``, ``size``, the ``shared`` tokens and
            ``votes``, which must be true for a bounded sample of sets per cell. A cell's centre
            contains the tokens found in a majority of that sample. ``sets`` is read three times.
    """

    def filter_core_members(rows: Iterator[tuple]) -> Iterator[list]:
        for size, shared, centre, *member in rows:
            tokens = TokenSet(size, np.frombuffer(shared, np.int64))
            if is_in_core(tokens, np.frombuffer(centre, np.int64), threshold):
                yield member

    samples = sets.filter("votes").select("cell", "shared").groupBy("cell")
    centres = samples.applyInArrow(_compute_centre, "cell long, centre binary")
    joined = salted_join(sets, centres, "cell", spread_by="set_id").filter(
        "centre IS NOT NULL"
    )
    columns = ("size", "shared", "centre", "set_id", "node", "weight", xxhash64("cell"))
    schema = "set_id binary, node long, weight long, core long"
    return map_rows(joined.select(*columns), filter_core_members, schema)


def compute_core_links(members: DataFrame) -> DataFrame:
    """Return ``set_id``, ``node``, ``root`` and ``n_links`` for each linked core member.

    ``root`` is the smallest node in the core, and ``n_links`` counts the member's links within it.
    """
    df = members.withColumns({"root": col("node"), "total": col("weight")})
    totals = with_group_aggregates(
        df, "core", {"root": F.min, "total": F.sum}, spread_by="set_id"
    )
    links = totals.selectExpr("set_id", "node", "root", "total - weight AS n_links")
    return links.filter("n_links > 0")


def is_in_core(tokens: TokenSet, centre: np.ndarray, threshold: Fraction) -> bool:
    """Return whether a set is close enough to ``centre`` to link to every other core member."""
    overlap = len(np.intersect1d(tokens.shared, centre, assume_unique=True))
    distance = tokens.size + len(centre) - 2 * overlap
    return distance * (1 + threshold) <= tokens.size * (1 - threshold)


def _compute_centre(voters: pa.Table) -> pa.Table:
    tokens, counts = np.unique(
        unpack(voters["shared"], np.int64)[0], return_counts=True
    )
    centre = tokens[2 * counts > len(voters)]
    return pa.table({"cell": voters["cell"][:1], "centre": [centre.tobytes()]})

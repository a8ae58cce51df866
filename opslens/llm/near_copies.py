"""Near-duplicate detection: an exact Jaccard self-join on word shingles, then connected components.

1. Shingles are counted across the corpus and each set is sorted by ascending frequency. Two similar
   sets must share a prefix token, so a text whose prefix tokens are all unique to it has no links.
   This prefix filter prunes most texts; for the rest, only the shared shingles are kept.
2. Texts with the same set size and shared shingles are equivalent: they link to the same other
   texts, so they are collapsed into one set for the join. This handles exact duplicates, and any
   number of pages that fill the same template with unique words.
3. The sets are joined in :mod:`~opslens.llm.tiles`, and the resulting links are merged into
   connected components.

Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.arrays import lengths_to_offsets, run_starts
from opslens.llm.blocks import BLOCK_BYTES, CountLookup, TextBlocks
from opslens.llm.components import find_connected_components
from opslens.llm.frames import salted_join
from opslens.llm.set_join import TokenSet, min_required_overlap
from opslens.llm.tiles import TILE_SETS, TiledJoin
from opslens.storage import materialize_and_clean_up, materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_SCHEMA = """
    digest binary, set_id binary, size long, links_twins boolean,
    cell long, prefix array<long>, shared binary
"""


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    tile_sets: int = TILE_SETS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Each document is represented by its distinct n-grams of ``shingle_words`` words, with A-Z
    lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and ``n_links`` is the number of other rows directly linked to the row.

    Texts with no words have no links. Rows with a null ``doc_id`` have no links and a null
    component. Duplicate rows link to each other, and different texts that share a ``doc_id`` may
    have their components merged. Other columns are ignored.

    Args:
        count_links: Whether to compute ``n_links``, which requires comparing each set outside a
            cluster's core with the whole cluster. If False, the column is omitted and sets already
            known to be connected are not compared, so the cost is roughly linear in cluster size,
            even for large, loosely connected clusters. The components are the same either way.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10_000)
    blocks = TextBlocks(docs, block_bytes)
    texts = blocks.apply_with_counts(
        lambda block: np.concatenate(_shingle_sets(block, shingle_words)),
        partial(
            _build_ordered_sets,
            shingle_words=shingle_words,
            threshold=threshold_fraction,
        ),
        _TEXTS_SCHEMA,
    )
    texts = materialize(texts, "sets")
    set_metadata = texts.drop("prefix", "shared")
    documents = salted_join(
        blocks.documents, set_metadata, "digest", spread_by="doc_id"
    )
    documents = materialize(documents.drop("digest", "n_bytes"), "documents")

    docs_by_set = documents.filter("cell IS NOT NULL AND doc_id IS NOT NULL").groupBy(
        "set_id"
    )
    nodes = docs_by_set.agg(F.min("doc_id").alias("node"), F.count("*").alias("weight"))
    sets = (
        texts.filter("cell IS NOT NULL")
        .drop("digest", "links_twins")
        .dropDuplicates(["set_id"])
    )
    tiled_join = TiledJoin(sets.join(nodes, "set_id"), threshold_fraction, tile_sets)
    links = tiled_join.all_links() if count_links else tiled_join.spanning_links()

    roots = find_connected_components(links.select("node", "root"))
    external_link_counts = links.groupBy("set_id").agg(
        F.sum("n_links").alias("outside_links")
    )
    set_results = nodes.join(roots, "node", "left").join(
        external_link_counts, "set_id", "left"
    )
    is_eligible = "size > 0 AND doc_id IS NOT NULL"
    component_expr = (
        "IF(links_twins OR outside_links > 0, coalesce(root, node), first_id)"
    )
    n_links_expr = "coalesce(outside_links, 0) + IF(links_twins, weight, copies) - 1"
    result = salted_join(
        documents, set_results, "set_id", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        f"IF({is_eligible}, {component_expr}, doc_id) AS component_id",
        f"IF({is_eligible}, {n_links_expr}, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ``doc_id`` in each cluster.

    Rows with a null ``doc_id`` are kept. Rows that share a ``doc_id`` are kept or dropped together.
    """

    def find_duplicate_ids() -> DataFrame:
        clusters = find_near_duplicates(
            docs, shingle_words, threshold, count_links=False
        )
        return clusters.filter("component_id != doc_id").select("doc_id")

    duplicate_ids = materialize_and_clean_up(find_duplicate_ids, "dropped").hint(
        "shuffle_hash"
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    count = len(word_hashes) - width + 1
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + count
        ]
    hashes.sort()
    return hashes[run_starts(hashes)]


def _shingle_sets(block: pa.Table, shingle_words: int) -> list[np.ndarray]:
    return [shingle_set(text, shingle_words) for text in block["text"].to_pylist()]


def _build_ordered_sets(
    block: pa.Table, counts_of: CountLookup, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Return each text's set size, plus the cell, prefix and shared tokens of join candidates."""
    sets = _shingle_sets(block, shingle_words)
    sizes = np.array([len(tokens) for tokens in sets])
    # Bucket counts by powers of four so that tokens in a duplicate cluster get similar ranks.
    counts = counts_of(np.concatenate(sets))
    ranks = np.split(
        (np.frexp(counts - 1)[1] + 1).astype(np.uint8) // 2,
        lengths_to_offsets(sizes)[1:-1],
    )

    set_ids = block["digest"].to_pylist()
    cells, prefixes, shared_tokens = ([None] * len(sets) for _ in range(3))
    n_shared = np.array([np.count_nonzero(rank) for rank in ranks])
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    for row in np.flatnonzero(is_candidate):
        order = np.argsort(ranks[row], kind="stable")[-n_shared[row] :]
        token_set = TokenSet(len(sets[row]), sets[row].view(np.int64)[order])
        prefixes[row], shared_tokens[row] = (
            token_set.prefix(threshold),
            token_set.shared.tobytes(),
        )
        cells[row] = prefixes[row][ranks[row][order[: len(prefixes[row])]].argmax()]
        set_ids[row] = xxhash.xxh3_128_digest(shared_tokens[row], seed=token_set.size)
    return pa.table(
        {
            "digest": block["digest"],
            "set_id": set_ids,
            "size": sizes,
            "links_twins": is_candidate
            & (n_shared >= min_required_overlap(2 * sizes, threshold)),
            "cell": pa.array(cells, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared_tokens, pa.binary()),
        }
    )

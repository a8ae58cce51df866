"""Aggregations and joins over half-open integer ranges ``[from_pos, until_pos)``.

Joining rows to overlapping ranges produces one match for every range that contains a row.
Aggregating the ranges into disjoint intervals first leaves at most one match per row, regardless
of how many ranges overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    when,
)

from opslens.operators.joins import lookup_join
from opslens.operators.per_key import Aggregations, fold_per_key
from opslens.operators.running import with_previous_value
from opslens.storage import materialize

PAGE_BITS = 10
"""Range joins bin positions into aligned pages of size ``2 ** PAGE_BITS``."""
SHORT_RANGE_PAGES = 16


def aggregate_overlapping_ranges(
    ranges_df: DataFrame, keys: Sequence[str], folds: Aggregations
) -> DataFrame:
    """Split each key's ranges into disjoint intervals and aggregate the ranges covering each.

    A key yields fewer than two intervals per range. Empty ranges and null keys yield none.
    ``ranges_df`` is scanned twice, so it should be cached or read directly from a table.

    Ranges are split into aligned blocks whose lengths are powers of two, and identical blocks are
    aggregated with ``folds``. Each interval is then joined to the one block of each length that
    contains its start.
    """
    ranges_df = ranges_df.filter("from_pos < until_pos")
    block_keys = [*keys, "_bits", "_number"]
    blocks_df = materialize(
        fold_per_key(_split_into_aligned_blocks(ranges_df), block_keys, folds), "blocks"
    )
    bounds_df = ranges_df.select(
        *keys, explode(array("from_pos", "until_pos")).alias("_end")
    )
    bounds_df = materialize(bounds_df.distinct(), "ends").withColumn(
        "until_pos", col("_end")
    )
    intervals_df = with_previous_value(
        bounds_df, keys, ["_end"], "until_pos", "from_pos"
    )
    covered_df = _with_block_numbers(intervals_df, "from_pos", blocks_df).join(
        blocks_df, block_keys
    )
    return fold_per_key(covered_df, [*keys, "from_pos", "until_pos"], folds)


def range_join(
    rows: DataFrame,
    ranges_df: DataFrame,
    join_key: str,
    position_col: str,
    *,
    places: DataFrame,
) -> DataFrame:
    """Join each row to every range with the same ``join_key`` that contains its ``position_col``.

    This is an equi-join on pages of positions, so a hot key is spread over many tasks and a row
    is compared only with the ranges that overlap its page.

    ``places`` must contain at least the keys and positions of ``rows``. Pass either ``rows`` or
    its source table, if that is cheaper to read. ``ranges_df`` is scanned several times.
    """
    page = _page_number(position_col).alias("_page")
    range_pages_df = _explode_range_pages(
        ranges_df, places.select(join_key, page).distinct(), join_key
    )
    joined_df = rows.select("*", page).join(
        materialize(range_pages_df, "pages"), ["_page", join_key]
    )
    position = col(position_col)
    return joined_df.filter(
        (position >= col("from_pos")) & (position < col("until_pos"))
    ).drop("_page")


def _split_into_aligned_blocks(ranges_df: DataFrame) -> DataFrame:
    """Explode each range into aligned power-of-two blocks, with at most two of each length."""
    exponents = sequence(lit(0), _bits_to_span("from_pos", "until_pos"))
    start_block = expr(
        "shiftright(from_pos, _bits)"
        " + IF(shiftleft(shiftright(from_pos, _bits), _bits) = from_pos, 0, 1)"
    )
    stop_block = expr("shiftright(until_pos, _bits)")
    # Full blocks merge pairwise into the next size up; only an unpaired block at either end remains.
    unpaired = array(
        when(start_block % 2 != 0, start_block),
        when(stop_block % 2 != 0, stop_block - 1),
    )
    return (
        ranges_df.withColumn("_bits", explode(exponents))
        .filter(start_block < stop_block)
        .withColumn("_number", explode(unpaired))
        .filter("_number IS NOT NULL")
    )


def _explode_range_pages(
    ranges_df: DataFrame, pages_df: DataFrame, join_key: str
) -> DataFrame:
    """Explode each range into one row per ``_page`` that it overlaps.

    A long range is limited to the pages in ``pages_df``. It spans at most two aligned blocks of
    the next power of two above its length. Pages are joined to their block for each block size in
    use, so positions without rows add no cost.
    """
    spans_df = ranges_df.filter("from_pos < until_pos").withColumns(
        {
            "_first": _page_number("from_pos"),
            "_last": _page_number(expr("try_subtract(until_pos, 1)")),
        }
    )
    is_short = col("_last") - col("_first") < SHORT_RANGE_PAGES
    short_pages_df = spans_df.filter(is_short).withColumn(
        "_page", explode(sequence("_first", "_last"))
    )

    long_ranges_df = spans_df.filter(~is_short).withColumn(
        "_bits", _bits_to_span("_first", "_last")
    )
    block_numbers = expr(
        "sequence(shiftright(_first, _bits), shiftright(_last, _bits))"
    )
    block_key = struct(join_key, "_bits", "_number").alias("_block")
    range_blocks_df = long_ranges_df.withColumn(
        "_number", explode(block_numbers)
    ).select(*spans_df.columns, block_key)
    page_blocks_df = _with_block_numbers(pages_df, "_page", long_ranges_df).select(
        "_page", block_key
    )
    long_pages_df = lookup_join(
        page_blocks_df, range_blocks_df, "_block", "inner", spread_by="_page"
    )
    long_pages_df = long_pages_df.filter("_page BETWEEN _first AND _last").drop(
        "_block"
    )
    return short_pages_df.unionByName(long_pages_df).drop("_first", "_last")


def _with_block_numbers(
    rows: DataFrame, position_col: str, blocks_df: DataFrame
) -> DataFrame:
    """Explode rows by the distinct ``_bits`` in ``blocks_df`` (at most 64) and add the block ``_number``."""
    distinct_bits = array(
        *(lit(bits) for (bits,) in blocks_df.select("_bits").distinct().collect())
    )
    exploded_df = rows.withColumn("_bits", explode(distinct_bits.cast("array<int>")))
    return exploded_df.withColumn("_number", expr(f"shiftright({position_col}, _bits)"))


def _bits_to_span(lower_col: str, upper_col: str) -> Column:
    length = col(upper_col).cast("decimal(20)") - col(lower_col)
    return least(ceil(log2(length)), lit(63)).cast("int")


def _page_number(position: Column | str) -> Column:
    return shiftright(position, PAGE_BITS)

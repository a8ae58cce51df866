"""Parser for player season statistics, stored as unquoted CSV with positional columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, greatest, isnull, size, split, when

from opslens.functions.evaluation import compute_once
from opslens.functions.text import integer, is_blank, plain_decimal

# CSV columns, in input order.
TEXT_COLUMNS = ("season", "player", "play_num")
INTEGER_COLUMNS = ("first_court",)
DECIMAL_COLUMNS = ("minutes", "assists", "steals", "blocks", "scores")
SCORE_COLUMNS = TEXT_COLUMNS + INTEGER_COLUMNS + DECIMAL_COLUMNS


def decode_scores(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into nine typed columns and a rejection ``reason`` (null if valid)."""
    raw_cols = {name: get("pieces", index) for index, name in enumerate(SCORE_COLUMNS)}
    typed_df = compute_once(
        lines_df.withColumn("pieces", split("line", ",")),
        piece_count=size("pieces"),
        **{name: raw_cols[name] for name in TEXT_COLUMNS},
        **{name: integer(raw_cols[name], "int") for name in INTEGER_COLUMNS},
        **{name: plain_decimal(raw_cols[name]) for name in DECIMAL_COLUMNS},
    )
    has_invalid_number = greatest(
        *(isnull(name) for name in INTEGER_COLUMNS + DECIMAL_COLUMNS)
    )
    reason = (
        when(is_blank(col("line")), "blank")
        .when(col("piece_count") < len(SCORE_COLUMNS), "too_few_columns")
        .when(has_invalid_number, "bad_number")
    )
    return typed_df.withColumn("reason", reason).drop("pieces", "piece_count")


def valid_scores(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(col("reason").isNull()).select(
        "source_file", *SCORE_COLUMNS
    )


def invalid_lines(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(col("reason").isNotNull()).select(
        "source_file", "line", "reason"
    )

"""Jobs that clean CSV player season statistics and rank the players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    posexplode,
    sort_array,
    struct,
)

from opslens.formats.scores import decode_scores, invalid_lines, valid_scores
from opslens.sinks.declared import SinkDeclaration
from opslens.sinks.files import CSV, FileTable, write_files
from opslens.sources.schemas import FILE_LINES
from opslens.sources.topics import Source

TOP_PLAYERS_CSV = SinkDeclaration("place int, player string, season_count bigint")


def clean_scores(spark: SparkSession, text_source: Source, output: str) -> FileTable:
    """Write valid season statistics as typed, properly quoted CSV and quarantine invalid lines."""
    return write_files(
        _load_valid_scores(spark, text_source, output), f"{output}/scores", CSV
    )


def rank_players(
    spark: SparkSession, text_source: Source, output: str, places: int = 3
) -> FileTable:
    """Write the players with the most seasons as CSV, breaking ties by name in ascending order."""
    scores = _load_valid_scores(spark, text_source, output)
    season_counts = scores.groupBy("player").agg(count("*").alias("season_count"))
    top_n = season_counts.orderBy(desc("season_count"), "player").limit(places)
    sorted_entries = sort_array(
        collect_list(struct(-col("season_count"), *top_n.columns))
    )
    ranked = top_n.agg(posexplode(sorted_entries).alias("index", "entry"))
    top_players = ranked.selectExpr(
        "index + 1 AS place", "entry.player", "entry.season_count"
    )
    return write_files(TOP_PLAYERS_CSV.check(top_players), f"{output}/top_players", CSV)


def _load_valid_scores(
    spark: SparkSession, text_source: Source, output: str
) -> DataFrame:
    decoded = decode_scores(text_source.read(spark, FILE_LINES))
    write_files(invalid_lines(decoded), f"{output}/quarantine")
    return valid_scores(decoded)

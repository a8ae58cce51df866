"""Named queries for player season statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.jobs import scores
from opslens.plans.data import create_output_dir, topic


def score_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed season statistics, read back from the cleaned CSV output."""
    return scores.clean_scores(
        spark, topic(data_dir, "score_lines"), create_output_dir(spark)
    ).read()


def top_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three players with the most seasons, read back from the CSV output."""
    return scores.rank_players(
        spark, topic(data_dir, "score_lines"), create_output_dir(spark)
    ).read()

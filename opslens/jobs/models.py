"""Jobs that train models on the API log and apply saved models to new records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from opslens.models.failures import FailureModel, call_features
from opslens.models.traffic import TrafficBaseline, hourly_calls
from opslens.sinks.files import FileTable, write_files
from opslens.sources.schemas import API_RECORDS
from opslens.sources.topics import Source


def train_traffic_baseline(
    spark: SparkSession, source: Source, days: Sequence[date], model: str
) -> None:
    """Fit an hourly traffic baseline per service on the given days and save it to ``model``."""
    TrafficBaseline.fit(hourly_calls(source.read(spark, API_RECORDS)), days).save(model)


def compare_traffic(
    spark: SparkSession, source: Source, day: date, model: str, output: str
) -> FileTable:
    """Compare a day's hourly call counts per service with a saved baseline and write the result."""
    hourly = hourly_calls(source.read(spark, API_RECORDS))
    return write_files(
        TrafficBaseline.load(spark, model).compare(hourly, day), f"{output}/traffic"
    )


def train_failure_model(spark: SparkSession, source: Source, model: str) -> None:
    """Train a model that predicts call failure probability and save it to ``model``."""
    FailureModel.fit(call_features(source.read(spark, API_RECORDS))).save(model)


def score_calls(
    spark: SparkSession, source: Source, model: str, output: str
) -> FileTable:
    """Score each call with a saved model and write its failure probability."""
    predictions = FailureModel.load(model).score(
        call_features(source.read(spark, API_RECORDS))
    )
    scores = predictions.select("record_id", "is_fail", "fail_probability")
    return write_files(scores, f"{output}/scores")

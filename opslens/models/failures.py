"""Predict the failure probability of an API call from its endpoint, host and response time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, log2

from opslens.formats import logs
from opslens.formats.logs import API_LOG
from opslens.storage import materialize

FEATURES = ("service", "endpoint", "host", "response_band")

HASHED_FEATURES = 2**14
PRIOR_STRENGTH = 4.0
"""The L2 penalty in units of calls. It regularizes rare endpoints and weakens as the data grows."""


def call_features(api_records: DataFrame) -> DataFrame:
    """Extract the :data:`FEATURES` and the ``is_fail`` label for each timestamped call."""
    # Latency buckets double in width, with one boundary at the timeout.
    latency_bucket = floor(
        log2(greatest(logs.response_ms(), lit(1.0)) / logs.TIMEOUT_MS)
    )
    return API_LOG.timed_lines(
        api_records,
        "record_id",
        "shard_pos",
        service=logs.service(),
        endpoint=logs.endpoint(),
        host=logs.host(),
        response_band=latency_bucket.cast("string"),
        is_fail=logs.is_fail(),
    )


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression over the hashed :data:`FEATURES`."""

    stages: PipelineModel

    @classmethod
    def fit(cls, calls: DataFrame, iterations: int = 15) -> FailureModel:
        """Fit the model on the output of :func:`call_features`.

        Calls with identical features and label are first aggregated into one weighted row, so the
        cost of an optimizer iteration does not depend on the size of the log.
        """
        label = col("is_fail").cast("double").alias("label")
        call_counts = calls.groupBy(*FEATURES, label).agg(
            count("*").cast("double").alias("weight")
        )
        # A pseudocount of 0.5 per class keeps the model finite when one class is missing.
        prior = calls.sparkSession.sql(
            "VALUES (0D, 0.5D), (1D, 0.5D) AS prior(label, weight)"
        )
        weighted = call_counts.unionByName(prior, allowMissingColumns=True)
        examples = materialize(weighted.hint("rebalance"), "examples")
        total_weight = examples.agg(F.sum("weight")).first()[0]
        hasher = FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=PRIOR_STRENGTH / total_weight,
            standardization=False,
            maxIter=iterations,
        )
        return cls(Pipeline(stages=[hasher, regression]).fit(examples))

    @classmethod
    def load(cls, path: str) -> FailureModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.stages.save(path)

    def score(self, calls: DataFrame) -> DataFrame:
        """Add ``fail_probability`` to the output of :func:`call_features`."""
        probability = F.round(vector_to_array(col("probability"))[1], 6)
        scored = self.stages.transform(calls)
        return scored.select(*calls.columns, probability.alias("fail_probability"))

"""Predict a breakdown's cause from the preceding telemetry with multinomial logistic regression."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame

from millwright.functions.times import DAY
from millwright.models.condition import (
    RISES,
    condition_before_breakdowns,
    with_feature_vector,
)

TELEMETRY_LOOKBACK = 2 * DAY


def build_cause_samples(health: DataFrame, breakdowns: DataFrame) -> DataFrame:
    """Return one sample with features for each breakdown work order that has recent telemetry."""
    return condition_before_breakdowns(breakdowns, health, TELEMETRY_LOOKBACK)


def train_cause_model(samples: DataFrame, path: str) -> None:
    """Fit the model on samples with a known cause and save it to `path`, which must not exist."""
    training = with_feature_vector(samples.filter("fault_cause IS NOT NULL"), RISES)
    indexer = StringIndexer(inputCol="fault_cause", outputCol="label").fit(training)
    classifier = LogisticRegression(family="multinomial", regParam=0.01, maxIter=50)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_cause", labels=indexer.labels
    )
    PipelineModel([classifier.fit(indexer.transform(training)), label_decoder]).save(
        path
    )


def predict_causes(samples: DataFrame, path: str) -> DataFrame:
    """Add a `predicted_cause` column using the saved model."""
    predictions = PipelineModel.load(path).transform(
        with_feature_vector(samples, RISES)
    )
    return predictions.select(*samples.columns, "predicted_cause")

"""Logistic regression for the probability that a component breaks down in the next few days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.models.condition import (
    RISES,
    STEPS,
    daily_condition,
    with_feature_vector,
)
from millwright.operators.work_orders import label_days

# Different faults affect different signals, so the largest rise is included as its own feature.
FEATURES = (*RISES, *STEPS, f"greatest({', '.join(RISES)})")


def build_risk_samples(health: DataFrame, breakdowns: DataFrame) -> DataFrame:
    """Return one sample per component and day, with its features and `label`."""
    return label_days(daily_condition(health), breakdowns)


def train_risk_model(samples: DataFrame, path: str) -> None:
    """Fit the model and save it to `path`, which must not already exist.

    One all-zero sample per label is added as a prior. This keeps the fit well-defined for a new
    fleet with no breakdowns, and is quickly outweighed by real data.
    """
    zero_features = (f"0D AS {name}" for name in (*RISES, *STEPS))
    prior = samples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "int(id) AS label", *zero_features
    )
    training = with_feature_vector(
        samples.select(*prior.columns).union(prior), FEATURES
    )
    LogisticRegression(regParam=0.01, maxIter=50).fit(training).save(path)


def score_risk(samples: DataFrame, path: str) -> DataFrame:
    """Predict `risk` with the saved model, rounded so that summation order does not affect it."""
    scored = LogisticRegressionModel.load(path).transform(
        with_feature_vector(samples, FEATURES)
    )
    risk = F.round(vector_to_array("probability")[1], 6).alias("risk")
    return scored.select(
        *(name for name in samples.columns if name not in FEATURES), risk
    )

"""Predict whether the next close is higher."""

import datetime as dt
import math
from dataclasses import asdict

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row

from barmill.functions.sql import to_aliased_columns, with_exprs
from barmill.models.inputs import INPUT_COLUMNS
from barmill.models.linear import LinearModel
from barmill.models.registry import ModelRegistry

MODEL_NAME = "direction"
_SCORE_BINS = 2000


def train_direction(inputs: DataFrame, registry: ModelRegistry, cutoff: dt.date) -> int:
    """Fit a logistic regression on the examples whose next bar precedes ``cutoff``, and return its version.

    Logs metrics for the training set and for the test set of examples dated on or after ``cutoff``.
    """
    model = _fit(inputs.filter(inputs["next_time"] < cutoff))
    artifact = {
        "features": INPUT_COLUMNS,
        "cutoff": cutoff.isoformat(),
        "log_odds": asdict(model),
    }
    version = registry.register(MODEL_NAME, artifact)

    period = f"CASE WHEN next_time < DATE '{cutoff}' THEN 'train' WHEN date >= DATE '{cutoff}' THEN 'test' END"
    scored = score_direction(inputs.filter("label IS NOT NULL"), registry, version)
    bins = scored.groupBy(
        *to_aliased_columns(period=period, bin=f"INT(p_up * {_SCORE_BINS})")
    ).agg(
        *to_aliased_columns(
            ups="sum(label)",
            downs="sum(1 - label)",
            squared_error="sum(pow(p_up - label, 2))",
        )
    )
    rows = sorted(bins.collect(), key=lambda row: row.bin)
    metrics = {
        split: _compute_metrics([row for row in rows if row.period == split])
        for split in ("train", "test")
    }
    registry.log_metrics(MODEL_NAME, version, metrics)
    return version


def score_direction(
    inputs: DataFrame, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Add ``p_up``, the registered model's probability that the next close is higher."""
    log_odds = LinearModel(**registry.load(MODEL_NAME, version)["log_odds"])
    return with_exprs(inputs, {"p_up": f"1 / (1 + exp(-{log_odds.sql}))"})


def _fit(train: DataFrame) -> LinearModel:
    positives, negatives = train.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not positives or not negatives:
        return LinearModel(math.log((positives + 1) / (negatives + 1)), {})
    vectors = VectorAssembler(
        inputCols=list(INPUT_COLUMNS), outputCol="features"
    ).transform(train)
    model = LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4).fit(vectors)
    return LinearModel(
        model.intercept, dict(zip(INPUT_COLUMNS, model.coefficients.toArray().tolist()))
    )


def _compute_metrics(bins: list[Row]) -> dict:
    """Compute the Brier score and ROC AUC from bins sorted by ascending score."""
    positives, negatives = np.array(
        [[row.ups for row in bins], [row.downs for row in bins]], dtype=float
    )
    num_examples = int(positives.sum() + negatives.sum())
    num_pairs = positives.sum() * negatives.sum()
    return {
        "examples": num_examples,
        "brier": (
            sum(row.squared_error for row in bins) / num_examples
            if num_examples
            else None
        ),
        "auc": (
            float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs)
            if num_pairs
            else None
        ),
    }

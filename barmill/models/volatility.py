"""Model selection for volatility forecasting."""

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barmill.functions.windows import CUMULATIVE_WINDOW, Ewm, lead, rolling_mean
from barmill.models.linear import LinearModel, Moments, compute_moments_by_group
from barmill.models.registry import ModelRegistry
from barmill.operators.series import Indicator, add_indicators

MODEL_NAME = "volatility"
HORIZON = 5

_ABS_RETURN = "abs(log_return)"
_VOLATILITY_FEATURES = {
    "week": rolling_mean(_ABS_RETURN, 5),
    "month": rolling_mean(_ABS_RETURN, 20),
    "smoothed": Ewm(_ABS_RETURN, 0.08, clock="log_return"),
    "lifetime": f"avg({_ABS_RETURN}) {CUMULATIVE_WINDOW}",
}
CANDIDATE_FEATURE_SETS = {
    "scaled_month": ("month",),
    "mean_reverting": ("smoothed", "lifetime"),
    "three_horizons": ("week", "month", "lifetime"),
    "all_horizons": tuple(_VOLATILITY_FEATURES),
}
"""The candidate regressions and their features, all derived from past absolute returns."""

_BASELINE_MODELS = {"last_month": LinearModel(0.0, {"month": 1.0})}


def build_volatility_examples(returns: DataFrame) -> DataFrame:
    """Build features and a target for each return from a symbol's 20th on. ``actual`` is the mean of the next five
    absolute returns and ``known_on`` is the date of the fifth. Both are null if fewer than five returns follow.
    """
    forward_sum = " + ".join(
        lead(_ABS_RETURN, offset) for offset in range(1, HORIZON + 1)
    )
    target_exprs = {
        "actual": f"({forward_sum}) / {HORIZON}",
        "known_on": lead("date", HORIZON),
    }
    return (
        add_indicators(returns, Indicator(target_exprs, [_VOLATILITY_FEATURES]))
        .filter("month IS NOT NULL")
        .drop("log_return")
    )


def select_forecaster(
    examples: DataFrame,
    registry: ModelRegistry,
    validate_from: dt.date,
    test_from: dt.date,
) -> int:
    """Fit all candidates, register the one with the lowest validation RMSE, and return its version.

    To avoid leakage, an example belongs to a split only if its target was known within that period. The last-month
    baseline is also a candidate, and is selected when there is no training or validation data.
    """
    columns = [*_VOLATILITY_FEATURES, "actual"]
    split_expr = f"""CASE WHEN known_on < DATE '{validate_from}' THEN 'train'
                      WHEN date >= DATE '{validate_from}' THEN 'validation' END"""
    moments_by_split = compute_moments_by_group(
        examples.filter(examples["known_on"] < test_from), columns, split_expr
    )
    train, validation = (
        moments_by_split.get(name, Moments.of_nothing(columns))
        for name in ("train", "validation")
    )
    models = _BASELINE_MODELS | {
        name: train.fit(features, "actual")
        for name, features in CANDIDATE_FEATURE_SETS.items()
    }
    rmse_by_model = {
        name: validation.rmse(model, "actual") for name, model in models.items()
    }
    best_name = min(
        models,
        key=lambda name: (rmse_by_model[name] is None, rmse_by_model[name] or 0.0),
    )

    version = registry.register(
        MODEL_NAME, {"candidate": best_name, "model": asdict(models[best_name])}
    )
    candidate_metrics = {
        name: {
            "settings": model and asdict(model),
            "validation_rmse": rmse_by_model[name],
        }
        for name, model in models.items()
    }
    row_counts = {"training_rows": train.count, "validation_rows": validation.count}
    registry.log_metrics(
        MODEL_NAME, version, row_counts | {"candidates": candidate_metrics}
    )
    return version


def forecast_volatility(
    examples: DataFrame, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Return the ``forecast`` for each example, floored at 0, with the name of the registered ``model``."""
    metadata = registry.load(MODEL_NAME, version)
    forecast_expr = f"greatest({LinearModel(**metadata['model']).sql}, 0D) AS forecast"
    return examples.selectExpr("symbol", "date", "actual", forecast_expr).withColumn(
        "model", lit(metadata["candidate"])
    )

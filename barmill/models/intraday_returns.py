"""A linear model of the next intraday return, for scoring live bars."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from barmill.functions.sql import clip, with_exprs
from barmill.models.linear import LinearModel, Moments, compute_moments_by_group
from barmill.models.registry import ModelRegistry
from barmill.operators.bars import select_positive_closes
from barmill.operators.indicators import momentum, next_return
from barmill.operators.series import INTRADAY, add_indicators

MODEL_NAME = "intraday_return"


def train_return_model(
    bars: DataFrame,
    registry: ModelRegistry,
    cutoff: dt.date,
    windows: Sequence[int] = (5, 10, 20),
    clip_limit: float = 0.05,
) -> int:
    """Regress the next return on momentum for bars before ``cutoff``, clipping all values to ``clip_limit``."""
    feature_columns = momentum(windows).outputs
    columns = [*feature_columns, "next_return"]
    closes = select_positive_closes(bars.filter(f"datetime < TIMESTAMP_NTZ '{cutoff}'"))
    examples = add_indicators(
        closes, momentum(windows), next_return("datetime"), series=INTRADAY
    ).dropna()
    moments_by_group = compute_moments_by_group(
        _clip_columns(examples, columns, clip_limit), columns
    )
    moments = sum(moments_by_group.values(), Moments.of_nothing(columns))
    model = moments.fit(feature_columns, "next_return")
    artifact = {
        "windows": list(windows),
        "limit": clip_limit,
        "cutoff": cutoff.isoformat(),
        "model": model and asdict(model),
    }
    version = registry.register(MODEL_NAME, artifact)
    registry.log_metrics(
        MODEL_NAME,
        version,
        {"rows": moments.count, "rmse": moments.rmse(model, "next_return")},
    )
    return version


def predict_returns(features: DataFrame, artifact: dict) -> DataFrame:
    """Add a ``has_features`` flag and the loaded model's ``prediction``, which is null if there was no unique fit."""
    feature_columns = momentum(artifact["windows"]).outputs
    prediction = (
        LinearModel(**artifact["model"]).sql if artifact["model"] else "DOUBLE(NULL)"
    )
    has_features = " AND ".join(f"{column} IS NOT NULL" for column in feature_columns)
    clipped = _clip_columns(features, feature_columns, artifact["limit"])
    return with_exprs(
        clipped, {"has_features": has_features, "prediction": prediction}
    ).drop(*feature_columns)


def _clip_columns(df: DataFrame, columns: Sequence[str], limit: float) -> DataFrame:
    return with_exprs(df, {column: clip(column, limit) for column in columns})

"""Queries that train and apply models on the tables in a data directory. Each uses a new temporary registry."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barmill.models import (
    anomalies,
    direction,
    factors,
    per_symbol,
    regimes,
    sentiment,
    sequence,
    volatility,
)
from barmill.models.inputs import build_model_inputs
from barmill.models.registry import ModelRegistry
from barmill.models.walk_forward import run_walk_forward
from barmill.operators.bars import (
    RETURN_LIMIT,
    select_complete_bars,
    compute_log_returns,
)
from barmill.research.similarity import collect_year_histories
from barmill.sources.scratch import Workspace, materialize, create_scratch_dir
from barmill.sources.tables import load
from barmill.sources.versioned import VersionedTable

STUDY_YEAR = 2024
VALIDATION_START = dt.date(2024, 4, 1)
TEST_START = dt.date(2024, 7, 1)
HEADLINE_TEST_START = dt.date(2024, 10, 1)


def _create_temp_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, create_scratch_dir(spark, "models"))


def _load_clipped_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_log_returns(load(spark, data_dir, "daily_bars"), RETURN_LIMIT)


def sigma_clipped_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each symbol's returns, removing outliers until none remain."""
    return per_symbol.sigma_clip(
        compute_log_returns(load(spark, data_dir, "daily_bars"))
    )


def fit_garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast the next bar's volatility."""
    return per_symbol.fit_garch(_load_clipped_returns(spark, data_dir))


def walk_forward_regression(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Fit a return model for each month on all earlier data and report its out-of-sample error for that month."""
    monthly_models = run_walk_forward(
        select_complete_bars(load(spark, data_dir, "daily_bars"), "close"), year
    )
    return (
        VersionedTable(spark, create_scratch_dir(spark, "models"))
        .replace(monthly_models.coalesce(1))
        .read()
    )


def train_direction_classifier(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TEST_START
) -> DataFrame:
    """Predict the probability of a higher next close for each example from ``cutoff`` on, training on earlier ones."""
    with Workspace() as workspace:
        inputs = workspace.table(
            build_model_inputs(load(spark, data_dir, "daily_bars")), "inputs"
        )
        registry = _create_temp_registry(spark)
        direction.train_direction(inputs, registry, cutoff)
        test_df = inputs.filter(inputs["date"] >= cutoff).filter("label IS NOT NULL")
        predictions = direction.score_direction(test_df, registry)
        return materialize(
            predictions.selectExpr("symbol", "date", "label", "p_up"), "directions"
        )


def select_volatility_model(
    spark: SparkSession,
    data_dir: str,
    validate_from: dt.date = VALIDATION_START,
    test_from: dt.date = TEST_START,
) -> DataFrame:
    """Return the best model's forecast and the realised volatility for each example from ``test_from`` on."""
    examples = volatility.build_volatility_examples(
        _load_clipped_returns(spark, data_dir)
    ).filter("actual IS NOT NULL")
    with Workspace() as workspace:
        examples, registry = workspace.table(
            examples, "examples"
        ), _create_temp_registry(spark)
        volatility.select_forecaster(examples, registry, validate_from, test_from)
        test_df = examples.filter(examples["date"] >= test_from)
        return materialize(
            volatility.forecast_volatility(test_df, registry), "volatility"
        )


def learn_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trend and volatility and assign it to one of four learned regimes."""
    features = materialize(
        regimes.compute_regime_features(_load_clipped_returns(spark, data_dir)),
        "points",
    )
    registry = _create_temp_registry(spark)
    regimes.fit_regimes(features, registry)
    return regimes.assign_regimes(features, registry)


def learn_return_factors(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute each symbol's exposure to the top three common factors of a year's returns."""
    with Workspace() as workspace:
        histories = workspace.table(
            collect_year_histories(
                _load_clipped_returns(spark, data_dir), year, least_returns=60
            ),
            "histories",
        )
        registry = _create_temp_registry(spark)
        factors.fit_factors(histories, registry, year)
        return materialize(
            factors.compute_factor_exposures(histories, registry), "exposures"
        )


def headline_sentiment(
    spark: SparkSession, data_dir: str, cutoff: dt.date = HEADLINE_TEST_START
) -> DataFrame:
    """Predict the sentiment of every headline, training on labelled headlines published before ``cutoff``."""
    with Workspace() as workspace:
        headlines = workspace.table(
            sentiment.prepare_headlines(load(spark, data_dir, "headlines"), cutoff),
            "headlines",
        )
        registry = _create_temp_registry(spark)
        sentiment.train_sentiment(headlines, registry)
        predictions = sentiment.predict_sentiment(headlines, registry)
        return materialize(
            predictions.selectExpr("headline_id", "in_training", "predicted"),
            "sentiment",
        )


def sequence_model_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TEST_START
) -> DataFrame:
    """Forecast the next return for each bar from ``cutoff`` on with a recurrent network."""
    inputs = build_model_inputs(load(spark, data_dir, "daily_bars"))
    registry = _create_temp_registry(spark)
    with Workspace() as workspace:
        sequences = workspace.table(
            sequence.build_feature_sequences(inputs), "sequences"
        )
        sequence.train_sequence_model(sequences, registry, cutoff)
        return materialize(
            sequence.forecast_returns(sequences, registry, cutoff), "forecasts"
        )


def learn_bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each complete daily bar and report what drives it."""
    with Workspace() as workspace:
        features = workspace.table(
            anomalies.compute_anomaly_features(
                select_complete_bars(load(spark, data_dir, "daily_bars"))
            ),
            "traits",
        )
        registry = _create_temp_registry(spark)
        anomalies.train_anomaly_model(features, registry)
        return materialize(anomalies.score_anomalies(features, registry), "scores")

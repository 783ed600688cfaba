"""Queries that replay a data directory's tables through the streaming jobs and return the final output."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barmill.models.intraday_returns import train_return_model
from barmill.models.registry import ModelRegistry
from barmill.sources.scratch import create_scratch_dir
from barmill.sources.tables import load
from barmill.streaming import bars, quality, trades
from barmill.streaming.replay import replay

SCORING_START = dt.date(2025, 1, 2)


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each trade exactly once, routing invalid and late trades to separate partitions."""
    landed = replay(spark, data_dir, ["trades"], trades.land_trades)
    return landed.selectExpr("trade_id", "symbol", "traded_at", "report_date", "route")


def stream_trades_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute bars, updating them when late trades arrive."""
    return replay(spark, data_dir, ["trades"], trades.maintain_bars)


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into periods of continuous activity, separated by halts and outages."""
    return replay(spark, data_dir, ["trades"], trades.track_spells)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and invalid rows in the trade feed per 15-minute window."""
    return replay(spark, data_dir, ["trades"], quality.monitor_feed)


def stream_price_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced more than three average true ranges from the previous daily close."""
    job_factory = partial(
        trades.alert_on_price_bands, daily_bars=load(spark, data_dir, "daily_bars")
    )
    return replay(spark, data_dir, ["trades"], job_factory)


def stream_trades_against_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades priced outside the vendor's bar or with no matching bar, per symbol and five-minute window."""
    return replay(
        spark, data_dir, ["trades", "intraday_bars"], trades.check_against_bars
    )


def stream_curate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table, updating it as the vendor revises its bars."""
    curated = replay(spark, data_dir, ["vendor_bars"], bars.maintain_curated)
    return curated.selectExpr("symbol", "date", "run_date", "close", "rsi", "ema_20")


def stream_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each five-minute bar as it arrives."""
    features = replay(spark, data_dir, ["intraday_bars"], bars.emit_features)
    return features.selectExpr(
        "symbol", "datetime", "ema_9", "macd_line", "macd_signal", "mom_20d", "atr_14d"
    )


def stream_model_scoring(
    spark: SparkSession, data_dir: str, since: dt.date = SCORING_START
) -> DataFrame:
    """Predict the return for each incoming five-minute bar, using a model trained on the bars before ``since``."""
    registry = ModelRegistry(spark, create_scratch_dir(spark, "models"))
    train_return_model(load(spark, data_dir, "intraday_bars"), registry, since)
    return replay(
        spark,
        data_dir,
        ["intraday_bars"],
        partial(bars.score_bars, registry=registry, since=since),
    )

"""Entry points that run each analysis with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators.bars import (
    RETURN_LIMIT,
    select_complete_bars,
    compute_log_returns,
    select_positive_closes,
)
from barmill.research import cross_section, news, peers, signals, similarity
from barmill.sources.scratch import create_scratch_dir
from barmill.sources.tables import load
from barmill.sources.versioned import VersionedTable

BENCHMARK_SYMBOL = "ZZIDX"


def _load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_complete_bars(load(spark, data_dir, "daily_bars"), "close")


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_log_returns(load(spark, data_dir, "daily_bars"))


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bar's short-term volatility as high, low or normal relative to its long-term volatility."""
    return signals.classify_volatility_regimes(_load_returns(spark, data_dir))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy and sell signals where the MACD line crosses its signal line."""
    return signals.macd_signals(_load_closes(spark, data_dir))


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each symbol was overbought or oversold."""
    return signals.rsi_episodes(_load_closes(spark, data_dir))


def ema_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the EMA crossover strategy against buy-and-hold for each symbol."""
    return signals.backtest_ema_strategy(
        select_positive_closes(load(spark, data_dir, "daily_bars"))
    )


def rolling_beta(
    spark: SparkSession, data_dir: str, market: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute each symbol's rolling 60-day beta and correlation against the market benchmark."""
    return signals.market_exposure(_load_returns(spark, data_dir), market)


def momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by momentum on each day and compare them with their sector median."""
    return cross_section.rank_by_momentum(
        _load_closes(spark, data_dir), load(spark, data_dir, "instruments")
    )


def signal_information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between each momentum feature and forward returns."""
    return cross_section.information_coefficients(_load_closes(spark, data_dir))


def sector_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly sector and market turnover and breadth, and register the ``sector_dashboard`` temp view."""
    bars = select_complete_bars(load(spark, data_dir, "daily_bars"), "close", "volume")
    summary = cross_section.sector_summary(bars, load(spark, data_dir, "instruments"))
    dashboard = (
        VersionedTable(spark, create_scratch_dir(spark, "dashboard"))
        .replace(summary)
        .read()
    )
    dashboard.createOrReplaceTempView("sector_dashboard")
    return dashboard


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each peer group."""
    return peers.correlate_peers(
        _load_returns(spark, data_dir), load(spark, data_dir, "instruments")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster peers that are linked directly or transitively by correlated returns."""
    return peers.cluster_peers(
        _load_returns(spark, data_dir), load(spark, data_dir, "instruments")
    )


def approx_similar_symbols(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Find up to five approximate nearest neighbours per symbol by daily returns, searching across all symbols."""
    return similarity.find_similar_symbols(
        compute_log_returns(load(spark, data_dir, "daily_bars"), RETURN_LIMIT), year
    )


def daily_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline counts and sentiment per symbol and session."""
    return news.aggregate_news_by_session(
        load(spark, data_dir, "headlines"), load(spark, data_dir, "trading_days")
    )

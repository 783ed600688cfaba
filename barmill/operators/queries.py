"""Queries that apply the operators, with default settings, to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import frames, indicators
from barmill.operators.as_of import join_previous_day
from barmill.operators.bars import (
    select_complete_bars,
    deduplicate_bars,
    drop_warmup,
    resample,
    roll_up,
)
from barmill.operators.corporate_actions import back_adjust
from barmill.operators.series import INTRADAY, TRADES, add_indicators
from barmill.operators.sessions import fill_sessions
from barmill.operators.trades import build_session_bars, trades_to_bars, valid_trades
from barmill.sources.tables import load

SWEEP_SPANS = (5, 9, 14, 20, 50, 200)


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_bars(load(spark, data_dir, "daily_bars"), "close")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple returns over 5, 10 and 20 daily bars. Closes may be null."""
    return add_indicators(
        _load_daily_closes(spark, data_dir), indicators.momentum()
    ).drop("close")


def ema_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast and a slow EMA on daily bars. Closes may be null."""
    return add_indicators(_load_daily_closes(spark, data_dir), indicators.ema()).drop(
        "close"
    )


def simple_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI from 14-row simple moving averages on daily bars. Closes may be null."""
    return add_indicators(
        _load_daily_closes(spark, data_dir), indicators.simple_rsi()
    ).drop("close")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal and histogram on daily bars. Closes may be null."""
    return add_indicators(_load_daily_closes(spark, data_dir), indicators.macd()).drop(
        "close"
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and its 14-row moving average on daily bars. Prices may be null."""
    price_columns = ("close", "high", "low")
    bars = deduplicate_bars(load(spark, data_dir, "daily_bars"), *price_columns)
    return add_indicators(
        bars, indicators.true_range(), indicators.average_true_range()
    ).drop(*price_columns)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the close over 20, 50 and 200 rows, and of the volume over 20."""
    bars = deduplicate_bars(load(spark, data_dir, "daily_bars"), "close", "volume")
    close_smas = (
        indicators.moving_average("close", window, f"sma_{window}")
        for window in (20, 50, 200)
    )
    return add_indicators(
        bars, *close_smas, indicators.moving_average("volume", 20)
    ).drop("close", "volume")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekday, month and month-end flag of every daily bar, including incomplete bars."""
    dates = deduplicate_bars(
        load(spark, data_dir, "daily_bars").select("symbol", "date")
    )
    return add_indicators(dates, indicators.calendar_flags())


def bar_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged closes, next close and change in close for each intraday bar."""
    return add_indicators(
        deduplicate_bars(load(spark, data_dir, "intraday_bars"), "close"),
        indicators.shift("close", 1, "prev_close"),
        indicators.shift("close", 5, "close_5_back"),
        indicators.shift("close", -1, "next_close"),
        indicators.difference("close", "close_change"),
        series=INTRADAY,
    ).drop("close")


def trade_price_ewm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted and recursive exponentially weighted mean price at each trade."""
    trades = load(spark, data_dir, "trades").filter(
        "symbol IS NOT NULL AND traded_at IS NOT NULL"
    )
    return add_indicators(
        trades.selectExpr("trade_id", "symbol", "traded_at", "price").distinct(),
        indicators.exponential_mean("price", 0.01, "ewm_adjusted"),
        indicators.exponential_mean("price", 0.01, "ewm_recursive", recursive=True),
        series=TRADES,
    ).drop("traded_at", "price")


def second_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-second bars and add the curated indicators."""
    bars = trades_to_bars(valid_trades(load(spark, data_dir, "trades")), "1s")
    closes = bars.selectExpr("symbol", "datetime", "close", "volume")
    return add_indicators(closes, *indicators.curated_indicators(), series=INTRADAY)


def indicator_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMA, momentum, ATR and RSI for a range of window lengths, one row per bar and ``span``."""
    bars = select_complete_bars(
        load(spark, data_dir, "daily_bars"), "close", "high", "low"
    )
    return indicators.sweep_spans(bars, SWEEP_SPANS)


def skip_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum and drop each symbol's warm-up rows, where the longest window is not yet full."""
    bars = select_complete_bars(load(spark, data_dir, "daily_bars"), "close")
    features = drop_warmup(
        add_indicators(bars, indicators.bar_number(), indicators.momentum())
    )
    return features.selectExpr(
        "symbol", "date", "bar_number", "close", "mom_5d", "mom_10d", "mom_20d"
    )


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every vendor header into a field name and ticker, and flag name collisions."""
    return frames.build_header_map(load(spark, data_dir, "vendor_frames"))


def unpivot_vendor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide vendor frames into long-format bars with a symbol column."""
    return frames.unpivot_frames(load(spark, data_dir, "vendor_frames"))


def daily_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trades within each session's official hours into daily bars."""
    return build_session_bars(
        valid_trades(load(spark, data_dir, "trades")),
        load(spark, data_dir, "trading_days"),
    )


def rollup_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up five-minute bars into 15-minute, hourly and daily bars."""
    return roll_up(
        select_complete_bars(load(spark, data_dir, "intraday_bars")),
        ("15m", "1h", "1d"),
    )


def resample_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with their returns."""
    return resample(select_complete_bars(load(spark, data_dir, "daily_bars")))


def adjust_for_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust daily bars for later share splits, so that artificial price jumps do not distort indicators."""
    bars = deduplicate_bars(load(spark, data_dir, "daily_bars"))
    return back_adjust(bars, load(spark, data_dir, "corporate_actions"))


def fill_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill daily bars against the trading calendar, so that row-based windows correspond to trading days."""
    return fill_sessions(
        select_complete_bars(load(spark, data_dir, "daily_bars")),
        load(spark, data_dir, "trading_days"),
    )


def features_as_of_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest daily features available at trade time."""
    bars = select_complete_bars(load(spark, data_dir, "daily_bars"), "close")
    features = add_indicators(
        bars, indicators.ema([9]), indicators.momentum([20])
    ).drop("close")
    trades = load(spark, data_dir, "trades").selectExpr(
        "trade_id", "symbol", "CAST(traded_at AS DATE) AS day"
    )
    joined = join_previous_day(trades.distinct(), features, "day")
    return joined.selectExpr("trade_id", "date AS feature_date", "ema_9", "mom_20d")

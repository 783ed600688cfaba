"""Trading signals and risk metrics computed over each symbol's daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from barmill.functions.sql import double, to_aliased_columns
from barmill.functions.windows import CUMULATIVE_WINDOW, lag, lead, rolling_covariances
from barmill.operators import indicators
from barmill.operators.runs import group_runs
from barmill.operators.series import DAILY, Indicator, add_indicators

SESSIONS_PER_YEAR = 252
DEAD_BAND = 1e-6
"""Moving averages within this tolerance count as equal, so noise on a flat series does not trigger a signal."""


def classify_volatility_regimes(
    returns: DataFrame,
    short_window: int = 20,
    long_window: int = 120,
    tolerance: float = 0.25,
) -> DataFrame:
    """Compute short- and long-term annualised volatility and label the regime ``high``, ``low`` or ``normal``."""

    def build_volatility_indicator(window: int) -> Indicator:
        layers = rolling_covariances(
            window, **{f"_variance_{window}": ("log_return", "log_return")}
        )
        annualised = {
            f"vol_{window}": f"sqrt(_variance_{window} * {SESSIONS_PER_YEAR})"
        }
        return Indicator(layers=[*layers, annualised], lookback=window - 1)

    regime = f"""CASE WHEN vol_{short_window} > {double(1 + tolerance)} * vol_{long_window} THEN 'high'
                      WHEN vol_{short_window} < {double(1 - tolerance)} * vol_{long_window} THEN 'low'
                      WHEN vol_{long_window} IS NOT NULL THEN 'normal' END"""
    with_volatility = add_indicators(
        returns,
        build_volatility_indicator(short_window),
        build_volatility_indicator(long_window),
    )
    return with_volatility.selectExpr("* EXCEPT (log_return)", f"{regime} AS regime")


def market_exposure(
    returns: DataFrame, benchmark_symbol: str, window: int = 60
) -> DataFrame:
    """Compute each symbol's rolling ``beta`` and ``correlation`` against ``benchmark_symbol`` on overlapping dates."""
    # Small enough to broadcast: a single symbol has at most one return per day.
    benchmark = returns.filter(col("symbol") == benchmark_symbol).selectExpr(
        "date", "log_return AS market_return"
    )
    moments = rolling_covariances(
        window,
        _joint=("log_return", "market_return"),
        _own=("log_return", "log_return"),
        _market=("market_return", "market_return"),
    )
    metrics = {
        "beta": "try_divide(_joint, _market)",
        "correlation": "try_divide(_joint, sqrt(_own * _market))",
    }
    with_benchmark = returns.join(broadcast(benchmark), "date")
    exposures = add_indicators(
        with_benchmark, Indicator(layers=[*moments, metrics], lookback=window - 1)
    )
    return exposures.selectExpr("symbol", "date", *metrics)


def macd_signals(bars: DataFrame) -> DataFrame:
    """Return the bars where the MACD line crosses its signal line, with the crossover ``direction``."""
    outside_dead_band = add_indicators(bars, indicators.macd()).filter(
        f"abs(macd_hist) > {double(DEAD_BAND)}"
    )
    with_crossover_flag = outside_dead_band.selectExpr(
        "*", f"(macd_hist > 0) != lag(macd_hist > 0) OVER ({DAILY.window}) AS crossed"
    )
    return with_crossover_flag.filter("crossed").selectExpr(
        "symbol",
        "date",
        "IF(macd_hist > 0, 'bullish', 'bearish') AS direction",
        "close",
        "macd_hist",
    )


def rsi_episodes(
    bars: DataFrame, oversold: float = 30, overbought: float = 70
) -> DataFrame:
    """Find runs of consecutive bars whose Wilder RSI stays in one ``zone``, with each run's ``extreme_rsi``."""
    zone = f"""CASE WHEN round(rsi, 6) > {double(overbought)} THEN 'overbought'
                    WHEN round(rsi, 6) < {double(oversold)} THEN 'oversold' END"""
    # Spark rounds via decimals, which is slow, so only values outside the thresholds are rounded.
    with_zone = add_indicators(bars, indicators.wilder_rsi()).selectExpr(
        "*",
        f"IF(rsi BETWEEN {double(oversold)} AND {double(overbought)}, NULL, {zone}) AS zone",
    )
    episodes = group_runs(with_zone, DAILY, "zone").agg(
        *to_aliased_columns(
            last_date="max(date)",
            bar_count="INT(count(1))",
            extreme="IF(zone = 'overbought', max(rsi), min(rsi))",
        )
    )
    return episodes.selectExpr(
        "symbol",
        "run_start AS first_date",
        "last_date",
        "zone",
        "bar_count",
        "extreme AS extreme_rsi",
    )


def backtest_ema_strategy(
    closes: DataFrame, fast_span: int = 9, slow_span: int = 20
) -> DataFrame:
    """Backtest a long-only EMA crossover strategy and report its log return and maximum drawdown per symbol.

    The position is held while the fast EMA is above the slow EMA. Each bar's signal earns the return to the next
    bar. Transaction costs are ignored.
    """
    is_long = f"(ema_{fast_span} - ema_{slow_span} > {double(DEAD_BAND)})"
    strategy = Indicator(
        {"coming_return": f"ln({lead('close')} / close)"},
        [
            *indicators.ema([fast_span, slow_span]).layers,
            {
                "held": is_long,
                "was_held": lag(is_long),
                "balance": f"sum(IF({is_long}, coming_return, 0D)) {CUMULATIVE_WINDOW}",
            },
            {"drawdown": f"greatest(max(balance) {CUMULATIVE_WINDOW}, 0D) - balance"},
        ],
    )
    daily_results = add_indicators(closes, strategy).filter("coming_return IS NOT NULL")
    return daily_results.groupBy("symbol").agg(
        *to_aliased_columns(
            bars_held="count_if(held)",
            entries="count_if(held AND was_held IS NOT TRUE)",
            hold_return="sum(coming_return)",
            signal_return="sum(IF(held, coming_return, 0D))",
            max_drawdown="max(drawdown)",
        )
    )

"""Validate trades and aggregate them into OHLCV bars."""

from pyspark.sql import DataFrame

from barmill.functions.sql import double, to_aliased_columns
from barmill.functions.times import floor_time
from barmill.functions.windows import SERIES_PLACEHOLDER
from barmill.operators.series import TRADES, Indicator, add_indicators

IS_VALID = "symbol IS NOT NULL AND traded_at IS NOT NULL AND price > 0 AND NOT isnan(price) AND quantity > 0"
TRADE_ORDER = "struct(traded_at, trade_id)"

TRADE_BAR_AGGREGATES = {
    "close": f"max_by(price, {TRADE_ORDER})",
    "high": "max(price)",
    "low": "min(price)",
    "open": f"min_by(price, {TRADE_ORDER})",
    "volume": "sum(quantity)",
    "trade_count": "count(1)",
}


def valid_trades(trades: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated trades that have a symbol, a timestamp, and a positive price and quantity."""
    columns = ("trade_id", "symbol", "traded_at", "price", "quantity", *extra_columns)
    return trades.filter(IS_VALID).selectExpr(*columns).distinct()


def trades_to_bars(trades: DataFrame, bar_size: str) -> DataFrame:
    """Aggregate valid trades into bars starting at ``datetime``, with ``trade_count``. Empty intervals are omitted."""
    buckets = trades.groupBy(
        "symbol", *to_aliased_columns(datetime=floor_time("traded_at", bar_size))
    )
    return buckets.agg(*to_aliased_columns(**TRADE_BAR_AGGREGATES))


def build_session_bars(trades: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Build daily bars with ``trade_count`` and ``vwap`` from valid trades within regular trading hours."""
    # Safe to broadcast: the calendar has one row per date.
    with_calendar = trades.selectExpr("*", "CAST(traded_at AS DATE) AS date").join(
        trading_days.hint("broadcast"), "date"
    )
    in_session = with_calendar.filter("traded_at >= opens_at AND traded_at < closes_at")
    vwap = "sum(price * quantity) / sum(quantity)"
    return in_session.groupBy("symbol", "date").agg(
        *to_aliased_columns(**TRADE_BAR_AGGREGATES, vwap=vwap)
    )


def flag_mispriced(
    trades: DataFrame, window: int = 21, tolerance: float = 0.25
) -> DataFrame:
    """Flag price outliers among valid trades using the rolling median of the preceding ``window`` trades.

    Adds ``median_price``, which is null unless the price deviates from it by more than the fraction ``tolerance``.
    """

    def build_outlier_condition(low: str, high: str) -> str:
        return f"(price > {double(1 + tolerance)} * {low} OR price < {double(1 - tolerance)} * {high})"

    prior_prices = f"collect_list(price) OVER ({SERIES_PLACEHOLDER} ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)"
    # A price within tolerance of both the min and max is within tolerance of the median, so most trades skip the sort.
    is_candidate = f"size(_earlier) = {window} AND {build_outlier_condition('array_min(_earlier)', 'array_max(_earlier)')}"
    layers = [
        {"_sorted": f"IF({is_candidate}, sort_array(_earlier), NULL)"},
        {"_median": f"_sorted[{(window - 1) // 2}] / 2 + _sorted[{window // 2}] / 2"},
        {
            "median_price": f"IF({build_outlier_condition('_median', '_median')}, _median, NULL)"
        },
    ]
    return add_indicators(
        trades,
        Indicator({"_earlier": prior_prices}, layers, lookback=window),
        series=TRADES,
    )

"""Selecting, cleaning, adjusting and resampling price bars."""

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, date_sub, lit, trunc

from barmill.functions.missing import drop_incomplete, is_complete, nan_to_null
from barmill.functions.sql import (
    clip,
    to_aliased_columns,
    quote,
    quote_identifiers,
    with_exprs,
)
from barmill.functions.times import floor_time
from barmill.operators.indicators import BAR_NUMBER
from barmill.operators.series import DAILY, bar_series
from barmill.sources.tables import BAR_VALUES, PRICES

HAS_POSITIVE_CLOSE = "close > 0 AND NOT isnan(close)"

RETURN_LIMIT = 0.2
"""Clipping threshold for daily log returns, so that splits and bad prices do not dominate the models."""

_PERIOD_MONTHS = {"mo": 1, "y": 12}
_PERIOD_STARTS = {"1wk": "date_sub(date, weekday(date))", "1mo": "trunc(date, 'month')"}


def select_symbols(bars: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to the given symbols, or return all rows if ``symbols`` is None."""
    return bars if symbols is None else bars.filter(col("symbol").isin(*symbols))


def select_period(bars: DataFrame, period: str, as_of: dt.date) -> DataFrame:
    """Filter to a lookback ``period`` ending at ``as_of``: ``max``, ``ytd``, or e.g. ``5d``, ``6mo``, ``1y``."""
    end, date = lit(as_of), col("date")
    bars = bars.filter(date <= end)
    if period == "max":
        return bars
    if period == "ytd":
        return bars.filter(date >= trunc(end, "year"))
    match = re.fullmatch(r"([0-9]+)(d|mo|y)", period)
    if not match:
        raise ValueError(f"a period is max, ytd or like 5d, 6mo and 1y, not {period!r}")
    count, unit = int(match[1]), match[2]
    cutoff = (
        date_sub(end, count)
        if unit == "d"
        else add_months(end, -count * _PERIOD_MONTHS[unit])
    )
    return bars.filter(date > cutoff)


def _deduplicate(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop duplicate bars. Partial aggregation runs before the shuffle, so heavy duplication causes no skew.

    Daily bars are collected into a set per symbol, bounded by the calendar. Later windows reuse that partitioning.
    """
    series = bar_series(bars)
    if columns:
        bars = bars.selectExpr(*series.keys, series.time, *map(quote, columns))
    if not (series.bounded and series.keys):
        return bars.distinct()
    value_columns = quote_identifiers(
        name for name in bars.columns if name not in series.keys
    )
    collected = bars.groupBy(*series.keys).agg(
        *to_aliased_columns(_bars=f"collect_set(struct({value_columns}))")
    )
    return collected.selectExpr(*series.keys, "inline(_bars)").selectExpr(
        *map(quote, bars.columns)
    )


def deduplicate_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN with null and deduplicate. If ``columns`` are given, keep only those plus symbol and time."""
    return _deduplicate(nan_to_null(bars), columns)


def select_complete_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """Return distinct bars with no missing values. If ``columns`` are given, keep only those plus symbol and time."""
    return _deduplicate(drop_incomplete(bars), columns)


def select_positive_closes(bars: DataFrame) -> DataFrame:
    """Return the distinct (symbol, time, close) rows with a positive close."""
    return _deduplicate(bars.filter(HAS_POSITIVE_CLOSE), ["close"])


def compute_log_returns(daily_bars: DataFrame, limit: float | None = None) -> DataFrame:
    """Return ``symbol``, ``date`` and the ``log_return`` since the previous positive close, clipped to ``limit``."""
    log_return = f"ln(close / lag(close) OVER ({DAILY.window})) AS log_return"
    returns = (
        select_positive_closes(daily_bars)
        .selectExpr("symbol", "date", log_return)
        .filter("log_return IS NOT NULL")
    )
    return (
        returns
        if limit is None
        else with_exprs(returns, {"log_return": clip("log_return", limit)})
    )


def collect_return_histories(returns: DataFrame) -> DataFrame:
    """Collect each symbol's epoch ``days`` and ``returns`` into date-ordered arrays, bounded by the calendar."""
    history = "sort_array(collect_list(struct(unix_date(date) AS day, log_return)))"
    collected = returns.groupBy("symbol").agg(*to_aliased_columns(history=history))
    return collected.selectExpr(
        "symbol", "history.day AS days", "history.log_return AS returns"
    )


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Scale each bar so that its close is the vendor's ``adj_close``, and drop that column.

    Bars without an adjusted close, and tables without the column, keep their prices. Volume never changes.
    """
    bars = nan_to_null(bars)
    if "adj_close" not in bars.columns:
        return bars
    scaled = {
        name: f"IF(adj_close IS NULL, {name}, {name} * try_divide(adj_close, close))"
        for name in PRICES
    }
    return with_exprs(bars, scaled | {"close": "coalesce(adj_close, close)"}).drop(
        "adj_close"
    )


def with_date(bars: DataFrame, time_column: str = "datetime") -> DataFrame:
    """Add a ``date`` column derived from ``time_column``, unless it already exists."""
    return (
        bars
        if "date" in bars.columns
        else with_exprs(bars, {"date": f"CAST({quote(time_column)} AS DATE)"})
    )


def with_rejection_reasons(bars: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed validation checks, comma-separated; empty for a valid bar. Values are unchanged."""
    close, high, low, open_ = (f"nanvl({price}, NULL)" for price in PRICES)
    rejection_rules = {
        "incomplete": f"NOT ({is_complete(bars, BAR_VALUES)})",
        "nonpositive_price": f"least({close}, {high}, {low}, {open_}) <= 0",
        "high_below_low": f"{high} < {low}",
        "outside_range": f"greatest({open_}, {close}) > {high} OR least({open_}, {close}) < {low}",
        "negative_volume": "volume < 0",
    }
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in rejection_rules.items()
    )
    return with_exprs(bars, {"reasons": f"concat_ws(',', {reason_exprs})"})


def warmup_rows(columns: Sequence[str]) -> int:
    """Return the longest window among the momentum columns."""
    return max(
        (
            int(match[1])
            for name in columns
            if (match := re.fullmatch(r"mom_(\d+)d", name))
        ),
        default=0,
    )


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop the leading rows of each series, which lack the history to compute momentum. Requires ``bar_number``."""
    return features.filter(f"{BAR_NUMBER} > {warmup_rows(features.columns)}")


def unpivot_features(
    features: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` rows, keeping ``id_columns`` and dropping null values."""
    return features.unpivot(list(id_columns), list(columns), "feature", "value").filter(
        "value IS NOT NULL"
    )


def bar_agg_exprs(time_column: str) -> dict[str, str]:
    """Return the OHLCV aggregate expressions that merge bars, ordered by ``time_column``, into one."""
    return {
        "close": f"max_by(close, {time_column})",
        "high": "max(high)",
        "low": "min(low)",
        "open": f"min_by(open, {time_column})",
        "volume": "sum(volume)",
    }


def roll_up(bars: DataFrame, bar_sizes: Sequence[str]) -> DataFrame:
    """Aggregate intraday bars to each of the coarser ``bar_sizes`` in one pass. Empty buckets produce no row."""
    buckets = ", ".join(
        f"'{size}', {floor_time('datetime', size)}" for size in bar_sizes
    )
    bucketed = bars.selectExpr(
        "*", f"stack({len(bar_sizes)}, {buckets}) AS (bar_size, bucket)"
    )
    grouped = bucketed.groupBy(
        "bar_size", "symbol", *to_aliased_columns(datetime="bucket")
    )
    return grouped.agg(
        *to_aliased_columns(**bar_agg_exprs("datetime"), bar_count="count(1)")
    )


def resample(
    daily_bars: DataFrame, bar_sizes: Sequence[str] = ("1wk", "1mo")
) -> DataFrame:
    """Resample daily bars to weeks (starting Monday) or months, with each symbol's period-over-period return."""
    periods = ", ".join(f"'{size}', {_PERIOD_STARTS[size]}" for size in bar_sizes)
    bucketed = daily_bars.selectExpr(
        "*", f"stack({len(bar_sizes)}, {periods}) AS (bar_size, period_start)"
    )
    bars = bucketed.groupBy("bar_size", "symbol", "period_start").agg(
        *to_aliased_columns(last_date="max(date)", **bar_agg_exprs("date"))
    )
    previous_close = (
        "lag(close) OVER (PARTITION BY symbol, bar_size ORDER BY period_start)"
    )
    return with_exprs(
        bars, {"period_return": f"try_divide(close, {previous_close}) - 1"}
    )

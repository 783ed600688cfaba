"""Technical indicators, to be passed to ``add_indicators``.

Windows are measured in rows, not days, despite the ``d`` suffix in column names. Undefined values are null.
There are two exponential averages (``ema`` and ``recursive_ema``) and two relative strength indices
(``simple_rsi`` and ``wilder_rsi``): the curated table uses the latter of each and the feature table the former.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barmill.functions.sql import quote
from barmill.functions.windows import (
    ROW_COLUMN,
    Ewm,
    lag,
    lead,
    rolling_mean,
    span_to_alpha,
)
from barmill.operators.series import DAILY, Indicator, Series, add_indicators

BAR_NUMBER = "bar_number"

_PREVIOUS_CLOSE = {"_previous_close": lag("close")}
# ``greatest`` skips nulls, so terms with a null operand are ignored, and a null change counts as zero gain and loss.
_TRUE_RANGE = (
    "greatest(high - low, abs(high - _previous_close), abs(low - _previous_close))"
)
_GAIN = "greatest(close - _previous_close, 0D)"
_LOSS = "greatest(_previous_close - close, 0D)"


def bar_number() -> Indicator:
    """``bar_number``: the 1-based row number within each series."""
    return Indicator(layers=[{BAR_NUMBER: f"CAST({ROW_COLUMN} AS INT)"}])


def shift(column: str, periods: int, name: str) -> Indicator:
    """Lag a column by ``periods`` rows, or lead it if ``periods`` is negative."""
    if periods < 0:
        return Indicator({name: lead(quote(column), -periods)}, lookahead=-periods)
    return Indicator({name: lag(quote(column), periods)}, lookback=periods)


def difference(column: str, name: str) -> Indicator:
    """Compute a column's change from the previous row."""
    return Indicator({name: f"{quote(column)} - {lag(quote(column))}"}, lookback=1)


def moving_average(column: str, window: int, name: str | None = None) -> Indicator:
    """``<column>_sma_<window>``: the simple moving average, null unless there are ``window`` non-null values."""
    mean = rolling_mean(quote(column), window)
    return Indicator(
        layers=[{name or f"{column}_sma_{window}": mean}], lookback=window - 1
    )


def exponential_mean(
    column: str, alpha: float, name: str, recursive: bool = False
) -> Indicator:
    """Compute a column's exponentially weighted mean. Null inputs yield null and do not decay the weights."""
    return Indicator(
        layers=[{name: Ewm(quote(column), alpha, clock=column, recursive=recursive)}]
    )


def momentum(windows: Sequence[int] = (5, 10, 20)) -> Indicator:
    """``mom_<n>d``: the simple return over each lookback window."""
    if min(windows, default=1) < 1:
        raise ValueError(f"momentum looks back at least one row, not {min(windows)}")
    returns = {
        f"mom_{window}d": f"try_divide(close, {lag('close', window)}) - 1"
        for window in windows
    }
    return Indicator(returns, lookback=max(windows, default=0))


def next_return(time_column: str) -> Indicator:
    """``next_return``: the one-bar forward return, and the ``next_time`` it becomes known. For training only."""
    labels = {
        "next_return": f"try_divide({lead('close')}, close) - 1",
        "next_time": lead(quote(time_column)),
    }
    return Indicator(labels, lookahead=1)


def ema(spans: Sequence[int] = (9, 20)) -> Indicator:
    """``ema_<span>``: the exponentially weighted mean of all closes so far, without a warm-up."""
    return Indicator(
        layers=[
            {
                f"ema_{span}": Ewm("close", span_to_alpha(span), clamped=True)
                for span in spans
            }
        ]
    )


def recursive_ema(span: int = 20) -> Indicator:
    """``ema_<span>``: the recursive EMA, seeded with the first close; null before row ``span``."""
    return Indicator(
        layers=[
            {
                f"ema_{span}": Ewm(
                    "close", span_to_alpha(span), recursive=True, warmup=span - 1
                )
            }
        ]
    )


def true_range() -> Indicator:
    """``true_range``: the greatest of the high-low range and the distances of high and low from the previous close."""
    return Indicator(_PREVIOUS_CLOSE, [{"true_range": _TRUE_RANGE}], lookback=1)


def average_true_range(window: int = 14) -> Indicator:
    """``atr_<window>d``: the simple moving average of the true range."""
    return Indicator(
        _PREVIOUS_CLOSE,
        [{f"atr_{window}d": rolling_mean(_TRUE_RANGE, window)}],
        lookback=window,
    )


def simple_rsi(window: int = 14) -> Indicator:
    """``rsi_<window>d``: gains as a percentage of gains plus losses in the window; null if both are zero."""
    gain = f"_mean_gain_{window}"
    loss = f"_mean_loss_{window}"
    layers = [
        {gain: rolling_mean(_GAIN, window), loss: rolling_mean(_LOSS, window)},
        {f"rsi_{window}d": f"100 * try_divide({gain}, {gain} + {loss})"},
    ]
    return Indicator(_PREVIOUS_CLOSE, layers, lookback=window)


def wilder_rsi(window: int = 14) -> Indicator:
    """``rsi``: the relative strength index with Wilder's smoothing; 100 until the first loss.

    An unchanged close decays both averages equally, so the RSI does not change. The value is forward-filled
    on such rows rather than computed, because both averages underflow to 0 during a long trading halt.
    """
    averages = {
        "_gain": Ewm(_GAIN, 1 / window, recursive=True),
        "_loss": Ewm(_LOSS, 1 / window, recursive=True),
    }
    rsi = f"""CASE WHEN {ROW_COLUMN} < {window} OR ({ROW_COLUMN} > {window} AND close = _previous_close) THEN NULL
                     WHEN _loss = 0 THEN 100D
                     ELSE 100 * try_divide(_gain, _gain + _loss) END"""
    return Indicator(
        _PREVIOUS_CLOSE, [averages, {"rsi": rsi}], lookback=window, carried=("rsi",)
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """``macd_line`` (fast minus slow EMA), ``macd_signal`` (the line's EMA) and ``macd_hist`` (line minus signal)."""
    line = "_macd_short - _macd_long"
    return Indicator(
        layers=[
            {
                "_macd_short": Ewm("close", span_to_alpha(fast)),
                "_macd_long": Ewm("close", span_to_alpha(slow)),
            },
            {"macd_line": line, "macd_signal": Ewm(line, span_to_alpha(signal))},
            {"macd_hist": "macd_line - macd_signal"},
        ]
    )


def calendar_flags(time_column: str = "date") -> Indicator:
    """``day_of_week`` (Monday is 1), ``month`` and ``is_month_end``.

    A row is a month end if the next row has a different month number or does not exist, so the flag looks ahead.
    """
    month = f"month(CAST({quote(time_column)} AS DATE))"
    flags = {
        "day_of_week": f"CAST(weekday(CAST({quote(time_column)} AS DATE)) + 1 AS TINYINT)",
        "month": f"CAST({month} AS TINYINT)",
        "is_month_end": f"IF({month} = {lead(month)}, 0Y, 1Y)",
    }
    return Indicator(flags, lookahead=1)


def curated_indicators() -> list[Indicator]:
    """Return the indicators of the curated table: ``rsi`` and ``ema_20``."""
    return [wilder_rsi(), recursive_ema()]


@dataclass(frozen=True)
class FeatureSpec:
    """The windows and spans of the feature table. They also determine its column names."""

    ema_spans: tuple[int, ...] = (9, 20)
    momentum_windows: tuple[int, ...] = (5, 10, 20)
    atr_window: int = 14
    rsi_window: int = 14
    macd_spans: tuple[int, int, int] = (12, 26, 9)

    def indicators(self) -> list[Indicator]:
        """Return the feature indicators in column order."""
        return [
            ema(self.ema_spans),
            momentum(self.momentum_windows),
            average_true_range(self.atr_window),
            simple_rsi(self.rsi_window),
            macd(*self.macd_spans),
            calendar_flags(),
        ]


DEFAULT_FEATURES = FeatureSpec()


def sweep_spans(
    bars: DataFrame, spans: Sequence[int], series: Series = DAILY
) -> DataFrame:
    """Compute ``ema``, ``mom``, ``atr`` and ``rsi`` per bar and ``span``, unpivoting only after the shuffle."""
    rolling = (
        indicator(span)
        for indicator in (average_true_range, simple_rsi)
        for span in spans
    )
    wide = add_indicators(bars, ema(spans), momentum(spans), *rolling, series=series)
    stack_args = ", ".join(
        f"{span}, ema_{span}, mom_{span}d, atr_{span}d, rsi_{span}d" for span in spans
    )
    id_columns = map(quote, (*series.keys, *series.order))
    return wide.selectExpr(
        *id_columns, f"stack({len(spans)}, {stack_args}) AS (span, ema, mom, atr, rsi)"
    )

"""Streaming versions of the batch features, computed incrementally from a small per-symbol state."""

from collections.abc import Callable, Iterator
from dataclasses import asdict, astuple, dataclass, field
from functools import partial, reduce

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barmill.functions.times import from_micros, to_micros
from barmill.operators.indicators import (
    DEFAULT_FEATURES,
    FeatureSpec,
    calendar_flags,
    momentum,
)
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

LATE_BAR = "late_bar"

_PRICE_COLUMNS = ("close", "high", "low")
_STATE_SCHEMA = "last_time bigint, bars bigint, weighted_sums array<double>, closes array<double>, true_ranges array<double>"


def with_live_features(
    bars: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Return ``symbol``, ``datetime`` and the price features for each bar in a stream of intraday bars.

    Bars may arrive in any order within a batch, and emitted values are never updated. A bar at or before its
    symbol's latest timestamp from earlier batches is therefore emitted without features, with its prices in ``late_bar``.
    """
    calendar_columns = calendar_flags().outputs
    feature_names = [
        name
        for indicator in spec.indicators()
        for name in indicator.outputs
        if name not in calendar_columns
    ]
    return _compute_stateful_features(
        bars, feature_names, partial(_SymbolState.all_features, **asdict(spec))
    )


def with_live_momentum(bars: DataFrame, windows: tuple[int, ...]) -> DataFrame:
    """Like ``with_live_features``, but compute only momentum and keep only the most recent closes in state."""
    return _compute_stateful_features(
        bars,
        momentum(windows).outputs,
        partial(_SymbolState.only_momentum, windows=windows),
    )


def _compute_stateful_features(
    bars: DataFrame,
    feature_names: list[str],
    update_fn: Callable[..., dict[str, np.ndarray]],
) -> DataFrame:
    def process_symbol(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        symbol_state = _SymbolState(*state.get) if state.exists else _SymbolState()
        # Deduplicate after each chunk so memory usage is bounded by the time range of the batch.
        batch_pdf = reduce(
            lambda acc, chunk: pd.concat([acc, chunk]).drop_duplicates("time"), chunks
        )
        times, row_indices = np.unique(batch_pdf["time"].to_numpy(), return_index=True)
        prices = {
            price: batch_pdf[price].to_numpy()[row_indices] for price in _PRICE_COLUMNS
        }
        is_late = times <= symbol_state.last_time
        features = {name: np.full(len(times), np.nan) for name in feature_names}
        if not is_late.all():
            for name, values in update_fn(
                symbol_state, *(price[~is_late] for price in prices.values())
            ).items():
                features[name][~is_late] = values
            symbol_state.last_time = int(times[-1])
            state.update(astuple(symbol_state))
        yield pd.DataFrame(
            {"symbol": key[0], "time": times, "is_late": is_late, **prices, **features}
        )

    value_fields = (f"{name} double" for name in (*_PRICE_COLUMNS, *feature_names))
    schema = ", ".join(
        ["symbol string", "time bigint", "is_late boolean", *value_fields]
    )
    input_df = bars.selectExpr(
        "symbol", f"{to_micros('datetime')} AS time", *_PRICE_COLUMNS
    )
    features = input_df.groupBy("symbol").applyInPandasWithState(
        process_symbol, schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    late_bar_expr = (
        f"IF(is_late, struct({', '.join(_PRICE_COLUMNS)}), NULL) AS {LATE_BAR}"
    )
    return features.selectExpr(
        "symbol", f"{from_micros('time')} AS datetime", *feature_names, late_bar_expr
    )


@dataclass
class _SymbolState:
    """Per-symbol streaming state. Its size depends on the window sizes, not on the length of the history."""

    last_time: int = -(2**63)
    bars: int = 0
    weighted_sums: list[float] = field(default_factory=list)
    closes: list[float] = field(default_factory=list)
    true_ranges: list[float] = field(default_factory=list)

    def only_momentum(
        self, close: np.ndarray, *_: np.ndarray, windows: tuple[int, ...]
    ) -> dict[str, np.ndarray]:
        """Update the state with new closes and return their momentum."""
        closes = _prepend_history(self.closes, close, max(windows))
        self.closes = closes[-max(windows) :].tolist()
        return _compute_momentum(closes, len(close), windows)

    def all_features(
        self,
        close: np.ndarray,
        high: np.ndarray,
        low: np.ndarray,
        ema_spans: tuple[int, ...],
        momentum_windows: tuple[int, ...],
        atr_window: int,
        rsi_window: int,
        macd_spans: tuple[int, int, int],
    ) -> dict[str, np.ndarray]:
        """Update the state with new bars and return their features, using NaN for undefined values."""
        num_new_bars = len(close)
        lookback = max(rsi_window, *momentum_windows, 1)
        prev_sums, new_sums = iter(self.weighted_sums), []

        def compute_ema(values: np.ndarray, span: int) -> np.ndarray:
            decay = (span - 1) / (span + 1)
            weighted = _decayed_cumsum(np.r_[next(prev_sums, 0.0), values], decay)[1:]
            new_sums.append(float(weighted[-1]))
            return weighted / (
                (1 - decay ** np.arange(self.bars + 1, self.bars + num_new_bars + 1))
                / (1 - decay)
            )

        closes = _prepend_history(self.closes, close, lookback)
        prev_close = closes[-num_new_bars - 1 : -1]
        # The first bar of a series has a change of zero. Changes before it remain NaN.
        changes = closes[1:] - np.where(np.isnan(closes[:-1]), closes[1:], closes[:-1])
        true_range = np.fmax(
            high - low, np.fmax(abs(high - prev_close), abs(low - prev_close))
        )
        true_ranges = _prepend_history(self.true_ranges, true_range, atr_window)
        gain = sliding_window_view(np.maximum(changes, 0), rsi_window)[
            -num_new_bars:
        ].sum(axis=1)
        loss = sliding_window_view(np.maximum(-changes, 0), rsi_window)[
            -num_new_bars:
        ].sum(axis=1)

        features = {f"ema_{span}": compute_ema(close, span) for span in ema_spans}
        features |= _compute_momentum(closes, num_new_bars, momentum_windows)
        features[f"atr_{atr_window}d"] = sliding_window_view(true_ranges, atr_window)[
            -num_new_bars:
        ].mean(axis=1)
        features[f"rsi_{rsi_window}d"] = 100 * _safe_divide(gain, gain + loss)
        macd_line = compute_ema(close, macd_spans[0]) - compute_ema(
            close, macd_spans[1]
        )
        macd_signal = compute_ema(macd_line, macd_spans[2])

        self.bars, self.weighted_sums = self.bars + num_new_bars, new_sums
        self.closes, self.true_ranges = (
            closes[-lookback:].tolist(),
            true_ranges[-atr_window:].tolist(),
        )
        return features | {
            "macd_line": macd_line,
            "macd_signal": macd_signal,
            "macd_hist": macd_line - macd_signal,
        }


def _prepend_history(
    history: list[float], values: np.ndarray, length: int
) -> np.ndarray:
    """Prepend ``history`` to ``values``, or pad with ``length`` NaNs at the start of a series."""
    return np.r_[history or np.full(length, np.nan), values]


def _compute_momentum(
    closes: np.ndarray, num_new_bars: int, windows: tuple[int, ...]
) -> dict[str, np.ndarray]:
    return {
        f"mom_{lag}d": _safe_divide(
            closes[-num_new_bars:], closes[-num_new_bars - lag : -lag]
        )
        - 1
        for lag in windows
    }


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(divisor == 0, np.nan, divisor)


def _decayed_cumsum(values: np.ndarray, decay: float) -> np.ndarray:
    """Compute ``s[t] = decay * s[t - 1] + values[t]`` in place, using a prefix scan that doubles its stride each step."""
    stride = 1
    while stride < len(values):
        values[stride:] += decay**stride * values[:-stride]
        stride *= 2
    return values

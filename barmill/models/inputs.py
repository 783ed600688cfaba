"""Normalize the feature table so that one model can be used across all symbols."""

from pyspark.sql import DataFrame

from barmill.functions.sql import clip
from barmill.operators.bars import drop_warmup
from barmill.operators.indicators import bar_number, next_return, shift
from barmill.plans.features import build_features_from_raw_bars

# Input name -> (SQL expression independent of the price level, clipping limit).
_INPUTS = {
    "short_momentum": ("mom_5d", 0.15),
    "medium_momentum": ("mom_10d", 0.2),
    "long_momentum": ("mom_20d", 0.3),
    "ema_distance": ("try_divide(close, ema_9) - 1", 0.1),
    "ema_spread": ("try_divide(ema_9, ema_20) - 1", 0.1),
    "macd_gap": ("try_divide(macd_hist, close)", 0.03),
    "relative_range": ("try_divide(atr_14d, close)", 0.1),
    "wilder_strength": ("rsi / 100 - 0.5", 0.5),
    "simple_strength": ("rsi_14d / 100 - 0.5", 0.5),
    "halted": ("DOUBLE(rsi_14d IS NULL)", 1),
}
INPUT_COLUMNS = tuple(_INPUTS)


def build_model_inputs(raw_bars: DataFrame) -> DataFrame:
    """Compute ``INPUT_COLUMNS`` for each daily bar after the warm-up period, with no nulls and no look-ahead.

    The target columns are ``next_time``, ``next_return`` and ``label`` (1 if the next close is higher, otherwise 0).
    They are null on each symbol's last bar.
    """
    features = build_features_from_raw_bars(
        raw_bars, bar_number(), next_return("date"), shift("close", -1, "next_close")
    )
    input_exprs = (
        f"coalesce({clip(sql, limit)}, 0D) AS {name}"
        for name, (sql, limit) in _INPUTS.items()
    )
    target_exprs = ("next_time", "next_return", "INT(next_close > close) AS label")
    return drop_warmup(features).selectExpr(
        "symbol", "date", *input_exprs, *target_exprs
    )

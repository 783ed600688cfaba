"""Simple pandas reference implementations of inputs shared by several tests."""

import numpy as np
import pandas as pd


def load_complete_bars(data_dir: str) -> pd.DataFrame:
    """Load the complete daily bars, sorted by symbol and date, and add momentum columns."""
    bars = pd.read_parquet(f"{data_dir}/daily_bars.parquet").dropna().drop_duplicates()
    bars = bars.sort_values(["symbol", "date"], ignore_index=True)
    for lag in (5, 10, 20):
        bars[f"mom_{lag}d"] = (
            bars.close / bars.groupby("symbol").close.shift(lag).replace(0, np.nan) - 1
        )
    return bars


def log_returns(data_dir: str, clip_limit: float = np.inf) -> pd.DataFrame:
    """Compute daily log returns as the ``value`` column, sorted by symbol and date."""
    closes = pd.read_parquet(f"{data_dir}/daily_bars.parquet").query("close > 0")
    closes = closes.drop_duplicates(["symbol", "date"]).sort_values(["symbol", "date"])
    closes["value"] = np.log(
        closes.close / closes.groupby("symbol").close.shift()
    ).clip(-clip_limit, clip_limit)
    return closes[["symbol", "date", "value"]].dropna().reset_index(drop=True)


def build_returns_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot the clipped 2024 returns into a symbol-by-date matrix, keeping symbols with at least 60 observations."""
    returns = log_returns(data_dir, 0.2)
    matrix = returns[pd.to_datetime(returns.date).dt.year == 2024].pivot(
        index="symbol", columns="date", values="value"
    )
    return matrix[matrix.count(axis=1) >= 60].fillna(0)

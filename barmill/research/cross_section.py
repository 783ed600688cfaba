"""Daily and monthly cross-sectional analyses across all symbols."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barmill.functions.sql import to_aliased_columns
from barmill.operators import indicators
from barmill.operators.bars import unpivot_features
from barmill.operators.ranks import exact_median, with_rank_counts
from barmill.operators.series import DAILY, add_indicators
from barmill.sources.scratch import materialize


def rank_by_momentum(
    bars: DataFrame, instruments: DataFrame, window: int = 20
) -> DataFrame:
    """Compute each symbol's daily ``momentum_rank``, ``decile`` and ``sector_excess`` over the sector median."""
    feature = f"mom_{window}d"
    with_momentum = add_indicators(bars, indicators.momentum([window])).filter(
        f"{feature} IS NOT NULL"
    )
    with_sector = with_momentum.join(instruments, "symbol", "left").selectExpr(
        "symbol", "date", feature, "sector"
    )
    with_sector = materialize(with_sector, "momentum")
    medians = exact_median(
        with_sector.filter("sector IS NOT NULL"),
        ["date", "sector"],
        feature,
        ["symbol"],
    )
    higher_count = "(standing.total - standing.below - standing.equal)"
    ranked = with_rank_counts(with_sector, ["date"], feature, ["symbol"])
    return ranked.join(medians, ["date", "sector"], "left").selectExpr(
        "symbol",
        "date",
        feature,
        f"{higher_count} + 1 AS momentum_rank",
        f"INT(10 * {higher_count} DIV standing.total + 1) AS decile",
        f"{feature} - median AS sector_excess",
    )


def information_coefficients(
    bars: DataFrame,
    windows: Sequence[int] = (5, 10, 20),
    horizon: int = 5,
    min_symbols: int = 3,
) -> DataFrame:
    """Compute each momentum ``feature``'s daily rank correlation (``ic``) with the ``horizon``-bar forward return."""
    momentum = indicators.momentum(windows)
    with_indicators = add_indicators(
        bars, momentum, indicators.shift("close", -horizon, "later_close")
    )
    forward_returns = with_indicators.selectExpr(
        "symbol",
        "date",
        *momentum.outputs,
        "try_divide(later_close, close) - 1 AS outcome",
    )
    valid_returns = materialize(
        forward_returns.filter("outcome IS NOT NULL"), "outcomes"
    )
    pairs = unpivot_features(
        valid_returns, momentum.outputs, "symbol", "date", "outcome"
    )
    for column in ("value", "outcome"):
        pairs = with_rank_counts(
            pairs, ["feature", "date"], column, ["symbol"], name=f"by_{column}"
        )
    # Mean-centred average ranks sum to 0, so the correlation only needs sums of products.
    x, y = (
        f"({name}.below + ({name}.equal - {name}.total) / 2)"
        for name in ("by_value", "by_outcome")
    )
    correlation = f"try_divide(sum({x} * {y}), sqrt(sum({x} * {x}) * sum({y} * {y})))"
    daily_ic = pairs.groupBy("feature", "date").agg(
        *to_aliased_columns(symbol_count="count(1)", ic=correlation)
    )
    return daily_ic.filter(f"symbol_count >= {min_symbols}")


def sector_summary(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute monthly turnover, breadth and the top symbol by volume at the sector and market ``level``."""
    with_previous_close = bars.selectExpr(
        "*", f"lag(close) OVER ({DAILY.window}) AS previous_close"
    )
    additive_metrics = {
        "bar_count": "count(1)",
        "turnover": "sum(close * volume)",
        "advances": "count_if(close > previous_close)",
        "declines": "count_if(close < previous_close)",
    }
    monthly_totals = with_previous_close.groupBy(
        "symbol", *to_aliased_columns(month_start="trunc(date, 'month')")
    ).agg(*to_aliased_columns(**additive_metrics, volume="sum(volume)"))
    levels_expr = "stack(2, 'sector', coalesce(sector, 'unknown'), 'market', 'all') AS (level, sector)"
    with_levels = monthly_totals.join(instruments, "symbol", "left").selectExpr(
        *monthly_totals.columns, levels_expr
    )
    return with_levels.groupBy("month_start", "level", "sector").agg(
        *to_aliased_columns(
            symbol_count="count(1)",
            **{name: f"sum({name})" for name in additive_metrics},
            top_symbol="min_by(symbol, struct(-volume, symbol))",
        )
    )

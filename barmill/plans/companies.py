"""Build a continuous price history per company across ticker changes, adjusted for splits and dividends."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc,
    desc_nulls_first,
    expr,
    last,
    lit,
    product,
)

from barmill.functions.missing import drop_incomplete
from barmill.functions.sql import to_aliased_columns, with_exprs
from barmill.operators.corporate_actions import build_symbol_map
from barmill.operators.indicators import curated_indicators
from barmill.operators.lookups import broadcast_if_small
from barmill.operators.series import Series
from barmill.operators.spreading import repartition_by_input_size
from barmill.plans.features import add_features
from barmill.sources.scratch import Workspace
from barmill.sources.tables import BAR_VALUES, PRICES
from barmill.sources.versioned import VersionedTable

_COMPANY_SERIES = Series(("company",), ("date",), bounded=True, is_spread=True)


@dataclass(frozen=True)
class CompanyHistories:
    """The stored ``features``, the symbols unresolved due to rename cycles, and the bars dropped in deduplication."""

    features: DataFrame
    unjoined_symbols: DataFrame
    displaced_bars: DataFrame


def build_histories(
    daily_bars: DataFrame, actions: DataFrame, root: str
) -> CompanyHistories:
    """Write each company's back-adjusted features under ``root``, along with unresolved symbols and dropped bars.

    Companies are identified by their current symbol; symbols whose renames lead to a cycle are not merged. Only
    complete bars with a positive close are used. Bars are deduplicated by company and date, preferring the symbol with
    the fewest renames to the current one and breaking ties alphabetically. ``factor`` is the multiplier applied to
    prices. Volume is not adjusted.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return VersionedTable(df.sparkSession, f"{root}/{name}").replace(df).read()

    with Workspace() as workspace:
        symbol_map = workspace.table(
            build_symbol_map(actions, daily_bars.limit(0)).drop("bar_count"), "symbols"
        )
        symbol_lookup = broadcast_if_small(symbol_map)

        def with_company(df: DataFrame) -> DataFrame:
            company_exprs = {
                "company": "coalesce(current_symbol, symbol)",
                "hops": "coalesce(hops, 0)",
            }
            return with_exprs(df.join(symbol_lookup, "symbol", "left"), company_exprs)

        bars = with_company(
            drop_incomplete(daily_bars).filter("close > 0")
        ).withColumnRenamed("symbol", "source_symbol")
        preferred_bar = f"min(struct(hops, source_symbol, {', '.join(BAR_VALUES)}))"
        deduplicated = (
            bars.groupBy("company", "date")
            .agg(*to_aliased_columns(bar=preferred_bar))
            .select("company", "date", "bar.*")
        )
        adjusted = _back_adjust(
            deduplicated.drop("hops"), _get_latest_actions(with_company(actions))
        )
        features_df = add_features(
            adjusted, *curated_indicators(), series=_COMPANY_SERIES
        )
        stored_features = write_table(
            "features", features_df.sortWithinPartitions("company", "date")
        )

        # Deduplication always keeps the current symbol's bars, so only former symbols need the anti join.
        join_keys = ["company", "date", "source_symbol"]
        former_symbol_bars = (
            bars.filter("hops > 0").select(*join_keys, *BAR_VALUES).distinct()
        )
        dropped_bars = former_symbol_bars.join(stored_features, join_keys, "left_anti")
        unresolved_symbols = symbol_map.filter("current_symbol IS NULL").select(
            "symbol"
        )
        return CompanyHistories(
            stored_features,
            write_table("unjoined_symbols", unresolved_symbols),
            write_table("displaced_bars", dropped_bars),
        )


def _get_latest_actions(actions: DataFrame) -> DataFrame:
    """Return the latest valid split ratio or dividend amount as ``size``, per company, ``kind`` and ``date``."""
    actions_with_size = with_exprs(
        actions,
        {"size": "CASE kind WHEN 'split' THEN ratio WHEN 'dividend' THEN amount END"},
    )
    valid_actions = actions_with_size.filter(
        "ex_date IS NOT NULL AND size > 0 AND NOT isnan(size)"
    )
    return valid_actions.groupBy(
        "company", "kind", *to_aliased_columns(date="ex_date")
    ).agg(*to_aliased_columns(size="max_by(size, action_id)"))


def _back_adjust(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust prices for splits and dividends. An action skips its ex-date bar, whose prices already reflect it."""
    cumulative_window = Window.partitionBy("company").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_close = last("close", ignorenulls=True).over(
        cumulative_window.orderBy("date", asc_nulls_last("kind"))
    )
    multiplier = expr(
        "CASE WHEN kind = 'split' THEN 1 / size WHEN size < last_close THEN 1 - size / last_close END"
    )
    factor = product(multiplier).over(
        cumulative_window.orderBy(desc("date"), desc_nulls_first("kind"))
    )
    timeline = repartition_by_input_size(
        bars.unionByName(actions, allowMissingColumns=True), _COMPANY_SERIES.keys
    )
    timeline = timeline.withColumn("last_close", last_close)
    bars_with_factor = timeline.withColumn("factor", coalesce(factor, lit(1.0))).filter(
        "kind IS NULL"
    )
    adjusted_prices = (f"{price} * factor AS {price}" for price in PRICES)
    return bars_with_factor.selectExpr(
        "company", "date", "source_symbol", "factor", *adjusted_prices, "volume"
    )

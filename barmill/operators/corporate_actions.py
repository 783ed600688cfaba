"""Share splits and ticker changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, coalesce, desc, lit, product

from barmill.functions.sql import to_aliased_columns
from barmill.operators.graph import resolve_chains
from barmill.sources.tables import PRICES


def back_adjust(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust as-traded daily bars for splits. ``factor`` is the product of all later split ratios.

    If a symbol has several splits on one ex-date, the one with the greatest ``action_id`` is used.
    """
    splits = (
        actions.filter(
            "kind = 'split' AND ex_date IS NOT NULL AND ratio > 0 AND NOT isnan(ratio)"
        )
        .groupBy("symbol", *to_aliased_columns(date="ex_date"))
        .agg(*to_aliased_columns(ratio="max_by(ratio, action_id)"))
    )
    # In descending date order, a bar sorts before a same-day split, because its prices already reflect that split.
    window = Window.partitionBy("symbol").orderBy(
        desc("date"), asc_nulls_first("ratio")
    )
    factor = product("ratio").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = bars.unionByName(splits, allowMissingColumns=True).withColumn(
        "factor", coalesce(factor, lit(1.0))
    )
    return timeline.filter("ratio IS NULL").selectExpr(
        "symbol",
        "date",
        "factor",
        *(f"try_divide({price}, factor) AS {price}" for price in PRICES),
        "volume * factor AS volume",
    )


def build_symbol_map(actions: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Map each symbol to its ``current_symbol``, with the number of rename ``hops`` and its own ``bar_count``.

    Only a symbol's latest rename is used. ``current_symbol`` and ``hops`` are null if the renames lead to a cycle.
    """
    renames = (
        actions.filter(
            "kind = 'rename' AND ex_date IS NOT NULL AND new_symbol IS NOT NULL"
        )
        .groupBy(*to_aliased_columns(node="symbol"))
        .agg(
            *to_aliased_columns(target="max_by(new_symbol, struct(ex_date, action_id))")
        )
    )
    resolved = renames.select("node").join(resolve_chains(renames), "node", "left")
    bar_counts = daily_bars.groupBy("symbol").agg(
        *to_aliased_columns(bar_count="count(DISTINCT date)")
    )
    return bar_counts.join(
        resolved.selectExpr("*", "node AS symbol"), "symbol", "full"
    ).selectExpr(
        "symbol",
        "IF(node IS NULL, symbol, target) AS current_symbol",
        "CAST(IF(node IS NULL, 0, hops) AS INT) AS hops",
        "coalesce(bar_count, 0) AS bar_count",
    )
